"""Conversions from the source systems' metric units to oilfield units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide

from pumpjack.functions.nulls import ColumnOrName, or_zero, to_column

MCF_PER_BOE = 6
GALLONS_PER_BBL = 42
POUNDS_PER_SHORT_TON = 2000
HOURS_PER_DAY = 24

# Conversion factors: one oilfield unit expressed in the source units (m, m^3, day, kPa, N, kg, J, W).
UNIT_SIZES = {
    # length
    "ft": 0.3048,
    "in": 0.0254,
    "64ths": 0.000396875,
    "mile": 1609.344,
    # volume
    "bbl": 0.158987294928,
    "mcf": 28.316846592,
    # flow
    "bbl/day": 0.1589873,
    "mcf/day": 28.316846592,
    "bbl/min": 228.941712,
    "gal/min": 5.45099328,
    "ft3/h": 0.679604318208,
    # ratio
    "mcf/bbl": 178.107606679035,
    "bbl/mcf": 0.00561458333333333,
    "bbl/in": 6.25934251968504,
    "percent": 0.01,
    # per length
    "1/ft": 3.28083989501312,
    "1/100ft": 0.0328083989501312,
    "1/30m": 0.0333333333333333,
    # time and speed
    "min": 0.000694444444444444,
    "ft/h": 7.3152,
    "ft/min": 438.912,
    # pressure, force and torque
    "psi": 6.894757,
    "lbf": 4.4482216152605,
    "klbf": 4448.2216152605,
    "ft.lb": 1.3558179483314,
    "1000in.lb": 112.984829027617,
    # mass and density
    "lb": 0.45359237,
    "lb/ft": 1.48816394356955,
    "lb/gal": 119.826428404623,
    "lb/ft3": 16.0184633739601,
    "lb/1000ft3": 0.01601846250554,
    "specific gravity": 1000,
    # energy and power
    "mmbtu": 1055055852.62,
    "btu/ft3": 37258.9458078313,
    "hp": 745.6999,
    # viscosity and permeability
    "cp": 0.001,
    "in2/s": 55.741824,
    "darcy": 9.869233e-13,
}


def to_unit(metric_value: ColumnOrName, unit: str) -> Column:
    """Convert a metric source value to one of the units in `UNIT_SIZES`."""
    return to_column(metric_value) / UNIT_SIZES[unit]


def to_hours(days: ColumnOrName) -> Column:
    """Convert a duration from days to hours."""
    return to_column(days) * HOURS_PER_DAY


def to_fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert a temperature from Celsius to Fahrenheit."""
    return to_column(celsius) * 1.8 + 32


def to_api_gravity(density: ColumnOrName) -> Column:
    """Convert a density in kg/m^3 to API gravity, returning null for a density of 0."""
    return try_divide(lit(1.0), density) / 7.07409872233005e-06 - 131.5


def to_minutes_per_foot(metres_per_day: ColumnOrName) -> Column:
    """Convert a rate of penetration to minutes per foot, returning null for a rate of 0."""
    return try_divide(lit(1.0), to_unit(metres_per_day, "ft/min"))


def boe(liquids_bbl: ColumnOrName, gas_mcf: ColumnOrName) -> Column:
    """Compute barrels of oil equivalent, treating null volumes as 0."""
    return or_zero(liquids_bbl) + or_zero(gas_mcf) / MCF_PER_BOE
