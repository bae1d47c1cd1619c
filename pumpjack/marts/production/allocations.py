"""Daily allocated volumes per unit, before units are mapped to wells."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pumpjack.functions.dates import date_literal, day_of, in_reporting_window
from pumpjack.functions.identifiers import surrogate_key
from pumpjack.functions.nulls import is_true, or_zero, all_not_null, total
from pumpjack.functions.units import boe, to_api_gravity, to_hours, to_unit
from pumpjack.operators.checks import not_null
from pumpjack.operators.columns import convert_units
from pumpjack.operators.joins import lookup
from pumpjack.operators.sequences import fill_missing_days, trailing_sum
from pumpjack.plans.model import model
from pumpjack.sources.tables import ALLOCATIONS, UNIT_ENTRIES

LIVE_ALLOCATIONS = ALLOCATIONS.staged()
DOWNTIME_ENTRIES = UNIT_ENTRIES.staged("downtime")

ALLOCATED_VOLUMES = {
    "oil_bbl": ("volprodallocoil", "bbl"),
    "condensate_bbl": ("volprodalloccond", "bbl"),
    "ngl_bbl": ("volprodallocngl", "bbl"),
    "water_bbl": ("volprodallocwater", "bbl"),
    "gas_mcf": ("volprodallocgas", "mcf"),
}

ACTIVITY_WINDOWS_DAYS = (7, 30)
# A unit that produced less than this within an activity window is considered idle.
MIN_ACTIVE_BOE = 1


@model(LIVE_ALLOCATIONS, key=["idrec"], checks=[not_null("idrec")])
def allocations_staged(allocations: DataFrame) -> DataFrame:
    """Stage non-deleted allocations: rename columns, add a surrogate key and convert to oilfield units."""
    return convert_units(allocations, ALLOCATED_VOLUMES).select(
        "idrec",
        surrogate_key("idrec").alias("allocation_key"),
        col("idrecunit").alias("unit_id"),
        col("dttm").alias("allocated_at"),
        *ALLOCATED_VOLUMES,
        to_hours("durdown").alias("downtime_hours"),
        (col("nrihcliq") * 100).alias("nri_oil_pct"),
        to_api_gravity("densityalloc").alias("api_gravity"),
        "synced_at",
    )


def _add_unit_and_date(allocations: DataFrame) -> DataFrame:
    valid_allocations = allocations.where(all_not_null("idrecunit", "dttm"))
    return valid_allocations.withColumns(
        {"unit_id": col("idrecunit"), "production_date": day_of("dttm")}
    )


@model(LIVE_ALLOCATIONS, key=["unit_id"])
def first_production(allocations: DataFrame) -> DataFrame:
    """Return each unit's first record date and first date with hydrocarbon production."""
    has_liquids = total("volprodallocoil", "volprodalloccond", "volprodallocngl") > 0
    producing_date = when(
        has_liquids | (col("volprodallocgas") > 0), col("production_date")
    )
    return (
        _add_unit_and_date(allocations)
        .groupBy("unit_id")
        .agg(
            F.min("production_date").alias("first_record_date"),
            F.min(producing_date).alias("first_producing_date"),
        )
    )


@model(LIVE_ALLOCATIONS, DOWNTIME_ENTRIES, key=["idrec"])
def net_and_lost_volumes(allocations: DataFrame, downtime: DataFrame) -> DataFrame:
    """Compute the company's net share of each allocation and the volume lost to downtime at the target rate."""

    def lost_volume(
        produced_column: str, target_variance_column: str, unit: str
    ) -> Column:
        return to_unit(
            or_zero(produced_column) - or_zero(target_variance_column), unit
        ) * or_zero("durdown")

    net_oil = to_unit("volnewprodallochcliq", "bbl") * col("nrihcliq")
    net_gas = to_unit("voldispsalegas", "mcf") * col("nrigas")
    lost_oil = lost_volume("volnewprodallochcliq", "voldifftargethcliq", "bbl")
    lost_gas = lost_volume("volnewprodallocgas", "voldifftargetgas", "mcf")
    return lookup(
        allocations, downtime, {"idrecdowntime": "idrec"}, {"downtime_code": "code_1"}
    ).select(
        "idrec",
        col("idrecunit").alias("unit_id"),
        net_oil.alias("net_oil_bbl"),
        net_gas.alias("net_gas_sales_mcf"),
        boe(net_oil, net_gas).alias("net_boe"),
        lost_oil.alias("lost_oil_bbl"),
        lost_gas.alias("lost_gas_mcf"),
        (0 - boe(lost_oil, lost_gas)).alias("downtime_boe"),
        "downtime_code",
    )


@model(LIVE_ALLOCATIONS, key=["unit_id", "production_date"], shared=True)
def unit_days(allocations: DataFrame) -> DataFrame:
    """Aggregate new production to one row per unit and day."""
    produced_boe = boe(
        to_unit("volnewprodallochcliq", "bbl"), to_unit("volnewprodallocgas", "mcf")
    )
    return (
        _add_unit_and_date(allocations)
        .groupBy("unit_id", "production_date")
        .agg(count("*").alias("record_count"), F.sum(produced_boe).alias("boe"))
    )


@model(unit_days, key=["unit_id", "production_date"])
def production_activity(days: DataFrame, *, as_of: date) -> DataFrame:
    """Flag whether each unit produced in the trailing 7-day and 30-day windows for each reported day.

    The day before `as_of` is excluded because its allocations are still incomplete.
    """
    is_complete = col("production_date") < date_literal(as_of - timedelta(days=1))
    trailing_sums = {
        f"boe_{n}d": trailing_sum("boe", ["unit_id"], "production_date", n)
        for n in ACTIVITY_WINDOWS_DAYS
    }
    flags = {
        f"has_production_{n}d": ~is_true(col(f"boe_{n}d") < MIN_ACTIVE_BOE)
        for n in ACTIVITY_WINDOWS_DAYS
    }
    reported_days = days.where(
        in_reporting_window("production_date", as_of) & is_complete
    ).drop("record_count")
    return reported_days.withColumns(trailing_sums).withColumns(flags)


@model(unit_days, key=["unit_id", "production_date"])
def production_day_fill(days: DataFrame) -> DataFrame:
    """Fill date gaps in each unit's daily series, padding the end by the longest activity window."""
    return fill_missing_days(
        days, ["unit_id"], "production_date", pad_days=max(ACTIVITY_WINDOWS_DAYS)
    ).select(
        "unit_id",
        "production_date",
        or_zero("record_count").alias("record_count"),
        "is_filled",
        or_zero("boe").alias("boe"),
    )
