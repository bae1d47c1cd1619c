"""Production readings, targets and balances, converted to oilfield units and joined to their wells."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from pumpjack.functions.dates import age_in_days, day_of, month_of
from pumpjack.functions.nulls import is_true
from pumpjack.functions.units import HOURS_PER_DAY, boe, to_fahrenheit, to_unit
from pumpjack.functions.vocabulary import TermOverrides, standard_status
from pumpjack.marts.production.equipment import (
    completions,
    lifts,
    meters,
    tanks,
    targets,
)
from pumpjack.marts.wells.golden import WELL_CHECKS, unit_eids
from pumpjack.operators.checks import not_null
from pumpjack.operators.columns import convert_units
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import Incremental, model
from pumpjack.sources.tables import UNIT_ENTRIES
from pumpjack.storage.layout import Layout

METER_ENTRIES = UNIT_ENTRIES.staged("liquid", "gas", "gas_pd")
DISPOSITIONS = UNIT_ENTRIES.staged("disposition")
STATUS_ENTRIES = UNIT_ENTRIES.staged("status")

MEASURES = {
    "oil_bbl": ("oil", "bbl"),
    "water_bbl": ("water", "bbl"),
    "gas_mcf": ("gas", "mcf"),
    "oil_bbl_per_day": ("oil", "bbl/day"),
    "gas_mcf_per_day": ("gas", "mcf/day"),
    "opening_bbl": ("opening", "bbl"),
    "closing_bbl": ("closing", "bbl"),
    "pressure_psi": ("pressure", "psi"),
}

# Identifies the placeholder reading that the source system inserts at the start of each new series.
PLACEHOLDER_REMARK = "seed record"


def _convert_to_field_units(entries: DataFrame) -> DataFrame:
    return convert_units(entries, MEASURES).withColumn(
        "temperature_f", to_fahrenheit("temperature")
    )


@model(
    METER_ENTRIES,
    meters,
    key=["idrec"],
    checks=[not_null("idrec"), *WELL_CHECKS],
    layout=Layout(period_of="reading_date", cluster_by=["eid", "reading_date"]),
    incremental=Incremental(METER_ENTRIES, lookups={meters: ["idrecparent"]}),
)
def meter_readings(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return readings for all three meter types, excluding those whose meter has not been loaded yet.

    A record's meter type never changes, so `idrec` alone is sufficient as the merge key.
    """
    return lookup(
        _convert_to_field_units(entries),
        headers,
        {"idrecparent": "meter_id"},
        required=True,
    ).select(
        "idrec",
        col("kind").alias("meter_type"),
        "meter_name",
        "unit_id",
        "eid",
        day_of("dttm").alias("reading_date"),
        "oil_bbl",
        "water_bbl",
        "gas_mcf",
        "pressure_psi",
        "temperature_f",
    )


@model(
    DISPOSITIONS,
    unit_eids,
    key=["idrec"],
    checks=[not_null("idrec"), *WELL_CHECKS],
    layout=Layout(period_of="disposition_date", cluster_by=["eid", "disposition_date"]),
    incremental=Incremental(DISPOSITIONS, lookups={unit_eids: ["idrecparent"]}),
)
def distribution_daily(entries: DataFrame, wells: DataFrame) -> DataFrame:
    """Return each unit's product dispositions. Wells are matched on unit ID only, with no API number fallback."""
    return lookup(
        _convert_to_field_units(entries), wells, {"idrecparent": "unit_id"}
    ).select(
        "idrec",
        col("idrecparent").alias("unit_id"),
        "eid",
        col("eid").isNull().alias("is_eid_unresolved"),
        day_of("dttm").alias("disposition_date"),
        col("entry_type").alias("outlet"),
        "oil_bbl",
        "gas_mcf",
        "water_bbl",
    )


@model(UNIT_ENTRIES.staged("target_day"), targets, key=["idrec"], checks=WELL_CHECKS)
def production_targets(entries: DataFrame, plans: DataFrame) -> DataFrame:
    """Return daily target rates. Budget targets also include an hourly rate, used to value downtime."""
    boe_per_day = boe("oil_bbl_per_day", "gas_mcf_per_day")
    return lookup(
        _convert_to_field_units(entries), plans, {"idrecparent": "target_id"}
    ).select(
        "idrec",
        "target_type",
        "unit_id",
        "eid",
        day_of("dttm").alias("target_date"),
        "oil_bbl_per_day",
        "gas_mcf_per_day",
        boe_per_day.alias("boe_per_day"),
        when(col("target_type") == "Budget", boe_per_day / HOURS_PER_DAY).alias(
            "budget_boe_per_hour"
        ),
    )


@model(UNIT_ENTRIES.staged("tank_day"), tanks, key=["idrec"], checks=WELL_CHECKS)
def tank_inventory(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return daily opening and closing inventory for each tank."""
    return lookup(
        _convert_to_field_units(entries), headers, {"idrecparent": "tank_id"}
    ).select(
        "idrec",
        col("idrecparent").alias("tank_id"),
        "tank_name",
        "unit_id",
        "eid",
        day_of("dttm").alias("tank_date"),
        "opening_bbl",
        "closing_bbl",
        (col("closing_bbl") - col("opening_bbl")).alias("change_bbl"),
    )


@model(
    UNIT_ENTRIES.staged("plunger", "rod_pump"), lifts, key=["idrec"], checks=WELL_CHECKS
)
def lift_readings(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return plunger and rod pump readings, excluding placeholders and readings with no matching installation."""
    readings = _convert_to_field_units(entries).where(
        ~is_true(lower("remark") == PLACEHOLDER_REMARK)
    )
    header_columns = ["completion_id", "unit_id", "eid"]
    return lookup(
        readings, headers, {"idrecparent": "lift_id"}, header_columns, required=True
    ).select(
        "idrec",
        col("kind").alias("lift_type"),
        *header_columns,
        day_of("dttm").alias("reading_date"),
        "pressure_psi",
        "cycles",
    )


def _build_measurements(entries: DataFrame, headers: DataFrame) -> DataFrame:
    return lookup(
        _convert_to_field_units(entries), headers, {"idrecparent": "completion_id"}
    ).select(
        "idrec",
        "kind",
        "entry_type",
        "unit_id",
        "eid",
        day_of("dttm").alias("entry_date"),
        "pressure_psi",
        "temperature_f",
        when(col("kind") == "test", boe("oil_bbl_per_day", "gas_mcf_per_day")).alias(
            "boe_per_day"
        ),
    )


@model(UNIT_ENTRIES.staged("test"), completions, key=["idrec"], checks=WELL_CHECKS)
def well_tests(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return production tests with their daily BOE rate."""
    return _build_measurements(entries, headers)


@model(UNIT_ENTRIES.staged("parameter"), completions, key=["idrec"], checks=WELL_CHECKS)
def completion_parameters(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return operating pressures and temperatures for each completion."""
    return _build_measurements(entries, headers).drop("boe_per_day")


@model(STATUS_ENTRIES, completions, key=["idrec"], checks=WELL_CHECKS)
def completion_status_history(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return all status changes for each completion."""
    return _build_measurements(entries, headers).drop("boe_per_day")


@model(
    well_tests,
    completion_parameters,
    completion_status_history,
    key=["idrec"],
    stored_apart=True,
)
def completion_measurements(
    tests: DataFrame, parameters: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Union well tests, operating parameters and status changes into a single table."""
    return union_all([tests, parameters, statuses])


@model(completions, STATUS_ENTRIES, key=["completion_id"])
def completion_status(
    headers: DataFrame, entries: DataFrame, *, as_of: date, own_terms: TermOverrides
) -> DataFrame:
    """Return each completion's raw and standardized status on the as-of date, with the days in that status."""
    effective_entries = entries.withColumn(
        "days_in_status", age_in_days("dttm", as_of)
    ).where("days_in_status >= 0")
    latest_entries = get_first_per_key(
        effective_entries, ["idrecparent"], "dttm desc, idrec desc"
    )
    status_columns = {
        "typed_status": "entry_type",
        "status": standard_status("entry_type", own_terms),
        "status_date": day_of("dttm"),
        "days_in_status": "days_in_status",
    }
    return lookup(
        headers, latest_entries, {"completion_id": "idrecparent"}, status_columns
    )


@model(
    UNIT_ENTRIES.staged("facility_month"),
    UNIT_ENTRIES.staged("facility"),
    key=["idrec"],
)
def facility_monthly(entries: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return each facility's monthly balance. Facility IDs are a separate namespace and never identify a well."""
    return lookup(
        _convert_to_field_units(entries),
        facilities,
        {"idrecparent": "idrec"},
        {"facility_name": "name"},
    ).select(
        "idrec",
        col("idrecparent").alias("facility_id"),
        "facility_name",
        month_of("dttm").alias("facility_month"),
        "oil_bbl",
        "gas_mcf",
        "water_bbl",
        boe("oil_bbl", "gas_mcf").alias("gross_boe"),
        to_unit(col("closing") - col("opening"), "bbl").alias("stock_change_bbl"),
    )
