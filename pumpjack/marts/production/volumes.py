"""Daily and monthly production volumes per well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from pumpjack.functions.dates import day_of, month_of
from pumpjack.functions.nulls import or_zero, all_not_null
from pumpjack.functions.units import boe
from pumpjack.marts.ledger.statement import (
    STATEMENT_AMOUNTS,
    operating_statement_monthly,
)
from pumpjack.marts.production.allocations import LIVE_ALLOCATIONS, allocations_staged
from pumpjack.marts.wells.golden import WELL_CHECKS, resolved_units
from pumpjack.marts.wells.sources import UNITS
from pumpjack.operators.checks import not_null
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import Incremental, model
from pumpjack.storage.layout import Layout

# Other unit types, such as tank batteries, report the same volumes and would be double-counted.
IS_COMPLETION = "record_type = 'pvunitcomp'"
VOLUME_COLUMNS = ["oil_bbl", "gas_mcf", "water_bbl", "ngl_bbl"]


def _deduplicate_unit_days(allocations: DataFrame) -> DataFrame:
    """Keep the latest record per unit and day, since the source reissues allocations under new IDs."""
    valid = allocations.where(all_not_null("unit_id", "allocated_at")).withColumn(
        "production_date", day_of("allocated_at")
    )
    return get_first_per_key(
        valid, ["unit_id", "production_date"], "synced_at desc, idrec"
    )


@model(allocations_staged, UNITS, key=["unit_id", "production_date"], shared=True)
def completion_days(allocations: DataFrame, units: DataFrame) -> DataFrame:
    """Return the unit-days of `production_daily` without well IDs, for analyses that don't need the well master."""
    days = keep_matching(
        _deduplicate_unit_days(allocations),
        units.where(IS_COMPLETION),
        {"unit_id": "record_id"},
    )
    return days.withColumn("gross_boe", boe("oil_bbl", "gas_mcf"))


@model(
    allocations_staged,
    resolved_units,
    key=["unit_id", "production_date"],
    checks=[not_null("unit_id"), not_null("production_date"), *WELL_CHECKS],
    layout=Layout(
        period_of="production_date",
        bucket_by=["unit_id", "production_date"],
        cluster_by=["eid", "production_date"],
    ),
    incremental=Incremental(
        LIVE_ALLOCATIONS,
        lookups={resolved_units: ["idrecunit"]},
        scope={"unit_id": "idrecunit", "production_date": "cast(dttm as date)"},
        scope_day="production_date",
    ),
    shared=True,
)
def production_daily(allocations: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per completion unit and day, with its well. Units with no resolved well are kept and flagged."""
    days = _deduplicate_unit_days(allocations)
    return lookup(
        days, units.where(IS_COMPLETION), "unit_id", ["eid"], required=True
    ).select(
        "unit_id",
        "production_date",
        "idrec",
        "eid",
        col("eid").isNull().alias("is_eid_unresolved"),
        *VOLUME_COLUMNS,
        "downtime_hours",
        boe("oil_bbl", "gas_mcf").alias("gross_boe"),
    )


@model(production_daily, key=["well_key", "production_month"])
def well_months(days: DataFrame) -> DataFrame:
    """Sum volumes by well and month. Unresolved units are keyed by unit ID, prefixed to avoid collisions with eids."""
    unresolved_unit_id = when(col("eid").isNull(), col("unit_id")).alias("unit_id")
    grouped = days.groupBy(
        "eid", unresolved_unit_id, month_of("production_date").alias("production_month")
    )
    return grouped.agg(
        *(or_zero(F.sum(column)).alias(column) for column in VOLUME_COLUMNS)
    ).select(
        coalesce(concat(lit("eid:"), "eid"), concat(lit("unit:"), "unit_id")).alias(
            "well_key"
        ),
        "production_month",
        "eid",
        *VOLUME_COLUMNS,
        boe("oil_bbl", "gas_mcf").alias("gross_boe"),
    )


@model(
    well_months,
    operating_statement_monthly,
    key=["well_key", "production_month"],
    checks=WELL_CHECKS,
    layout=Layout(cluster_by=["eid", "production_month"]),
)
def production_monthly(months: DataFrame, statements: DataFrame) -> DataFrame:
    """Left join each well's monthly volumes to its operating statement for the same month."""
    join_keys = {"eid": "eid", "production_month": "journal_month"}
    joined = lookup(months, statements, join_keys, [*STATEMENT_AMOUNTS, "line_count"])
    return joined.withColumn("has_statement", all_not_null("line_count")).drop(
        "line_count"
    )
