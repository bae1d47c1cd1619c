"""Per-well summary tables that combine production, ledger, drilling, completion and downtime metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, try_divide, when

from pumpjack.functions.aggregates import time_of_max
from pumpjack.functions.dates import age_in_days, date_literal, month_of
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.units import boe
from pumpjack.marts.drilling.activity import drilling_summary
from pumpjack.marts.drilling.completions import completion_summary
from pumpjack.marts.ledger.sources import LEDGER_TOTAL_TYPE
from pumpjack.marts.ledger.statement import operating_statement_monthly
from pumpjack.marts.production.downtime import downtime_events
from pumpjack.marts.production.volumes import production_daily, production_monthly
from pumpjack.marts.wells.golden import golden_wells, merged_wells
from pumpjack.marts.wells.stewardship import well_classes
from pumpjack.plans.model import model
from pumpjack.storage.layout import Layout

RECENT_DAYS = 30
RECENT_MONTHS = 12
RATE_COLUMNS = ["oil_bbl", "gas_mcf"]
WELL_CLUSTERED_LAYOUT = Layout(cluster_by=["eid"], point_lookups=["eid"])


def _summarize_production(days: DataFrame, as_of: date) -> DataFrame:
    """Aggregate lifetime and recent production per well, scanning the daily fact once via a monthly rollup."""
    is_recent = age_in_days("production_date", as_of) <= RECENT_DAYS
    volume_columns = [*RATE_COLUMNS, "water_bbl"]
    monthly = days.groupBy("eid", month_of("production_date").alias("month")).agg(
        *(or_zero(F.sum(name)).alias(name) for name in volume_columns),
        *(
            F.sum(when(is_recent, col(name))).alias(f"recent_{name}")
            for name in RATE_COLUMNS
        ),
        *(
            count_if(is_recent & all_not_null(name)).alias(f"days_of_{name}")
            for name in RATE_COLUMNS
        ),
        F.max("production_date").alias("last_date"),
    )
    return (
        monthly.withColumn("boe", boe("oil_bbl", "gas_mcf"))
        .groupBy("eid")
        .agg(
            *(
                F.sum(name).alias(f"cumulative_{name}")
                for name in [*volume_columns, "boe"]
            ),
            *(
                try_divide(F.sum(f"recent_{name}"), F.sum(f"days_of_{name}")).alias(
                    f"{name}_30d"
                )
                for name in RATE_COLUMNS
            ),
            F.max("boe").alias("peak_boe"),
            time_of_max("boe", "month").alias("peak_month"),
            count_if(col("boe") > 0).alias("producing_months"),
            F.min(when(col("boe") > 0, col("month"))).alias("first_production_month"),
            F.max("month").alias("latest_production_month"),
            F.max("last_date").alias("last_record_date"),
        )
    )


def _summarize_financials(statements: DataFrame) -> DataFrame:
    totals = [
        F.sum(name).cast(LEDGER_TOTAL_TYPE).alias(name)
        for name in ("revenue", "operating_expense", "net_income")
    ]
    return statements.groupBy("eid").agg(*totals, count("*").alias("statement_months"))


def _summarize_downtime(outages: DataFrame, as_of: date) -> DataFrame:
    is_recent = col("event_start") >= add_months(date_literal(as_of), -RECENT_MONTHS)
    return outages.groupBy("eid").agg(
        F.sum("event_hours").alias("downtime_hours"),
        count_if(is_recent).alias("events_12m"),
        count("*").alias("downtime_event_count"),
    )


def _join_well_summaries(wells: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join the summaries to `wells`. Each has one row per well and is already partitioned by the join key."""
    for summary in summaries:
        wells = wells.join(summary, "eid", "left")
    return wells


@model(
    merged_wells,
    production_daily,
    operating_statement_monthly,
    drilling_summary,
    completion_summary,
    downtime_events,
    key=["eid"],
    layout=WELL_CLUSTERED_LAYOUT,
    after=[golden_wells, production_monthly],
)
def well_scorecard(
    wells: DataFrame,
    days: DataFrame,
    statements: DataFrame,
    drilling: DataFrame,
    treatments: DataFrame,
    outages: DataFrame,
    *,
    as_of: date,
) -> DataFrame:
    """Build a scorecard for each golden well. Each domain is aggregated to one row per well before the join."""
    joined = _join_well_summaries(
        wells.select("eid", "well_name", "status"),
        drilling.drop("job_count"),
        treatments,
        _summarize_production(days, as_of),
        _summarize_financials(statements),
        _summarize_downtime(outages, as_of),
    )
    return joined.select(
        "eid",
        "well_name",
        "status",
        "cumulative_boe",
        "peak_boe",
        "peak_month",
        "producing_months",
        "revenue",
        "net_income",
        "drilling_cost",
        "npt_share",
        "proppant_per_ft",
        "downtime_hours",
        "events_12m",
        "oil_bbl_30d",
        age_in_days("last_record_date", as_of).alias("days_since_record"),
        is_true(col("cumulative_boe") > 0).alias("has_production"),
        all_not_null("revenue").alias("has_statement"),
        all_not_null("drilling_cost").alias("has_drilling"),
        all_not_null("job_count").alias("has_completion"),
        all_not_null("events_12m").alias("has_downtime"),
    )


@model(
    well_classes,
    production_daily,
    operating_statement_monthly,
    drilling_summary,
    completion_summary,
    downtime_events,
    key=["eid"],
    layout=WELL_CLUSTERED_LAYOUT,
    after=[golden_wells, production_monthly],
)
def well_lifetime_totals(
    wells: DataFrame,
    days: DataFrame,
    statements: DataFrame,
    drilling: DataFrame,
    treatments: DataFrame,
    outages: DataFrame,
    *,
    as_of: date,
) -> DataFrame:
    """Supplement the scorecard with lifetime volumes, operating expense, rig hours and treatments per golden well."""
    return _join_well_summaries(
        wells.select("eid", "basin"),
        drilling.withColumnRenamed("job_count", "drilling_job_count"),
        treatments.withColumnRenamed("job_count", "stimulation_job_count"),
        _summarize_production(days, as_of),
        _summarize_financials(statements),
        _summarize_downtime(outages, as_of),
    ).select(
        "eid",
        "basin",
        "cumulative_oil_bbl",
        "cumulative_gas_mcf",
        "cumulative_water_bbl",
        "first_production_month",
        "latest_production_month",
        "operating_expense",
        "statement_months",
        "drilling_job_count",
        "drilling_hours",
        "npt_hours",
        "stimulation_job_count",
        "stages",
        "proppant_lb",
        "fluid_bbl",
        "treated_ft",
        "downtime_event_count",
        "last_record_date",
        "gas_mcf_30d",
    )
