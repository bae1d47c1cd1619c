"""Detect and classify stale open jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from pumpjack.functions.dates import age_in_days, date_literal, day_of
from pumpjack.functions.nulls import is_true
from pumpjack.functions.rules import classify
from pumpjack.marts.drilling.activity import drilling_costs, drilling_time
from pumpjack.marts.drilling.jobs import drilling_jobs
from pumpjack.marts.wells.golden import merged_wells
from pumpjack.operators.checks import WARN, expression
from pumpjack.operators.joins import LookupStep, chain_lookups
from pumpjack.plans.model import model

INACTIVE_DAYS = 30
LONG_OPEN_DAYS = 90


@model(
    drilling_jobs,
    drilling_time,
    drilling_costs,
    merged_wells,
    key=["job_id"],
    checks=[expression("job_is_not_stale", "not is_stale", WARN)],
)
def stale_open_jobs(
    jobs: DataFrame,
    logs: DataFrame,
    costs: DataFrame,
    wells: DataFrame,
    *,
    as_of: date,
    acquisition_date: date,
    legacy_job_categories: Sequence[str],
) -> DataFrame:
    """Return open jobs with their latest activity, classified as legacy, possibly active or a close-out gap."""
    activity = {"last_time_log_date": logs, "last_cost_date": costs}
    latest_dates = [
        df.groupBy("job_id").agg(F.max("report_date").alias(name))
        for name, df in activity.items()
    ]
    lookup_steps = [
        *(LookupStep(dates, "job_id") for dates in latest_dates),
        LookupStep(wells, "eid", ["well_name"]),
    ]

    days_open = age_in_days("started_at", as_of)
    days_inactive = age_in_days(greatest(*activity), as_of)
    is_pre_acquisition = day_of("started_at") < date_literal(acquisition_date)
    is_legacy = is_true(
        is_pre_acquisition | col("category").isin(list(legacy_job_categories))
    )
    has_recent_log = is_true(age_in_days("last_time_log_date", as_of) < INACTIVE_DAYS)
    category_rules = [
        (is_legacy, "legacy_acquisition"),
        (days_inactive < INACTIVE_DAYS, "possibly_active"),
    ]
    return chain_lookups(jobs.where("is_active"), *lookup_steps).select(
        "job_id",
        "eid",
        "well_name",
        "category",
        "started_at",
        days_open.alias("days_open"),
        *activity,
        days_inactive.alias("days_since_activity"),
        classify(category_rules, "close_out_gap").alias("stale_category"),
        is_true(~is_legacy & (days_open >= LONG_OPEN_DAYS) & ~has_recent_log).alias(
            "is_stale"
        ),
    )
