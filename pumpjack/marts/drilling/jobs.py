"""Job dimension and planned-versus-actual variance models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from pumpjack.functions.dates import days_between
from pumpjack.functions.nulls import ColumnOrName, is_true, all_not_null, to_column
from pumpjack.functions.units import to_unit
from pumpjack.marts.wells.golden import drilling_eids
from pumpjack.operators.checks import WARN, in_range
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import ForeignKey, model
from pumpjack.sources.tables import DRILLING_RECORDS

JOBS = DRILLING_RECORDS.staged("job")

JOB_FOREIGN_KEY = ForeignKey("job_id", JOBS)


@model(JOBS, DRILLING_RECORDS.staged("rig"), key=["job_id"], shared=True)
def job_profiles(jobs: DataFrame, rigs: DataFrame) -> DataFrame:
    """Join each job to its most recent rig."""
    latest_rigs = get_first_per_key(
        rigs, ["job_id"], "ended_at desc, started_at desc, idrec desc"
    )
    profiles = jobs.select(
        col("idrec").alias("job_id"),
        "well_id",
        "category",
        "started_at",
        "ended_at",
        col("ended_at").isNull().alias("is_active"),
        days_between("started_at", "ended_at").alias("duration_days"),
        to_unit("depth_m", "ft").alias("drilled_ft"),
    )
    # Both sides have one row per job and are already partitioned by the join key.
    return profiles.join(
        latest_rigs.select("job_id", col("name").alias("rig_name")), "job_id", "left"
    )


@model(
    job_profiles,
    drilling_eids,
    key=["job_id"],
    checks=[in_range("duration_days", low=0, severity=WARN)],
)
def drilling_jobs(jobs: DataFrame, wells: DataFrame) -> DataFrame:
    """Build the job dimension table."""
    return lookup(jobs, wells, "well_id").select(
        "job_id",
        "eid",
        "category",
        "rig_name",
        "started_at",
        "ended_at",
        "is_active",
        "duration_days",
        "drilled_ft",
    )


@model(DRILLING_RECORDS.staged("phase", "budget"), key=["idrec"])
def plan_items(items: DataFrame) -> DataFrame:
    """Compare planned and actual values: duration in days for phases, and cost for budgets."""

    def choose_by_kind(phase_col: ColumnOrName, budget_col: ColumnOrName) -> Column:
        return when(col("kind") == "phase", to_column(phase_col)).otherwise(
            to_column(budget_col)
        )

    planned = choose_by_kind("duration", "budget")
    actual = choose_by_kind(days_between("started_at", "ended_at"), "cost")
    return items.select(
        "idrec",
        "kind",
        "well_id",
        "job_id",
        choose_by_kind("category", "name").alias("label"),
        planned.alias("planned"),
        actual.alias("actual"),
        (actual - planned).alias("overrun"),
        choose_by_kind(all_not_null("started_at"), all_not_null("cost")).alias(
            "is_realized"
        ),
        is_true(actual > planned).alias("is_over_plan"),
    )


@model(plan_items, drilling_jobs, key=["idrec"], checks=[JOB_FOREIGN_KEY])
def job_plan_variance(items: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the overrun of each phase and budget, with the `eid` of its job's well."""
    return lookup(items, jobs, "job_id", ["eid"]).select(
        "idrec",
        "kind",
        "job_id",
        "eid",
        "label",
        "planned",
        "actual",
        "overrun",
        "is_realized",
        "is_over_plan",
    )
