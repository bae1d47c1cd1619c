"""Entry points that run the drilling models against a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.drilling import (
    activity,
    completions,
    jobs,
    open_jobs,
    reviews,
    spend_model,
    wellbores,
)
from pumpjack.marts.drilling.metrics import MetricRequest
from pumpjack.plans.run import run_incremental_loads, evaluate, publish
from pumpjack.settings import DEFAULT_ACQUISITION_DATE, DEFAULT_AS_OF


def drilling_jobs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the job dimension table."""
    return publish(spark, source_dir, output_dir, jobs.drilling_jobs)


def job_plan_variance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the schedule variance of each phase and the cost variance of each budget."""
    return publish(spark, source_dir, output_dir, jobs.job_plan_variance)


def drilling_costs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load new cost lines and reprocess those whose report, job or well has changed."""
    return run_incremental_loads(
        spark,
        source_dir,
        output_dir,
        activity.drilling_costs,
        with_parents=True,
        as_of=as_of,
    )


def drilling_time(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rig time fact table, warning about null or negative hours."""
    return publish(spark, source_dir, output_dir, activity.drilling_time)


def npt_and_safety_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish non-productive time (NPT) events, safety checks and incidents as one fact table."""
    return publish(spark, source_dir, output_dir, activity.npt_and_safety_events)


def daily_drilling(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish cost, time, NPT and safety totals per daily report."""
    return publish(spark, source_dir, output_dir, activity.daily_drilling)


def drilling_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return drilling cost, hours and NPT share per well."""
    return evaluate(spark, source_dir, activity.drilling_summary)


def stimulations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fracturing treatments that were pumped."""
    return publish(spark, source_dir, output_dir, completions.stimulations)


def completion_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stage, proppant and fluid totals per well across all treatments."""
    return evaluate(spark, source_dir, completions.completion_summary)


def well_equipment(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each well's downhole equipment and inferred lift type."""
    return publish(spark, source_dir, output_dir, completions.well_equipment)


def wellbore_zones(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish wellbores with their profile and zones with their abandonment status."""
    return publish(spark, source_dir, output_dir, wellbores.wellbore_zones)


def survey_stations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish directional survey stations, flagging the last station of each survey."""
    return publish(spark, source_dir, output_dir, wellbores.survey_stations)


def well_status_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each well's status history as date ranges for point-in-time queries."""
    return evaluate(spark, source_dir, wellbores.well_status_intervals)


def canonical_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current state of each drilling well: its latest wellbore and last two statuses."""
    return evaluate(spark, source_dir, wellbores.canonical_wells)


def cost_time_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cost, schedule and NPT metrics by job category and rig."""
    return evaluate(spark, source_dir, reviews.cost_time_metrics)


def completion_safety_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return budget, stimulation and safety metrics by job category and start year."""
    return evaluate(spark, source_dir, reviews.completion_safety_metrics)


def metrics_on_request(
    spark: SparkSession, source_dir: str, request: MetricRequest = reviews.STATE_REVIEW
) -> DataFrame:
    """Run an ad hoc metric request. Defaults to cost, time and safety metrics by state and job category."""
    return evaluate(spark, source_dir, request.as_model("metrics_on_request"))


def spend_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a classifier on labeled cost lines and predict the spend category of every line."""
    return evaluate(spark, source_dir, spend_model.spend_category_model)


def recent_jobs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the engineering report of recent jobs with budget, cost and hours."""
    return publish(spark, source_dir, output_dir, reviews.recent_jobs, as_of=as_of)


def drilling_spend_by_well(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return job costs and vendor counts by well and spend category."""
    return evaluate(spark, source_dir, reviews.drilling_spend_by_well)


def rig_time_by_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return logged and productive rig hours by job category and activity."""
    return evaluate(spark, source_dir, reviews.rig_time_by_activity)


def event_losses_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lost hours and cost of NPT events and incidents by category and year."""
    return evaluate(spark, source_dir, reviews.event_losses_by_category)


def stimulation_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average treatment size and cost by stimulation type and year."""
    return evaluate(spark, source_dir, reviews.stimulation_by_type)


def stale_open_jobs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    acquisition_date: date = DEFAULT_ACQUISITION_DATE,
    legacy_categories: Sequence[str] = (),
) -> DataFrame:
    """Publish open jobs with their latest activity, warning about stale ones."""
    settings = {
        "as_of": as_of,
        "acquisition_date": acquisition_date,
        "legacy_job_categories": legacy_categories,
    }
    return publish(spark, source_dir, output_dir, open_jobs.stale_open_jobs, **settings)
