"""Run the production models from a source directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pumpjack.functions.dates import month_start_before
from pumpjack.marts.production import allocations, downtime, readings, statuses, volumes
from pumpjack.plans.run import (
    run_incremental_loads,
    evaluate,
    evaluate_with_tests,
    publish,
    store,
)
from pumpjack.settings import DEFAULT_AS_OF


def allocations_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-deleted allocations in oilfield units, after validating that their IDs are unique and not null."""
    return evaluate_with_tests(spark, source_dir, allocations.allocations_staged)


def first_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unit's first record date and first date with hydrocarbon production."""
    return evaluate(spark, source_dir, allocations.first_production)


def net_and_lost_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company's net share of each allocation and the volume lost to downtime."""
    return evaluate(spark, source_dir, allocations.net_and_lost_volumes)


def production_activity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write trailing 7-day and 30-day production flags for each unit and day."""
    return publish(
        spark, source_dir, output_dir, allocations.production_activity, as_of=as_of
    )


def production_day_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each unit's gap-filled daily series, with unreported days flagged."""
    return evaluate(spark, source_dir, allocations.production_day_fill)


def production_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load allocations into the fact table of volumes per completion unit and day."""
    return run_incremental_loads(
        spark, source_dir, output_dir, volumes.production_daily, as_of=as_of
    )


def production_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each well's monthly volumes with its revenue, costs and net income."""
    return publish(spark, source_dir, output_dir, volumes.production_monthly)


def downtime_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each downtime record with the start, end and total hours of its event."""
    return evaluate(spark, source_dir, downtime.downtime_detail)


def downtime_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one row per downtime event, with its well ID."""
    return publish(spark, source_dir, output_dir, downtime.downtime_events, as_of=as_of)


def meter_readings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load readings into the meter fact table, with a separate watermark per meter type."""
    return run_incremental_loads(
        spark, source_dir, output_dir, readings.meter_readings, as_of=as_of
    )


def distribution_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load dispositions into the fact table of each unit's product volumes by outlet."""
    return run_incremental_loads(
        spark, source_dir, output_dir, readings.distribution_daily, as_of=as_of
    )


def production_targets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily target rates with their plan and well."""
    return publish(spark, source_dir, output_dir, readings.production_targets)


def tank_inventory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each tank's daily inventory and inventory change."""
    return publish(spark, source_dir, output_dir, readings.tank_inventory)


def lift_readings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write plunger and rod pump readings to a single table, by well."""
    return publish(spark, source_dir, output_dir, readings.lift_readings)


def completion_measurements(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write well tests, operating parameters and status history as three tables, and return their union."""
    models = [
        readings.well_tests,
        readings.completion_parameters,
        readings.completion_status_history,
    ]
    return store(spark, source_dir, output_dir, models).frame(
        readings.completion_measurements
    )


def facility_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each facility's monthly volumes and inventory change."""
    return publish(spark, source_dir, output_dir, readings.facility_monthly)


def completion_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write each completion's current standardized status."""
    return publish(
        spark, source_dir, output_dir, readings.completion_status, as_of=as_of
    )


def monthly_status_counts(
    spark: SparkSession,
    source_dir: str,
    alias_file: str | None = None,
    last_month: date = month_start_before(DEFAULT_AS_OF),
) -> DataFrame:
    """Return month-end completion counts per standardized status, through `last_month`."""
    settings = {
        "status_alias_file": alias_file,
        "as_of": last_month + timedelta(days=1),
    }
    return evaluate(spark, source_dir, statuses.monthly_status_counts, **settings)
