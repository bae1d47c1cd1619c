"""Run the forecast and economics models from a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.functions.dates import date_literal
from pumpjack.marts.planning import economics, forecasts, reserves
from pumpjack.plans.run import run_incremental_loads, evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF, DEFAULT_SCENARIOS

# Dates on which the planning system's data was re-extracted.
EXTRACTION_CUTOFFS = (date(2025, 1, 1), date(2025, 6, 1))


def forecast_parameters(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the EUR and initial decline of each forecast, with classifications for screening."""
    return evaluate(spark, source_dir, forecasts.forecast_parameters, as_of=as_of)


def forecast_segments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per forecast decline segment."""
    return publish(spark, source_dir, output_dir, forecasts.forecast_segments)


def forecast_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the P10-P90 range and data quality flag of each probabilistic forecast."""
    return evaluate(spark, source_dir, forecasts.forecast_uncertainty)


def forecast_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per planning well, summarizing its latest forecasts."""
    return publish(spark, source_dir, output_dir, forecasts.forecast_summary)


def forecast_by_phase(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write oil, gas and water EUR as columns for each well and forecast set."""
    return publish(spark, source_dir, output_dir, forecasts.forecast_by_phase)


def economics_monthly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load new monthly economics, and reprocess months whose parent run has changed."""
    return run_incremental_loads(
        spark,
        source_dir,
        output_dir,
        economics.economics_monthly,
        with_parents=True,
        as_of=as_of,
    )


def economics_variance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each economic run's variance from its baseline."""
    return publish(spark, source_dir, output_dir, economics.economics_variance)


def capital_efficiency(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return capital efficiency metrics per run and month."""
    return evaluate(spark, source_dir, economics.capital_efficiency, as_of=as_of)


def economics_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly economics in long format, with one row per metric."""
    return evaluate(spark, source_dir, economics.economics_long)


def reserves_wells(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    approved_scenarios: Sequence[str] = DEFAULT_SCENARIOS,
) -> DataFrame:
    """Write the wells, monthly economics and forecasts of the approved scenarios, and return the wells."""
    models = [
        reserves.reserves_wells,
        reserves.reserves_economics,
        reserves.reserves_forecasts,
    ]
    return publish(
        spark, source_dir, output_dir, *models, approved_scenarios=approved_scenarios
    )


def economics_history(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Return each run's projections for lookback analysis: months before `as_of`, optionally from `since` onward."""
    history = evaluate(spark, source_dir, economics.economics_history, as_of=as_of)
    return (
        history.where(history["econ_month"] >= date_literal(since))
        if since
        else history
    )


def planning_wells(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the planning system's wells with their depth and lateral class."""
    return publish(spark, source_dir, output_dir, reserves.planning_wells)


def planning_runs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue of projects and their runs, with approved runs flagged."""
    return publish(spark, source_dir, output_dir, reserves.planning_runs)


def reserves_economics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly economics included in corporate reserves."""
    return publish(spark, source_dir, output_dir, reserves.reserves_economics)


def reserves_forecasts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecasts of the projects included in corporate reserves."""
    return publish(spark, source_dir, output_dir, reserves.reserves_forecasts)


def partial_update_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    update_columns: Sequence[str] = economics.RUN_TIMESTAMP_COLUMNS,
    cutoffs: Sequence[date] = EXTRACTION_CUTOFFS,
) -> DataFrame:
    """Upsert re-extracted months one batch at a time, updating only `update_columns` on existing rows."""
    target_model = economics.economics_as_first_loaded
    target_model = replace(
        target_model,
        incremental=replace(target_model.incremental, update_columns=update_columns),
    )
    return run_incremental_loads(
        spark, source_dir, output_dir, target_model, with_parents=True, cutoffs=cutoffs
    )
