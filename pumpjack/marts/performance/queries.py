"""Entry points that run the well performance models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.performance import comparisons, curves, scorecard
from pumpjack.plans.run import evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF


def well_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the scorecard from the raw tables and publish it, optimized for lookups by eid."""
    return publish(spark, source_dir, output_dir, scorecard.well_scorecard, as_of=as_of)


def capital_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile field cost estimates with capital booked in the ledger."""
    return evaluate(spark, source_dir, comparisons.capital_reconciliation)


def forecast_versus_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each well's monthly production with its reserves forecast."""
    return evaluate(spark, source_dir, comparisons.forecast_versus_actual)


def approx_type_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate daily rate quantiles across all units, by month on production."""
    return evaluate(spark, source_dir, curves.approx_type_curve)


def decline_curve_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a decline curve to each unit's production history, for comparison with the planned decline."""
    return evaluate(spark, source_dir, curves.decline_curve_fit)


def well_lifetime_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each well's lifetime oil, gas, water, operating expense, rig hours and stages."""
    return publish(
        spark, source_dir, output_dir, scorecard.well_lifetime_totals, as_of=as_of
    )


def cost_versus_budget(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each AFE's monthly booked costs compared with its drilling job budgets."""
    return publish(spark, source_dir, output_dir, comparisons.cost_versus_budget)
