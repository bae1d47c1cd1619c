"""Entry points for running the data quality monitors against a source directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.quality import feeds, ledger
from pumpjack.operators.checks import Rule
from pumpjack.plans.run import evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF


def ledger_rule_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = ledger.LEDGER_RULES,
) -> DataFrame:
    """Validate all ledger lines and publish the results. Only the stored table includes severity, for alerting."""
    return publish(
        spark, source_dir, output_dir, ledger.ledger_rule_checks(rules)
    ).drop("severity")


def ledger_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the companies and journal dates for which the ledger is out of balance."""
    return evaluate(spark, source_dir, ledger.ledger_balance_check)


def ledger_daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return anomaly scores for each journal date relative to all prior dates."""
    return evaluate(spark, source_dir, ledger.ledger_daily_anomalies)


def load_gap_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return anomaly scores for each day's longest gap between ledger syncs."""
    return evaluate(spark, source_dir, ledger.load_gap_anomalies)


def ledger_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return summary statistics for the main ledger columns."""
    return evaluate(spark, source_dir, ledger.ledger_profile)


def ledger_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five most frequent values in each descriptive ledger column."""
    return evaluate(spark, source_dir, ledger.ledger_top_values)


def approx_ledger_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct counts of wells, vouchers and vendors per company and year."""
    return evaluate(spark, source_dir, ledger.approx_ledger_cardinality)


def source_freshness(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the freshness status of each feed."""
    return evaluate(spark, source_dir, feeds.source_freshness, as_of=as_of)


def orphan_references(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish counts of orphaned foreign keys in the large fact tables."""
    return publish(spark, source_dir, output_dir, feeds.orphan_references)


def duplicate_unit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the unit-days that would be double-counted without deduplication."""
    return evaluate(spark, source_dir, feeds.duplicate_unit_days)
