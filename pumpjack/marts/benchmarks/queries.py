"""Run the third-party benchmark models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.benchmarks import peers
from pumpjack.plans.run import evaluate
from pumpjack.settings import DEFAULT_AS_OF


def benchmark_wells(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return peer operators' wells with efficiency metrics, a size class and a data quality score."""
    return evaluate(spark, source_dir, peers.benchmark_wells, as_of=as_of)


def benchmark_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return peer operators' monthly production rates and ratios with a data quality score."""
    return evaluate(spark, source_dir, peers.benchmark_production)


def benchmark_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return standardized metrics for peer operators' casing, cement and consumables."""
    return evaluate(spark, source_dir, peers.benchmark_materials)


def benchmark_consumables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return peer operators' proppant and chemical usage per lateral foot, with each well's first-year oil class."""
    return evaluate(spark, source_dir, peers.benchmark_consumables)
