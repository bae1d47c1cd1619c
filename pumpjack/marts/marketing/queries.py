"""Entry points that run the gas marketing models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.marketing import gas, prices
from pumpjack.plans.run import evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF


def shrink_and_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gas shrink and NGL yield for each plant statement, on both the allocated and settled basis."""
    return evaluate(spark, source_dir, gas.shrink_and_yield)


def shrink_yield_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly shrink and yield per business unit, used as inputs to economic runs."""
    return publish(spark, source_dir, output_dir, gas.shrink_yield_monthly)


def price_curve(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the latest price for each index, product and delivery date."""
    return publish(spark, source_dir, output_dir, prices.price_curve, as_of=as_of)


def gas_contracts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish gas contracts with their terms and statement totals."""
    return publish(spark, source_dir, output_dir, gas.gas_contracts, as_of=as_of)
