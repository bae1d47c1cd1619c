"""Entry points that run the second production system's models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.field import operations
from pumpjack.plans.run import run_incremental_loads, publish
from pumpjack.settings import DEFAULT_AS_OF


def field_assets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the asset dimension, including each asset's completion and route."""
    return publish(spark, source_dir, output_dir, operations.field_assets)


def field_production(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load production and disposition records, with uptime and barrels of oil equivalent."""
    return run_incremental_loads(
        spark, source_dir, output_dir, operations.field_production, as_of=as_of
    )


def field_downtime(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load downtime events, parsing manually entered dates and times on a best-effort basis."""
    return run_incremental_loads(
        spark, source_dir, output_dir, operations.field_downtime, as_of=as_of
    )


def run_tickets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load run tickets, each joined to its tank or meter."""
    return run_incremental_loads(
        spark, source_dir, output_dir, operations.run_tickets, as_of=as_of
    )


def field_asset_readings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load tank, meter and equipment readings."""
    return run_incremental_loads(
        spark, source_dir, output_dir, operations.field_asset_readings, as_of=as_of
    )
