"""Entry points that run the well master models against a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.wells import (
    candidates,
    finance,
    golden,
    headers,
    identity,
    stewardship,
)
from pumpjack.plans.run import evaluate, publish


def well_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every well found in an internal system, with the systems that contain it."""
    return evaluate(spark, source_dir, candidates.well_spine)


def well_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each system's preferred record per well, with the number of candidates."""
    return evaluate(spark, source_dir, candidates.well_candidates)


def golden_wells(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one golden record per well, optimized for point lookups by eid, API number and well code."""
    return publish(spark, source_dir, output_dir, golden.golden_wells)


def unit_well_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each production unit's well and match method, so that unresolved units can be investigated."""
    return evaluate(spark, source_dir, golden.unit_well_resolution)


def well_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each well's basin and type, with scores for completeness and reliance on third-party data."""
    return evaluate(spark, source_dir, stewardship.well_classes)


def well_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return wells with conflicting planning and accounting values, for review by data stewards."""
    return evaluate(spark, source_dir, stewardship.well_conflicts)


def well_master_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return data quality metrics for the well master: coverage, conflict and fill rates."""
    return evaluate(spark, source_dir, stewardship.well_master_quality)


def well_vocabularies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardize manually entered well attributes so they can be compared across systems."""
    return evaluate(spark, source_dir, headers.well_vocabularies)


def well_user_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the accounting system's user-defined well attributes as columns."""
    return evaluate(spark, source_dir, headers.well_user_fields)


def well_header(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the engineering report header for each unit and each accounting-only well."""
    return publish(spark, source_dir, output_dir, headers.well_header)


def asset_companies(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each unit's owning company, resolved through an alias file if needed, and the company list."""
    return publish(
        spark, source_dir, output_dir, headers.asset_companies, headers.company_labels
    )


def well_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster records linked by any identifier to detect wells with more than one eid."""
    return evaluate(spark, source_dir, identity.well_identity_clusters)


def finance_wells(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the well dimension for the finance marts, keyed by accounting ID."""
    return publish(spark, source_dir, output_dir, finance.finance_wells)


def golden_well_lineage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the source of each golden field, with each well's configuration, lift method, operator and depths."""
    return publish(spark, source_dir, output_dir, golden.golden_well_lineage)
