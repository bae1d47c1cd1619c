"""Entry points that run the ownership models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.ownership import audit, company, decks, transfers
from pumpjack.plans.run import evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF


def interest_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every interest on every deck revision, clustered by well, owner and deck type."""
    return publish(spark, source_dir, output_dir, decks.interest_history)


def well_owners(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest interest of each owner in each well."""
    return publish(spark, source_dir, output_dir, decks.well_owners)


def interests_in_force(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the interests in effect on the as-of date, after normalizing sentinel dates."""
    return evaluate(spark, source_dir, decks.interests_in_force, as_of=as_of)


def company_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the company's current working and revenue interests for wells in the planning system."""
    return evaluate(spark, source_dir, company.company_interest)


def lease_nri(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each lease's net revenue interest per product, used as an input to economic runs."""
    return publish(spark, source_dir, output_dir, company.lease_nri)


def revenue_interest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each revenue line's interest against the owner's interest on the deck effective at the time."""
    return evaluate(spark, source_dir, audit.revenue_interest_audit)


def ownership_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the interests added, removed, increased or decreased between a well's consecutive decks."""
    return publish(spark, source_dir, output_dir, transfers.ownership_changes)
