"""Entry points for running the receivable, payable and partner models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.subledger import partners, payables, receivables
from pumpjack.plans.run import run_incremental_loads, evaluate, publish
from pumpjack.settings import DEFAULT_AS_OF


def receivable_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the remaining balance and open status of each receivable invoice."""
    return evaluate(spark, source_dir, receivables.receivable_balances)


def receivable_aging(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish receivable balances by aging bucket."""
    return publish(
        spark, source_dir, output_dir, receivables.receivable_aging, as_of=as_of
    )


def receivable_detail(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invoices and movements that make up each receivable balance."""
    return publish(spark, source_dir, output_dir, receivables.receivable_detail)


def payable_activity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each vendor invoice with its payment totals, days to first payment and overdue status."""
    return publish(
        spark, source_dir, output_dir, payables.payable_activity, as_of=as_of
    )


def check_register(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a combined register of vendor and owner checks."""
    return publish(spark, source_dir, output_dir, payables.check_register)


def partner_billing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the costs billed to partners, clustered by well, owner and date."""
    return publish(spark, source_dir, output_dir, partners.partner_billing)


def revenue_distribution(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load revenue lines into the revenue distribution fact table."""
    return run_incremental_loads(
        spark, source_dir, output_dir, partners.revenue_distribution, as_of=as_of
    )


def owner_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each owner's monthly revenue, billed costs and running balance."""
    return evaluate(spark, source_dir, partners.owner_statements)


def receivable_register(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all receivable invoices with their type and status codes mapped to labels."""
    return publish(spark, source_dir, output_dir, receivables.receivable_register)
