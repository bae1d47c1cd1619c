"""Entry points that run the ledger models against a source directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.ledger import (
    accounts,
    balances,
    details,
    dimensions,
    lineage,
    reports,
    statement,
)
from pumpjack.marts.ledger.restatements import compute_restatements
from pumpjack.plans.run import (
    run_incremental_loads,
    load_and_diff_since,
    evaluate,
    publish,
    store,
)
from pumpjack.settings import DEFAULT_AS_OF
from pumpjack.sources.tables import LEDGER_LINES


def statement_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the operating statement's layout sheet as rows that can be joined to accounts."""
    return evaluate(spark, source_dir, accounts.statement_map)


def chart_of_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every account with its class and operating statement category."""
    return publish(spark, source_dir, output_dir, accounts.chart_of_accounts)


def ledger_details(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load ledger changes into the denormalized general ledger."""
    return run_incremental_loads(
        spark, source_dir, output_dir, details.ledger_details, as_of=as_of
    )


def operating_statement_lines(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally load ledger changes into the signed lines of the lease operating statement."""
    return run_incremental_loads(
        spark, source_dir, output_dir, statement.operating_statement_lines, as_of=as_of
    )


def operating_statement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, operating expense, taxes and net income per well and month."""
    return evaluate(spark, source_dir, statement.operating_statement_monthly)


def ledger_measure_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return posted volumes and values as separate rows, so that one report grid can show both."""
    return evaluate(spark, source_dir, reports.ledger_measure_rows)


def ledger_operations_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the operations report of recent statement lines, plus a copy with display labels as column names."""
    tables = [reports.ledger_operations_report, reports.ledger_operations_labelled]
    return publish(spark, source_dir, output_dir, *tables, as_of=as_of)


def afe_spend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each AFE with its classifications and net spend."""
    return publish(spark, source_dir, output_dir, dimensions.afe_spend)


def party_directory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish companies, owners, vendors and purchasers with their payment status and terms."""
    return publish(spark, source_dir, output_dir, dimensions.party_directory)


def fiscal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the finance marts' date dimension, with each day's ledger line count."""
    return evaluate(spark, source_dir, dimensions.fiscal_calendar)


def ledger_allocation_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the original entry for each allocated ledger line, or the reason it cannot be resolved."""
    return evaluate(spark, source_dir, lineage.ledger_allocation_roots)


def account_classes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's statement order, interest type, commodity and expense class."""
    return publish(spark, source_dir, output_dir, accounts.account_classes)


def operating_statement_by_line(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full operating statement per company, well and month, including subtotals."""
    return publish(spark, source_dir, output_dir, statement.operating_statement_by_line)


def trial_balance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each account's opening balance, debits, credits and closing balance per company and month."""
    return publish(spark, source_dir, output_dir, balances.trial_balance, as_of=as_of)


def ledger_drilldown(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly account activity by voucher and source module, along with the underlying staged ledger."""
    warehouse = store(
        spark,
        source_dir,
        output_dir,
        [balances.ledger_drilldown],
        staged_feeds=[LEDGER_LINES],
    )
    return warehouse.frame(balances.ledger_drilldown)


def ledger_by_account_class(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish posted amounts by company, month, interest type, commodity and expense class."""
    return publish(spark, source_dir, output_dir, balances.ledger_by_account_class)


def ledger_restatements(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    closed_on: date = date(DEFAULT_AS_OF.year, 1, 1),
) -> DataFrame:
    """Load the ledger and report how much closed-month totals were restated by changes that arrived since `closed_on`."""
    [changes] = load_and_diff_since(
        spark, source_dir, output_dir, [details.ledger_details], closed_on
    ).values()
    return compute_restatements(changes, closed_on)
