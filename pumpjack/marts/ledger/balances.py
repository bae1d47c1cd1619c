"""The monthly trial balance, its rollup by account class and its voucher-level drilldown."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode_outer,
    greatest,
    lead,
    least,
    lit,
    when,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import (
    date_literal,
    month_start_before,
    month_of,
    month_range,
)
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.marts.ledger.accounts import account_classes, chart_of_accounts
from pumpjack.marts.ledger.sources import ACCOUNTS, COMPANIES, LEDGER, LEDGER_TOTAL_TYPE
from pumpjack.operators.joins import LookupStep, keep_matching, lookup, chain_lookups
from pumpjack.plans.model import model
from pumpjack.storage.layout import Layout

ACCOUNT_MONTH_KEYS = ["company_id", "account_id", "journal_month"]
VOUCHER_MODULE_KEYS = [*ACCOUNT_MONTH_KEYS, "voucher_id", "source_module"]
CLASS_MONTH_KEYS = [
    "company_id",
    "journal_month",
    "interest_type",
    "commodity_type",
    "expense_class",
]


def _sum_net_value_where(condition: Column) -> Column:
    return sum_where(condition, "net_value").cast(LEDGER_TOTAL_TYPE)


def _debit_credit_aggregates() -> list[Column]:
    value = col("net_value")
    is_posted = col("is_posted")
    conditions = {"debits": value > 0, "credits": value < 0}
    return [
        F.abs(_sum_net_value_where(is_posted & condition)).alias(name)
        for name, condition in conditions.items()
    ]


@model(
    LEDGER,
    COMPANIES,
    chart_of_accounts,
    key=ACCOUNT_MONTH_KEYS,
    layout=Layout(cluster_by=["company_id"]),
)
def trial_balance(
    lines: DataFrame, companies: DataFrame, accounts: DataFrame, *, as_of: date
) -> DataFrame:
    """Return monthly balances per company and account, gap-filled from the first posting through the month before `as_of`.

    Later months appear only if they have lines. Undated lines get a separate row, excluded from the monthly balances.
    """
    posted_lines = lines.where("is_posted").withColumn(
        "journal_month", month_of("journal_date")
    )
    monthly_totals = posted_lines.groupBy(*ACCOUNT_MONTH_KEYS).agg(
        count("*").alias("line_count"), *_debit_credit_aggregates()
    )

    month = col("journal_month")
    net_change = col("debits") - col("credits")
    account_window = Window.partitionBy(
        "company_id", "account_id", month.isNull()
    ).orderBy(month)
    fill_end_month = least(
        add_months(lead(month).over(account_window), -1),
        date_literal(month_start_before(as_of)),
    )
    running_balances = monthly_totals.withColumns(
        {
            "closing_balance": F.sum(net_change).over(account_window),
            "idle_until": fill_end_month,
        }
    )
    gap_filled = running_balances.withColumn(
        "month", explode_outer(month_range(month, greatest(month, "idle_until")))
    )
    measures = ["line_count", "debits", "credits"]
    gap_filled = gap_filled.withColumns(
        {name: when(month.eqNullSafe(col("month")), col(name)) for name in measures}
    )

    return chain_lookups(
        gap_filled.withColumns(
            {"journal_month": col("month")} | {name: or_zero(name) for name in measures}
        ),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
        LookupStep(accounts, "account_id"),
    ).select(
        *ACCOUNT_MONTH_KEYS,
        "company_code",
        "main_account",
        "sub_account",
        "account_class",
        "line_count",
        (col("closing_balance") - net_change).alias("opening_balance"),
        "debits",
        "credits",
        "closing_balance",
    )


@model(
    LEDGER,
    COMPANIES,
    ACCOUNTS,
    key=VOUCHER_MODULE_KEYS,
    layout=Layout(
        period_of="journal_month",
        cluster_by=["company_id", "journal_month", "account_id"],
    ),
)
def ledger_drilldown(
    lines: DataFrame, companies: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate monthly account activity by voucher and source module, and join each voucher's overall imbalance."""
    module_totals = (
        lines.withColumn("journal_month", month_of("journal_date"))
        .groupBy(*VOUCHER_MODULE_KEYS)
        .agg(
            count("*").alias("line_count"),
            *_debit_credit_aggregates(),
            _sum_net_value_where(~is_true("is_posted")).alias("unposted_value"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    voucher_totals = (
        lines.where(all_not_null("voucher_id"))
        .groupBy("voucher_id")
        .agg(
            count("*").alias("voucher_lines"),
            _sum_net_value_where(lit(True)).alias("voucher_imbalance"),
        )
    )
    return chain_lookups(
        module_totals,
        LookupStep(voucher_totals, "voucher_id"),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
        LookupStep(accounts, {"account_id": "master_id"}, {"account_code": "code"}),
    ).select(
        *VOUCHER_MODULE_KEYS,
        "company_code",
        "account_code",
        "line_count",
        "debits",
        "credits",
        "unposted_value",
        "last_posted_at",
        "voucher_lines",
        "voucher_imbalance",
    )


def get_drilldown_lines(lines: DataFrame, drilldown_rows: DataFrame) -> DataFrame:
    """Filter the persisted staged ledger to the lines that make up the given `ledger_drilldown` rows."""
    lines_with_month = lines.withColumn("journal_month", month_of("journal_date"))
    return keep_matching(
        lines_with_month, drilldown_rows, VOUCHER_MODULE_KEYS, nulls_match=True
    )


@model(
    trial_balance,
    account_classes,
    key=CLASS_MONTH_KEYS,
    layout=Layout(cluster_by=["company_id", "journal_month"]),
)
def ledger_by_account_class(balances: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate posted amounts by company, month, interest type, commodity and expense class.

    Lines with unknown accounts are kept with null classes so that totals reconcile with the trial balance.
    """
    classified_balances = lookup(
        balances.where("line_count > 0"), classes, "account_id"
    )
    totals = [F.sum(name).alias(name) for name in ("line_count", "debits", "credits")]
    net_value = (
        F.sum(col("debits") - col("credits")).cast(LEDGER_TOTAL_TYPE).alias("net_value")
    )
    return (
        classified_balances.withColumnRenamed("commodity", "commodity_type")
        .groupBy(*CLASS_MONTH_KEYS)
        .agg(*totals, net_value)
    )
