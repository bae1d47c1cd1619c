"""Lease operating statement: profit and loss per well, built from posted ledger lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.identifiers import eid_of
from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import classify
from pumpjack.marts.ledger.accounts import (
    OPERATING_EXPENSES,
    REVENUE,
    TAXES,
    category_order,
    chart_of_accounts,
    line_items,
)
from pumpjack.marts.ledger.details import (
    LOCATION_KEYS,
    MEASURES,
    cost_centres,
    ledger_details,
)
from pumpjack.marts.ledger.sources import COMPANIES, LEDGER, LEDGER_TOTAL_TYPE
from pumpjack.operators.checks import not_null
from pumpjack.operators.columns import clean_nulls, add_month_columns
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.operators.matching import first_non_null_label
from pumpjack.plans.model import Incremental, model
from pumpjack.storage.layout import Layout

# Maps each subtotal to the category it sums. Net income sums all lines, regardless of category.
SUBTOTALS = {
    "revenue": REVENUE,
    "operating_expense": OPERATING_EXPENSES,
    "taxes": TAXES,
}
STATEMENT_AMOUNTS = [*SUBTOTALS, "net_income"]
# Maps each rollup level below the statement total to the grouping column it adds.
LEVEL_COLUMNS = {"category": "category", "header": "report_header", "line": "line_item"}
STATEMENT_KEYS = ["company_code", "eid", "journal_month"]


def _signed_measure(measure: str) -> Column:
    return when(col("is_subtraction"), -col(measure)).otherwise(col(measure))


def _well_location_eid() -> Column:
    return when(col("location_type") == "Well", eid_of("well_code"))


@model(
    LEDGER,
    chart_of_accounts,
    cost_centres,
    COMPANIES,
    key=["gl_id"],
    shared=True,
    after=[ledger_details],
)
def statement_postings(
    lines: DataFrame, accounts: DataFrame, wells: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return posted lines on statement accounts, preserving the original ledger signs."""
    postings = chain_lookups(
        lines.where("is_posted"),
        LookupStep(accounts.where("is_statement_account"), "account_id", required=True),
        LookupStep(wells, {"well_id": "id"}, {"well_code": "code"}),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
    )
    return clean_nulls(
        add_month_columns(postings, "journal"), dict.fromkeys(MEASURES, 0)
    ).select(
        "gl_id",
        "company_code",
        "well_code",
        first_non_null_label(LOCATION_KEYS).alias("location_type"),
        "journal_date",
        "journal_month",
        "accrual_date",
        "account_id",
        "main_account",
        "sub_account",
        "category",
        "report_header",
        "is_subtraction",
        *MEASURES,
    )


@model(
    statement_postings,
    key=["gl_id"],
    checks=[not_null("gl_id")],
    layout=Layout(
        period_of="journal_month",
        grain="month",
        cluster_by=["company_code", "journal_month", "category"],
    ),
    incremental=Incremental(
        LEDGER,
        lookups={
            chart_of_accounts: ["account_id"],
            cost_centres: ["well_id"],
            COMPANIES: ["company_id"],
        },
    ),
)
def operating_statement_lines(postings: DataFrame) -> DataFrame:
    """Return statement lines, negating the measures of accounts flagged `is_subtraction`."""
    return postings.select(
        "gl_id",
        "company_code",
        "well_code",
        "location_type",
        "journal_month",
        "category",
        "report_header",
        *(_signed_measure(name).alias(f"signed_{name}") for name in MEASURES),
    )


@model(operating_statement_lines, key=["eid", "journal_month"], shared=True)
def operating_statement_monthly(lines: DataFrame) -> DataFrame:
    """Aggregate gross amounts by well and month, using only lines whose location is a well."""
    gross_value = col("signed_gross_value")
    amounts = {
        name: sum_where(col("category") == category, gross_value)
        for name, category in SUBTOTALS.items()
    }
    amounts["net_income"] = F.sum(gross_value)
    totals = [
        amount.cast(LEDGER_TOTAL_TYPE).alias(name) for name, amount in amounts.items()
    ]
    return (
        lines.withColumn("eid", _well_location_eid())
        .where(all_not_null("eid"))
        .groupBy("eid", "journal_month")
        .agg(*totals, count("*").alias("line_count"))
    )


@model(
    statement_postings,
    line_items,
    key=[*STATEMENT_KEYS, "row_level", *LEVEL_COLUMNS.values()],
    layout=Layout(period_of="journal_month", cluster_by=STATEMENT_KEYS),
    after=[operating_statement_lines],
)
def operating_statement_by_line(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up postings to line item, header, category and total level for each company, well and month.

    Lines whose location is not a well are grouped under a null eid.
    """
    account_totals = (
        postings.withColumn("eid", _well_location_eid())
        .groupBy(*STATEMENT_KEYS, "account_id", "category", "report_header")
        .agg(
            count("*").alias("line_count"),
            *(F.sum(_signed_measure(name)).alias(name) for name in MEASURES),
        )
    )
    level_columns = list(LEVEL_COLUMNS.values())
    grouping_sets = [
        [*STATEMENT_KEYS, *level_columns[:depth]]
        for depth in range(len(level_columns) + 1)
    ]
    row_level = classify(
        (
            (grouping(column) == 0, name)
            for name, column in reversed(LEVEL_COLUMNS.items())
        ),
        "total",
    )
    totals = (
        lookup(account_totals, items, "account_id")
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            row_level.alias("row_level"),
            F.max("sheet_order").alias("sheet_order"),
            F.sum("line_count").alias("line_count"),
            *(F.sum(name).cast(LEDGER_TOTAL_TYPE).alias(name) for name in MEASURES),
        )
    )
    # Null out volumes above header level, where they would mix barrels, mcf and gallons.
    is_detail = col("row_level").isin("line", "header")
    detail_columns = {
        name: when(is_detail, col(name))
        for name in ("sheet_order", "gross_volume", "net_volume")
    }
    return totals.withColumns(
        detail_columns | {"category_order": category_order("category")}
    ).select(
        *STATEMENT_KEYS,
        "row_level",
        *level_columns,
        "category_order",
        "sheet_order",
        "line_count",
        *MEASURES,
    )
