"""The chart of accounts and its mapping to the lease operating statement."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lower, struct

from pumpjack.functions.identifiers import account_part
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.functions.rules import (
    classify,
    decode,
    classify_by_keywords,
    map_code_to_group,
)
from pumpjack.marts.ledger.sources import ACCOUNTS
from pumpjack.operators.checks import WARN, expression
from pumpjack.operators.joins import lookup
from pumpjack.operators.sequences import forward_fill
from pumpjack.plans.model import model
from pumpjack.sources.tables import STATEMENT_SHEET

# Keywords that identify the product in a report header, and each product's unit of measure.
PRODUCT_KEYWORDS = {
    "OIL": ["oil"],
    "GAS": ["gas"],
    "NGL": ["ngl", "liquid"],
    "BOE": ["boe"],
}
PRODUCT_UNITS = {"OIL": "BARRELS", "GAS": "MCF", "NGL": "GALLONS"}

ACCOUNT_CLASSES = {
    "R": "REVENUE",
    "X": "EXPENSE",
    "A": "ASSET",
    "L": "LIABILITY",
    "E": "EQUITY",
}

REVENUE = "Revenue"
TAXES = "Production & Ad Valorem Taxes"
WORKOVERS = "Workover Expenses"
OPERATING_EXPENSES = "Lease Operating Expenses"
CAPITAL = "Capital Expenses"
# Statement categories in report order, mapped to their report headers.
CATEGORIES = {
    REVENUE: [
        "OIL REVENUE",
        "GAS REVENUE",
        "NGL REVENUE",
        "OIL REVENUE DEDUCTS",
        "GAS REVENUE DEDUCTS",
        "NGL REVENUE DEDUCTS",
    ],
    "Other Income": ["OVERHEAD INCOME", "WELL SERVICING INCOME", "MISC INCOME"],
    TAXES: [
        "OIL PRODUCTION TAXES",
        "GAS PRODUCTION TAXES",
        "NGL PRODUCTION TAXES",
        "AD VAL TAXES",
    ],
    WORKOVERS: ["WORKOVER EXPENSES"],
    "P & A Expenses": ["P&A"],
    OPERATING_EXPENSES: [
        "LEASE MAINTENANCE",
        "SERVICES & REPAIRS",
        "SURFACE EQUIPMENT",
        "RENTAL EQUIPMENT",
        "WELL SERVICING & DH EQUIP",
        "COMPANY LABOR",
        "CONTRACT LABOR & SUPERVISION",
        "CHEMICALS & TREATING",
        "3RD PTY WTR & DSPL",
        "COMPANY WTR & DISPOSAL",
        "FUEL & POWER",
        "WEATHER",
        "COPAS OVERHEAD",
        "NON-OP LOE",
        "MIDSTREAM GL INJECTION",
        "OTHER",
    ],
    CAPITAL: ["DEV CAPEX", "MIDSTREAM CAPEX"],
    "Leasehold": ["O&G LEASEHOLD"],
    "Midstream": ["MIDSTREAM DEAL COSTS"],
    "Inventory": ["INVENTORY"],
    "Derivatives": ["HEDGE SETTLEMENTS", "CANCELED HEDGES"],
    "G&A": [
        "CMPNY PR & BNFT",
        "CNSL & CNTR EMP",
        "HARDWR & SOFTWR",
        "OFFICE RENT",
        "CORP FEES",
        "CORP INSURANCE",
        "AUDIT",
        "LEGAL",
        "REAL PROP TAX",
        "TRAVEL",
        "UTIL & INTERNET",
        "VEHICLES",
        "SUPPLIES & EQP",
        "MISCELLANEOUS",
    ],
}

# Interest types in order of precedence, mapped to (account name regex, SQL predicate on the account code).
INTEREST_TYPES = {
    "Working Interest": ("wi|working", "sub_account = '1'"),
    "Overriding Royalty": ("orri|overriding", "sub_account = '3'"),
    "Royalty Interest": ("ri|royalty", "sub_account = '2'"),
    "Hedging": ("hedge", "sub_account like '2_%'"),
    "Accruals": ("accrued", "sub_account = '5'"),
    "Deductions": ("deduct", "main_account in ('84', '85', '86', '87')"),
}
SALES_ACCOUNTS = {"701": "OIL", "702": "GAS", "703": "NGL"}
CAPITAL_MAIN_ACCOUNTS = ["301", "310", "328"]
# Statement sort keys grouped by expense class.
EXPENSE_SORT_KEYS = {
    "WORKOVER": ["WORKOVER", "CAP PROD/WKOVR"],
    "ABANDONMENT": ["P&A"],
    "DERIVATIVE": ["HEDGES"],
}


def category_order(category: str) -> Column:
    """Return a category's 1-based position on the statement, or null for an unknown category."""
    return decode(
        category, {name: position for position, name in enumerate(CATEGORIES, start=1)}
    )


@model(STATEMENT_SHEET.staged(), key=["sheet_row"])
def statement_map(sheet: DataFrame) -> DataFrame:
    """Flatten the statement layout sheet into self-contained rows.

    A section's line number and header appear only on its first row, which may be a title, so they are
    forward-filled before title rows are dropped. The sheet is one manually maintained page and does not grow with the data.
    """
    logic = col("logic")
    filled_sheet = forward_fill(sheet, ["sheet_row"], ["line", "report_header"])
    product = classify_by_keywords("report_header", PRODUCT_KEYWORDS, "OTHER")
    units_by_value_type = {
        "NET VALUE AMT": "DOLLARS",
        "NET QTY AMT": decode(product, PRODUCT_UNITS),
    }
    return filled_sheet.where(
        all_not_null("account") | ~is_true(logic.startswith("TITLE ONLY"))
    ).select(
        "sheet_row",
        col("line").try_cast("int").alias("line_number"),
        "report_header",
        "account",
        account_part("account", 1).alias("main_account"),
        account_part("account", 2).alias("sub_account"),
        "key_sort",
        "name",
        "value_type",
        is_true(logic == "SUBTRACT").alias("is_subtraction"),
        is_true(logic.startswith("CALC") | logic.startswith("SUM")).alias(
            "is_calculated"
        ),
        is_true(logic.contains("HIDDEN ROW")).alias("is_hidden"),
        product.alias("product"),
        decode("value_type", units_by_value_type).alias("unit"),
    )


@model(
    ACCOUNTS,
    statement_map,
    key=["account_id"],
    checks=[
        expression(
            "statement_account_has_category",
            "category is not null or not is_statement_account",
            WARN,
        )
    ],
    shared=True,
)
def chart_of_accounts(
    accounts: DataFrame, layout: DataFrame, *, own_categories: Mapping[str, str]
) -> DataFrame:
    """Return one row per account with its class and statement category, even if it maps to several statement rows."""
    layout_by_account = layout.groupBy("account").agg(
        bool_or("is_subtraction").alias("subtracts"),
        F.max("report_header").alias("report_header"),
    )
    return lookup(accounts, layout_by_account, {"code": "account"}).select(
        col("master_id").alias("account_id"),
        "main_account",
        "sub_account",
        decode("type_code", ACCOUNT_CLASSES, "OTHER").alias("account_class"),
        all_not_null("subtracts").alias("is_statement_account"),
        is_true("subtracts").alias("is_subtraction"),
        "report_header",
        decode(
            "report_header",
            own_categories,
            map_code_to_group("report_header", CATEGORIES),
        ).alias("category"),
    )


@model(ACCOUNTS, statement_map, chart_of_accounts, key=["account_id"])
def account_classes(
    accounts: DataFrame, layout: DataFrame, chart: DataFrame
) -> DataFrame:
    """Return each account's reporting attributes: statement order, interest type, commodity and expense class."""
    layout_by_account = layout.groupBy("account").agg(
        F.max(struct("report_header", "sheet_row", "line_number")).alias("row"),
        F.max("key_sort").alias("key_sort"),
        F.max("product").alias("product"),
        bool_or(col("value_type") == "NET QTY AMT").alias("has_volume_line"),
    )
    name = lower("name")
    type_code = col("type_code")
    interest_rules = [
        (name.rlike(pattern) | expr(predicate), label)
        for label, (pattern, predicate) in INTEREST_TYPES.items()
    ]
    fallback_expense_rules = [
        (
            all_not_null("key_sort") & type_code.isin("R", "X"),
            decode(type_code, {"R": "REVENUE", "X": "LOE"}),
        ),
        (col("main_account").isin(CAPITAL_MAIN_ACCOUNTS), "CAPITAL"),
        (type_code == "R", "REVENUE"),
        (type_code == "X", "OPERATING"),
    ]
    accounts = lookup(accounts, chart, {"master_id": "account_id"}, ["category"])
    return lookup(accounts, layout_by_account, {"code": "account"}).select(
        col("master_id").alias("account_id"),
        "code",
        "name",
        is_true(type_code.isin("R", "X")).alias("is_income_statement_account"),
        category_order("category").alias("category_order"),
        "row.line_number",
        is_true("has_volume_line").alias("has_volume_line"),
        classify(interest_rules, "Base").alias("interest_type"),
        coalesce("product", decode("main_account", SALES_ACCOUNTS, "OTHER")).alias(
            "commodity"
        ),
        map_code_to_group(
            "key_sort", EXPENSE_SORT_KEYS, classify(fallback_expense_rules, "OTHER")
        ).alias("expense_class"),
    )


@model(ACCOUNTS, statement_map, key=["account_id"])
def line_items(accounts: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the line item name and sort order of each statement account."""
    layout_by_account = layout.groupBy("account").agg(
        F.max("name").alias("line_item"), F.max("sheet_row").alias("sheet_order")
    )
    statement_accounts = lookup(
        accounts, layout_by_account, {"code": "account"}, required=True
    )
    return statement_accounts.select(
        col("master_id").alias("account_id"), "line_item", "sheet_order"
    )
