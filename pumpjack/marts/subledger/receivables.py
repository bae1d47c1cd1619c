"""Accounts receivable models: partner invoice balances, aging, detail and register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import age_in_days
from pumpjack.functions.nulls import is_true, or_zero
from pumpjack.functions.rules import band, decode
from pumpjack.marts.ledger.details import cost_centres
from pumpjack.marts.ledger.sources import COMPANIES, OWNERS
from pumpjack.marts.subledger.money import to_money
from pumpjack.operators.checks import not_null
from pumpjack.operators.columns import conform_to_schema
from pumpjack.operators.joins import LookupStep, keep_matching, lookup, chain_lookups
from pumpjack.operators.reshape import union_all, union_distinct_keys
from pumpjack.plans.model import model
from pumpjack.sources.tables import SUBLEDGER_LINES

# Maps each invoice total to the subledger line kind it sums.
MOVEMENT_TOTALS = {
    "payments": "ar_payment",
    "adjustments": "ar_adjustment",
    "netting": "ar_netting",
}

INVOICES = SUBLEDGER_LINES.staged("ar_invoice")
MOVEMENTS = SUBLEDGER_LINES.staged(*MOVEMENT_TOTALS.values())
CLOSEOUTS = SUBLEDGER_LINES.staged("ar_closeout")

ADVANCE, CLOSEOUT = 0, 1
INVOICE_TYPES = dict(
    enumerate(
        ["ADVANCE", "CLOSEOUT", "GAS", "INTEREST", "JIB", "MISC", "REVENUE", "REVSTMT"]
    )
)
STATEMENT_STATUSES = dict(enumerate(["OPEN", "CLOSED", "NEVER"]))

# Inclusive upper bound of each aging bucket, in days.
AGE_BUCKETS = {0: "due_current", 30: "due_1_30", 60: "due_31_60", 90: "due_61_90"}
OLDEST_BUCKET = "due_over_90"

REGISTER_COLUMNS = {
    "invoice_id": ("line_id", "bigint"),
    "company_code": ("company_code", "string"),
    "owner_code": ("owner.code", "string"),
    "owner_name": ("owner.name", "string"),
    "is_billing_held": ("owner.is_held", "boolean"),
    "well_code": ("well_code", "string"),
    "voucher_id": ("voucher_id", "bigint"),
    "invoice_date": ("entry_date", "date"),
    "invoice_amount": ("amount", "decimal(18,2)"),
    "is_posted": ("is_posted", "boolean"),
    "invoice_type": ("invoice_type", "string"),
    "statement_status": ("statement_status", "string"),
}


def _signed_amount() -> Column:
    """Return a line's signed contribution to the balance. Only netting lines are stored with the opposite sign."""
    return when(col("kind") == "ar_netting", -or_zero("amount")).otherwise(
        or_zero("amount")
    )


def _add_invoice_labels(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns(
        {
            "invoice_type": decode("type_code", INVOICE_TYPES),
            "statement_status": decode("status_code", STATEMENT_STATUSES),
        }
    )


def _get_closeout_voucher_pairs(invoices: DataFrame, closeouts: DataFrame) -> DataFrame:
    """Return the distinct (type_code, voucher_id) keys of invoiced closeouts and the advances they settle."""
    closeout_vouchers = (
        invoices.where(col("type_code") == CLOSEOUT).select("voucher_id").distinct()
    )
    matched_closeouts = keep_matching(closeouts, closeout_vouchers, "voucher_id")
    return union_distinct_keys(
        matched_closeouts.select(
            lit(type_code).alias("type_code"), col(voucher_column).alias("voucher_id")
        )
        for type_code, voucher_column in [
            (CLOSEOUT, "voucher_id"),
            (ADVANCE, "target_voucher_id"),
        ]
    )


@model(
    INVOICES, MOVEMENTS, CLOSEOUTS, COMPANIES, OWNERS, key=["invoice_id"], shared=True
)
def invoice_positions(
    invoices: DataFrame,
    movements: DataFrame,
    closeouts: DataFrame,
    companies: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """Compute movement totals and the remaining balance for each invoice with a matching company and owner.

    An advance and its closeout offset each other, so neither is an open item regardless of its own balance.
    """
    matched_invoices = chain_lookups(
        invoices.withColumn("invoice_id", col("line_id")),
        LookupStep(
            companies,
            {"company_id": "master_id"},
            {"company_code": "code"},
            required=True,
        ),
        LookupStep(
            owners, {"party_id": "master_id"}, {"owner_name": "name"}, required=True
        ),
    )
    totals = movements.groupBy("invoice_id").agg(
        *(
            sum_where(col("kind") == kind, _signed_amount()).alias(name)
            for name, kind in MOVEMENT_TOTALS.items()
        )
    )
    positions = chain_lookups(
        matched_invoices,
        LookupStep(totals, "invoice_id"),
        LookupStep(
            _get_closeout_voucher_pairs(matched_invoices, closeouts),
            ["type_code", "voucher_id"],
            {"is_paired": lit(True)},
        ),
    )
    remaining = to_money(sum(map(or_zero, MOVEMENT_TOTALS), or_zero("amount")))
    return positions.withColumns(
        {
            **{name: to_money(name) for name in MOVEMENT_TOTALS},
            "remaining": remaining,
            "is_paired": is_true("is_paired"),
            "is_open": (remaining != 0) & ~is_true("is_paired"),
        }
    )


@model(invoice_positions, key=["invoice_id"])
def receivable_balances(positions: DataFrame) -> DataFrame:
    """Return each invoice's remaining balance, split into posted and unposted amounts."""
    return positions.select(
        "invoice_id",
        or_zero("amount").alias("invoice_amount"),
        *MOVEMENT_TOTALS,
        "remaining",
        to_money(when(is_true("is_posted"), col("remaining"))).alias(
            "remaining_posted"
        ),
        to_money(when(~is_true("is_posted"), col("remaining"))).alias(
            "remaining_unposted"
        ),
        "is_paired",
        "is_open",
    )


@model(invoice_positions, key=["invoice_id"], checks=[not_null("remaining")])
def receivable_aging(positions: DataFrame, *, as_of: date) -> DataFrame:
    """Assign each invoice's balance to an aging bucket based on days since the invoice date."""
    age_days = age_in_days("entry_date", as_of)
    bucket_columns = [
        to_money(when(col("bucket") == name, col("remaining"))).alias(name)
        for name in [*AGE_BUCKETS.values(), OLDEST_BUCKET]
    ]
    return (
        _add_invoice_labels(positions)
        .withColumn("bucket", band(age_days, AGE_BUCKETS, OLDEST_BUCKET))
        .select(
            "invoice_id",
            "company_code",
            "owner_name",
            "invoice_type",
            "statement_status",
            age_days.alias("age_days"),
            "remaining",
            *bucket_columns,
            "is_open",
        )
    )


@model(invoice_positions, MOVEMENTS, cost_centres, key=["line_id"])
def receivable_detail(
    positions: DataFrame, movements: DataFrame, wells: DataFrame
) -> DataFrame:
    """Union invoices and their movements in a common schema, so that each invoice's rows sum to its balance."""
    line_columns = [
        "line_id",
        "invoice_id",
        "kind",
        "type_code",
        "entry_date",
        "amount",
    ]
    invoice_columns = ["owner_name", "well_code", "remaining", "is_open"]
    invoices = lookup(
        positions, wells, {"well_id": "id"}, {"well_code": "code"}
    ).select(*line_columns, *invoice_columns)
    settlements = lookup(
        movements.select(*line_columns),
        invoices,
        "invoice_id",
        invoice_columns,
        required=True,
    )
    movement_types = {
        "ar_invoice": decode("type_code", {0: "Adv", 1: "Cls", 5: "Misc"}, "JIB"),
        "ar_payment": "Pymt",
        "ar_adjustment": decode("type_code", {0: "AAdv", 1: "Xclear"}, "Adj."),
        "ar_netting": "Net",
    }
    return union_all([invoices, settlements]).select(
        "line_id",
        "invoice_id",
        decode("kind", movement_types).alias("movement_type"),
        "owner_name",
        "well_code",
        "entry_date",
        _signed_amount().alias("amount"),
        "remaining",
        "is_open",
    )


@model(INVOICES, COMPANIES, OWNERS, cost_centres, key=["invoice_id"])
def receivable_register(
    invoices: DataFrame, companies: DataFrame, owners: DataFrame, wells: DataFrame
) -> DataFrame:
    """Return all invoices as issued, including those excluded from aging for having no matching company or owner."""
    enriched = chain_lookups(
        _add_invoice_labels(invoices),
        LookupStep(wells, {"well_id": "id"}, {"well_code": "code"}),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
        LookupStep(
            owners,
            {"party_id": "master_id"},
            {"owner": struct("code", "name", "is_held")},
        ),
    )
    return conform_to_schema(enriched, REGISTER_COLUMNS)
