"""Accounts payable models: vendor invoices, payments and the check register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, struct, when

from pumpjack.functions.dates import date_literal
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.rules import decode
from pumpjack.marts.ledger.sources import ACCOUNTS, COMPANIES, PARTIES, VENDORS
from pumpjack.marts.subledger.money import MONEY_TYPE, to_money
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.plans.model import model
from pumpjack.sources.tables import SUBLEDGER_LINES

# Maps each check kind to the party kind of its payee.
PAYEE_KINDS = {"ap_check": "vendor", "owner_check": "owner"}
# Maps each invoice total to the check line column it sums.
CHECK_LINE_TOTALS = {
    "paid": "amount",
    "discount": "discount",
    "withholding": "withholding",
}


@model(
    SUBLEDGER_LINES.staged("ap_check_line"),
    SUBLEDGER_LINES.staged("ap_check"),
    key=["invoice_id"],
)
def invoice_payments(lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Aggregate check lines by invoice. Voided lines count toward the totals but not the first payment date."""
    check_totals = lines.groupBy("invoice_id", "check_id").agg(
        *(F.sum(column).alias(name) for name, column in CHECK_LINE_TOTALS.items()),
        bool_or(all_not_null("voided_date")).alias("has_voided"),
        bool_or(~all_not_null("voided_date")).alias("has_valid"),
    )
    return (
        lookup(check_totals, checks, {"check_id": "line_id"}, ["entry_date"])
        .groupBy("invoice_id")
        .agg(
            *(F.sum(name).alias(name) for name in CHECK_LINE_TOTALS),
            count("check_id").alias("check_count"),
            bool_or("has_voided").alias("has_voided"),
            F.min(when(col("has_valid"), col("entry_date"))).alias("first_paid_on"),
        )
    )


@model(
    SUBLEDGER_LINES.staged("ap_invoice"), invoice_payments, VENDORS, key=["invoice_id"]
)
def payable_activity(
    invoices: DataFrame, payments: DataFrame, vendors: DataFrame, *, as_of: date
) -> DataFrame:
    """Return each vendor invoice with its payment totals, days to first payment and overdue status."""
    activity = chain_lookups(
        invoices.select(
            col("line_id").alias("invoice_id"),
            "party_id",
            "entry_date",
            "due_date",
            "amount",
        ),
        LookupStep(payments, "invoice_id"),
        LookupStep(vendors, {"party_id": "master_id"}, {"vendor_name": "name"}),
    )
    remaining = (col("amount") - to_money("paid") - to_money("discount")).cast(
        MONEY_TYPE
    )
    return activity.select(
        "invoice_id",
        "vendor_name",
        *(to_money(name).alias(name) for name in CHECK_LINE_TOTALS),
        remaining.alias("remaining"),
        or_zero("check_count").alias("check_count"),
        datediff("first_paid_on", "entry_date").alias("days_to_first_payment"),
        is_true("has_voided").alias("has_voided"),
        is_true(remaining <= 0).alias("is_fully_paid"),
        is_true((remaining > 0) & (col("due_date") < date_literal(as_of))).alias(
            "is_overdue"
        ),
    )


@model(
    SUBLEDGER_LINES.staged(*PAYEE_KINDS), COMPANIES, PARTIES, ACCOUNTS, key=["line_id"]
)
def check_register(
    checks: DataFrame, companies: DataFrame, parties: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return vendor and owner checks with a matching company. Owner checks also require a matching payee."""
    register = chain_lookups(
        checks.withColumn("payee_kind", decode("kind", PAYEE_KINDS)),
        LookupStep(
            companies,
            {"company_id": "master_id"},
            {"company_code": "code"},
            required=True,
        ),
        LookupStep(
            parties,
            {"party_id": "master_id", "payee_kind": "kind"},
            {"payee": struct("code", "name")},
        ),
        LookupStep(accounts, {"account_id": "master_id"}, ["main_account"]),
    )
    return register.where(all_not_null("payee") | (col("kind") == "ap_check")).select(
        "line_id",
        "kind",
        "company_code",
        col("payee.code").alias("payee_code"),
        col("payee.name").alias("payee_name"),
        "main_account",
        col("entry_date").alias("check_date"),
        "amount",
        when(col("is_system"), "System").otherwise("Manual").alias("check_type"),
        when(col("is_reconciled"), "YES").otherwise("").alias("reconciled"),
        when(all_not_null("voided_date"), "YES").otherwise("NO").alias("voided"),
    )
