"""Each owner's share of a well's costs and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import month_of
from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import decode
from pumpjack.marts.ledger.accounts import chart_of_accounts
from pumpjack.marts.ledger.sources import AFES, COMPANIES, OWNERS, PURCHASERS
from pumpjack.marts.subledger.money import to_money
from pumpjack.marts.subledger.references import share_references
from pumpjack.marts.wells.golden import accounting_eids
from pumpjack.operators.checks import not_null
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.plans.model import Incremental, model
from pumpjack.sources.tables import SUBLEDGER_LINES
from pumpjack.storage.layout import Layout

BILLING_LINES = SUBLEDGER_LINES.staged("billing")
REVENUE_LINES = SUBLEDGER_LINES.staged("revenue")

BILLED_ENTITY_TYPES = {
    0: "Company",
    1: "Purchaser",
    3: "Owner",
    4: "Vendor",
    12: "None",
    13: "Operator",
}


@model(
    BILLING_LINES,
    accounting_eids,
    OWNERS,
    COMPANIES,
    AFES,
    chart_of_accounts,
    key=["line_id"],
    layout=Layout(cluster_by=["eid", "owner_name", "entry_date"]),
    after=[share_references],
)
def partner_billing(
    lines: DataFrame,
    wells: DataFrame,
    owners: DataFrame,
    companies: DataFrame,
    afes: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Enrich joint interest billing lines with well, owner, company, AFE and account attributes."""
    return chain_lookups(
        lines,
        LookupStep(wells, "well_id"),
        LookupStep(owners, {"party_id": "master_id"}, {"owner_name": "name"}),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
        LookupStep(afes, {"afe_id": "master_id"}, {"afe_code": "code"}),
        LookupStep(accounts, "account_id", ["main_account", "category"]),
    ).select(
        "line_id",
        "eid",
        "owner_name",
        "company_code",
        "afe_code",
        "main_account",
        "category",
        decode("type_code", BILLED_ENTITY_TYPES).alias("entity_type"),
        "entry_date",
        "amount",
        "decimal_interest",
    )


@model(
    REVENUE_LINES,
    accounting_eids,
    OWNERS,
    PURCHASERS,
    COMPANIES,
    key=["line_id"],
    checks=[not_null("line_id")],
    layout=Layout(
        period_of="production_month",
        cluster_by=["eid", "production_month", "owner_code"],
    ),
    incremental=Incremental(
        REVENUE_LINES,
        lookups={
            accounting_eids: ["well_id"],
            OWNERS: ["party_id"],
            PURCHASERS: ["purchaser_id"],
            COMPANIES: ["company_id"],
        },
    ),
    after=[share_references],
)
def revenue_distribution(
    lines: DataFrame,
    wells: DataFrame,
    owners: DataFrame,
    purchasers: DataFrame,
    companies: DataFrame,
) -> DataFrame:
    """Return the revenue lines paid to each owner, with well, product and production month."""
    return chain_lookups(
        lines,
        LookupStep(wells, "well_id"),
        LookupStep(
            owners,
            {"party_id": "master_id"},
            {"owner_code": "code", "owner_name": "name"},
        ),
        LookupStep(
            purchasers, {"purchaser_id": "master_id"}, {"purchaser_name": "name"}
        ),
        LookupStep(companies, {"company_id": "master_id"}, {"company_code": "code"}),
    ).select(
        "line_id",
        "eid",
        "owner_code",
        "owner_name",
        "purchaser_name",
        "company_code",
        "product",
        col("type_code").alias("interest_type"),
        "status_code",
        month_of("entry_date").alias("production_month"),
        "amount",
        "decimal_interest",
    )


@model(
    SUBLEDGER_LINES.staged("revenue", "billing"),
    OWNERS,
    key=["owner_id", "statement_month"],
)
def owner_statements(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each owner's monthly revenue net of billed costs. The running balance is per month, not per line."""
    monthly_totals = (
        lines.where(all_not_null("party_id", "entry_date"))
        .groupBy(
            col("party_id").alias("owner_id"),
            month_of("entry_date").alias("statement_month"),
        )
        .agg(
            sum_where(col("kind") == "revenue", "amount").alias("revenue"),
            sum_where(col("kind") == "billing", "amount").alias("billed"),
            count_distinct("well_id").alias("wells"),
        )
    )
    net = col("revenue") - col("billed")
    running_window = (
        Window.partitionBy("owner_id")
        .orderBy("statement_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup(
        monthly_totals, owners, {"owner_id": "master_id"}, {"owner_name": "name"}
    ).select(
        "owner_id",
        "statement_month",
        "owner_name",
        to_money("revenue").alias("revenue"),
        to_money("billed").alias("billed"),
        to_money(net).alias("net"),
        to_money(F.sum(net).over(running_window)).alias("running_net"),
        "wells",
    )
