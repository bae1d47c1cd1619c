"""The general ledger, denormalized by joining its foreign keys to their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.functions.dates import utc_to_local
from pumpjack.marts.ledger.accounts import chart_of_accounts
from pumpjack.marts.ledger.sources import AFES, LEDGER, PARTIES
from pumpjack.marts.ownership.decks import DECKS, REVISIONS
from pumpjack.marts.wells.sources import ACCOUNTING_WELLS
from pumpjack.operators.checks import not_null
from pumpjack.operators.columns import clean_nulls, add_month_columns
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.operators.matching import resolve_polymorphic
from pumpjack.plans.model import Incremental, Origin, model
from pumpjack.storage.layout import Layout

MEASURES = ["gross_value", "net_value", "gross_volume", "net_volume"]

# Foreign key column for each location type and counterparty type, in order of precedence.
LOCATION_KEYS = {
    "Company": "location_company_id",
    "Owner": "location_owner_id",
    "Purchaser": "location_purchaser_id",
    "Vendor": "location_vendor_id",
    "Well": "location_well_id",
}
ENTITY_KEYS = {
    "Company": "entity_company_id",
    "Owner": "entity_owner_id",
    "Purchaser": "entity_purchaser_id",
    "Vendor": "entity_vendor_id",
}


@model(ACCOUNTING_WELLS, key=["id"], origin=Origin(ACCOUNTING_WELLS), shared=True)
def cost_centres(wells: DataFrame) -> DataFrame:
    """Project accounting wells to the (id, code, name) schema shared by the other ledger location types."""
    return wells.select(
        col("record_id").alias("id"),
        col("well_code").alias("code"),
        col("well_name").alias("name"),
    )


@model(
    REVISIONS,
    DECKS,
    key=["deck_revision_id"],
    origin=Origin(REVISIONS, {"parent_id": DECKS}),
    shared=True,
)
def deck_dates(revisions: DataFrame, decks: DataFrame) -> DataFrame:
    """Return the effective date of each deck revision."""
    dated_revisions = lookup(
        revisions,
        decks,
        {"parent_id": "node_id"},
        {"deck_effective_date": "effective_date"},
    )
    return dated_revisions.select(
        col("node_id").alias("deck_revision_id"), "deck_effective_date"
    )


@model(
    LEDGER,
    PARTIES,
    AFES,
    chart_of_accounts,
    cost_centres,
    deck_dates,
    key=["gl_id"],
    checks=[not_null("gl_id")],
    layout=Layout(
        period_of="journal_date",
        grain="month",
        cluster_by=["company_code", "journal_date", "main_account"],
    ),
    incremental=Incremental(
        LEDGER,
        lookups={
            PARTIES: [
                "company_id",
                *ENTITY_KEYS.values(),
                *(LOCATION_KEYS[party_type] for party_type in ENTITY_KEYS),
            ],
            AFES: ["afe_id"],
            chart_of_accounts: ["account_id"],
            cost_centres: ["well_id", "location_well_id"],
            deck_dates: ["deck_revision_id"],
        },
    ),
)
def ledger_details(
    lines: DataFrame,
    parties: DataFrame,
    afes: DataFrame,
    accounts: DataFrame,
    wells: DataFrame,
    decks: DataFrame,
    *,
    local_time_zone: str,
) -> DataFrame:
    """Enrich each ledger line with its account, well, AFE, location, counterparty and accounting periods."""
    parties = parties.withColumnRenamed("master_id", "id")
    dims_by_type = {
        label: parties.where(col("kind") == label.lower()) for label in ENTITY_KEYS
    } | {"Well": wells}

    # Wells and decks grow with the data and may need a shuffle, so join them first, while rows are narrow.
    lines = chain_lookups(
        lines,
        LookupStep(decks, "deck_revision_id"),
        LookupStep(wells, {"well_id": "id"}, {"well_code": "code"}),
    )
    lines = resolve_polymorphic(lines, "location", LOCATION_KEYS, dims_by_type)
    lines = resolve_polymorphic(lines, "entity", ENTITY_KEYS, dims_by_type)
    lines = chain_lookups(
        lines,
        LookupStep(
            dims_by_type["Company"], {"company_id": "id"}, {"company_code": "code"}
        ),
        LookupStep(afes, {"afe_id": "master_id"}, {"afe_code": "code"}),
        LookupStep(accounts, "account_id", ["main_account", "sub_account", "category"]),
    )
    defaults = {"description": "No Description", **dict.fromkeys(MEASURES, 0)}
    lines = clean_nulls(
        add_month_columns(lines, "journal", "accrual", "cash"),
        defaults,
        sentinels={"description": ["."]},
    )
    return lines.select(
        "gl_id",
        "company_code",
        "main_account",
        "sub_account",
        "category",
        "afe_code",
        "well_code",
        "deck_effective_date",
        "location_type",
        "location_code",
        "location_name",
        "entity_type",
        "entity_code",
        "entity_name",
        "journal_date",
        "journal_month",
        "accrual_month",
        "cash_month",
        utc_to_local("posted_at", local_time_zone).alias("posted_at_local"),
        "description",
        col("currency_id").isNull().alias("is_currency_defaulted"),
        "is_posted",
        *MEASURES,
    )
