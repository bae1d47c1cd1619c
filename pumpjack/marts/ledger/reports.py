"""Ledger reports for operations engineers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from pumpjack.functions.dates import in_reporting_window
from pumpjack.functions.nulls import clean_text, or_zero, all_not_null
from pumpjack.functions.units import GALLONS_PER_BBL
from pumpjack.marts.ledger.accounts import CAPITAL
from pumpjack.marts.ledger.sources import ACCOUNTS, COMPANIES, LEDGER
from pumpjack.marts.ledger.statement import (
    operating_statement_lines,
    statement_postings,
)
from pumpjack.operators.columns import apply_report_labels
from pumpjack.operators.joins import LookupStep, chain_lookups
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import model

# Sales accounts that record volumes, and main accounts whose values are reported to engineers.
VOLUME_ACCOUNTS = ["701", "702", "703"]
VOLUME_SUB_ACCOUNTS = ["1", "2", "3", "4", "5"]
VALUE_ACCOUNTS = [
    "310",
    "311",
    "312",
    "313",
    "314",
    "315",
    "316",
    "317",
    "318",
    "328",
    "701",
    "702",
    "703",
    "704",
    "705",
    "715",
    "802",
    "806",
    "807",
    "830",
    "840",
    "850",
    "860",
    "870",
    "900",
    "901",
    "903",
    "935",
]
# NGL sales are booked in gallons.
NGL_ACCOUNT = "703"

REPORT_LABELS = {
    "gl_id": "Ledger Line",
    "journal_date": "Journal Date",
    "combined_account": "Combined Account",
    "category": "Category",
    "net_value": "Net Value",
    "capital_amount": "Capital Amount",
    "net_volume_signed": "Net Volume",
    "ngl_bbl": "NGL Barrels",
    "closed": "Closed",
    "asset_well_key": "Asset Well Key",
}


@model(LEDGER, ACCOUNTS, COMPANIES, key=["gl_id", "measure"])
def ledger_measure_rows(
    lines: DataFrame,
    accounts: DataFrame,
    companies: DataFrame,
    *,
    unreported_companies: Sequence[str],
) -> DataFrame:
    """Unpivot each qualifying posted line into a volume row, a value row or both, in a single ledger scan."""
    main_account = col("main_account")
    sub_account = col("sub_account")
    company_code = col("company_code")
    posted_lines = chain_lookups(
        lines.where("is_posted"),
        LookupStep(
            accounts.where(main_account.isin(*VOLUME_ACCOUNTS, *VALUE_ACCOUNTS)),
            {"account_id": "master_id"},
            ["main_account", "sub_account"],
            required=True,
        ),
        LookupStep(
            companies,
            {"company_id": "master_id"},
            {"company_code": "code"},
            required=True,
        ),
    )
    measure_rules = {
        "volume": (
            main_account.isin(VOLUME_ACCOUNTS) & sub_account.isin(VOLUME_SUB_ACCOUNTS),
            "-Vol",
        ),
        "value": (
            main_account.isin(VALUE_ACCOUNTS)
            & company_code.isNotNull()
            & ~company_code.isin(list(unreported_companies)),
            "",
        ),
    }
    columns_by_measure = {
        measure: {
            "applies": condition,
            "account_key": concat(main_account, lit("-"), sub_account, lit(suffix)),
            "gross": or_zero(f"gross_{measure}"),
            "net": or_zero(f"net_{measure}"),
        }
        for measure, (condition, suffix) in measure_rules.items()
    }
    return (
        posted_lines.select(
            "gl_id",
            "company_code",
            "journal_date",
            explode_labelled_rows("measure", columns_by_measure),
        )
        .where("applies")
        .select(
            "gl_id",
            "measure",
            "account_key",
            "company_code",
            "journal_date",
            "gross",
            "net",
        )
    )


@model(statement_postings, key=["gl_id"], after=[operating_statement_lines])
def ledger_operations_report(postings: DataFrame, *, as_of: date) -> DataFrame:
    """Return statement lines in the reporting window. Sales are credits, so volumes are negated to make production positive."""
    signed_volume = -col("net_volume")
    return postings.where(in_reporting_window("journal_date", as_of)).select(
        "gl_id",
        "journal_date",
        concat("main_account", lit("-"), "sub_account").alias("combined_account"),
        "category",
        "net_value",
        when(col("category") == CAPITAL, col("net_value")).alias("capital_amount"),
        signed_volume.alias("net_volume_signed"),
        when(
            col("main_account") == NGL_ACCOUNT,
            signed_volume.cast("double") / GALLONS_PER_BBL,
        ).alias("ngl_bbl"),
        when(all_not_null("accrual_date"), "CLOSED")
        .otherwise("UNCLOSED")
        .alias("closed"),
        clean_text(concat_ws("-", "company_code", "well_code")).alias("asset_well_key"),
    )


@model(ledger_operations_report, key=[REPORT_LABELS["gl_id"]])
def ledger_operations_labelled(report: DataFrame) -> DataFrame:
    """Rename the operations report's columns to the display labels used by reporting tools."""
    return apply_report_labels(report, REPORT_LABELS)
