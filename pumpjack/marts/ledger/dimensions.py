"""AFE (authorization for expenditure), party and date dimensions for the finance marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pumpjack.functions.nulls import or_zero, all_not_null
from pumpjack.functions.rules import classify, map_code_to_group
from pumpjack.marts.ledger.accounts import chart_of_accounts
from pumpjack.marts.ledger.sources import AFES, LEDGER, LEDGER_TOTAL_TYPE, PARTIES
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.matching import first_non_null_label
from pumpjack.operators.sequences import build_calendar
from pumpjack.plans.model import model

# AFE type codes grouped by accounting impact and by capital intensity.
AFE_IMPACTS = {
    "EXPENSE": ["EXP_WO"],
    "CAPITAL": [
        "CAP_WO",
        "CAP_FAC",
        "CAP_MID",
        "CAP_DRL_CPL_FAC",
        "CAP_DRL_CPL_FAC_PRD",
    ],
    "ABANDONMENT": ["PA"],
    "REGULATORY": ["REG_ENV"],
}
AFE_INTENSITIES = {
    "High Capital": ["CAP_DRL_CPL_FAC", "CAP_DRL_CPL_FAC_PRD"],
    "Medium Capital": ["CAP_WO", "CAP_FAC", "CAP_MID"],
    "Low Capital": ["EXP_WO"],
    "Minimal Capital": ["PA", "REG_ENV"],
}
# Vendor payment terms codes grouped by class.
PAYMENT_TERMS_CLASSES = {
    "Due Immediately": ["0D", "0M"],
    "Net 15 or Less": ["7D", "10D", "14D", "15D"],
    "Net 30": ["20D", "25D", "30D", "1M"],
    "Net 45": ["35D", "45D"],
    "Net 60": ["60D"],
}

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)


@model(LEDGER, chart_of_accounts, key=["gl_id"])
def afe_charges(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the posted statement lines that reference an AFE."""
    afe_lines = lines.where(col("is_posted") & all_not_null("afe_id"))
    return keep_matching(
        afe_lines, accounts.where("is_statement_account"), "account_id"
    )


@model(AFES, afe_charges, key=["afe_id"])
def afe_spend(afes: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each AFE with its classifications, its status and the count and net total of its posted statement lines."""
    spend_by_afe = charges.groupBy("afe_id").agg(
        count("*").alias("line_count"), F.sum("net_value").alias("net_spend")
    )
    return lookup(afes, spend_by_afe, {"master_id": "afe_id"}).select(
        col("master_id").alias("afe_id"),
        col("code").alias("afe_code"),
        map_code_to_group("type_code", AFE_IMPACTS, "OTHER").alias("impact"),
        map_code_to_group("type_code", AFE_INTENSITIES, "Unknown").alias("intensity"),
        first_non_null_label(
            {"Completed": "completion_date", "Closed": "close_date"}, "Active"
        ).alias("status"),
        or_zero("line_count").alias("line_count"),
        or_zero("net_spend").cast(LEDGER_TOTAL_TYPE).alias("net_spend"),
    )


@model(PARTIES, key=["party_id"])
def party_directory(parties: DataFrame) -> DataFrame:
    """Return companies, owners, vendors and purchasers. A payment hold takes precedence over the active flag."""
    status = classify(
        [(col("is_held"), "Held"), (col("is_active"), "Active")], "Inactive"
    )
    terms = when(
        all_not_null("type_code"),
        map_code_to_group("type_code", PAYMENT_TERMS_CLASSES, "Other"),
    ).otherwise("No Terms")
    return parties.select(
        col("master_id").alias("party_id"),
        "kind",
        "code",
        "name",
        when(col("kind").isin("owner", "vendor"), status).alias("payment_status"),
        when(col("kind") == "vendor", terms).alias("terms_class"),
    )


@model(LEDGER, key=["calendar_date"])
def fiscal_calendar(lines: DataFrame) -> DataFrame:
    """Return one row per day of the reporting calendar, with that day's ledger line count."""
    calendar_df = build_calendar(lines.sparkSession, CALENDAR_START, CALENDAR_END)
    daily_counts = lines.groupBy("journal_date").agg(
        count("*").alias("ledger_line_count")
    )
    return lookup(calendar_df, daily_counts, {"calendar_date": "journal_date"}).fillna(
        {"ledger_line_count": 0}
    )
