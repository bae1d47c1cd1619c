"""Cross-feed monitors for freshness, referential integrity and duplicate unit-days."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from pumpjack.functions.dates import day_of, seconds_between, timestamp_literal
from pumpjack.functions.nulls import is_true
from pumpjack.functions.rules import band
from pumpjack.marts.ledger.sources import ACCOUNTS, AFES, COMPANIES, LEDGER, OWNERS
from pumpjack.marts.production.allocations import LIVE_ALLOCATIONS
from pumpjack.marts.wells.sources import ACCOUNTING_WELLS, UNITS
from pumpjack.operators.checks import ERROR, WARN, check_references, duplicate_keys
from pumpjack.operators.reshape import union_all, union_tagged
from pumpjack.plans.model import Model, model
from pumpjack.sources.feed import Staged
from pumpjack.sources.tables import CHANGE_FEEDS, DECK_RECORDS, SUBLEDGER_LINES

# Maps the maximum age in hours of a feed's latest row to a status. Anything older is an error.
FRESHNESS_HOURS = {24: "pass", 48: WARN}

FOREIGN_KEYS = {
    LEDGER: {
        "company_id": COMPANIES,
        "account_id": ACCOUNTS,
        "afe_id": AFES,
        "well_id": ACCOUNTING_WELLS,
    },
    SUBLEDGER_LINES.staged(): {"well_id": ACCOUNTING_WELLS},
    DECK_RECORDS.staged(): {"owner_id": OWNERS},
    LIVE_ALLOCATIONS: {"idrecunit": UNITS},
}


@model(*CHANGE_FEEDS, key=["table_name"])
def source_freshness(*raw_tables: DataFrame, as_of: date) -> DataFrame:
    """Return the age and status of each feed's latest row, including deletes, at midnight on the as-of date."""
    latest_syncs = {
        feed.name: df.agg(F.max("synced_at").alias("newest_at"))
        for feed, df in zip(CHANGE_FEEDS, raw_tables)
    }
    return (
        union_tagged(latest_syncs, "table_name")
        .withColumn(
            "age_hours", seconds_between("newest_at", timestamp_literal(as_of)) / 3600
        )
        .withColumn("status", band("age_hours", FRESHNESS_HOURS, ERROR, missing=ERROR))
    )


def _build_reference_check_model(child: Staged, parents: Mapping[str, Staged]) -> Model:
    def check_foreign_keys(child_df: DataFrame, *parent_dfs: DataFrame) -> DataFrame:
        parent_keys = {
            column: df.select(*parents[column].key)
            for column, df in zip(parents, parent_dfs)
        }
        return check_references(child_df, parent_keys).withColumn(
            "reference", concat(lit(f"{child.name}."), "reference")
        )

    return Model(
        f"{child.name}_references", check_foreign_keys, [child, *parents.values()]
    )


@model(
    *(
        _build_reference_check_model(child, parents)
        for child, parents in FOREIGN_KEYS.items()
    ),
    key=["reference"],
)
def orphan_references(*findings: DataFrame) -> DataFrame:
    """Count rows and key values with a missing or deleted parent, for each foreign key of the large fact tables."""
    return union_all(findings)


@model(LIVE_ALLOCATIONS, key=["unit_id", "production_date"])
def duplicate_unit_days(allocations: DataFrame) -> DataFrame:
    """Find unit-days with multiple record IDs and flag those whose oil volumes differ."""
    oil_volume = col("volprodallocoil")
    days = allocations.withColumns(
        {"unit_id": col("idrecunit"), "production_date": day_of("dttm")}
    )
    is_partly_null = count(oil_volume).between(1, count("*") - 1)
    return duplicate_keys(
        days,
        ["unit_id", "production_date"],
        F.min("idrec").alias("first_idrec"),
        F.max("idrec").alias("last_idrec"),
        (is_true(F.min(oil_volume) != F.max(oil_volume)) | is_partly_null).alias(
            "volumes_differ"
        ),
    )
