"""Propagate well, master and header changes to the fact tables that use them as lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from pumpjack.functions.nulls import is_true
from pumpjack.functions.rules import classify
from pumpjack.marts.ledger.details import ledger_details
from pumpjack.marts.production.readings import meter_readings
from pumpjack.marts.production.volumes import production_daily
from pumpjack.operators.changes import upsert
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.build import Build
from pumpjack.plans.model import Model
from pumpjack.plans.warehouse import Warehouse

# Tables included in the load report, each mapped to its source record ID column.
REPORTED_TABLES = {
    ledger_details: "gl_id",
    production_daily: "idrec",
    meter_readings: "idrec",
}
LOOKUP_COLUMNS = (
    "company_code",
    "category",
    "well_code",
    "location_name",
    "entity_name",
    "eid",
    "meter_name",
)


def apply_master_changes(masters_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a batch of changes to the master snapshot. Each change replaces, inserts or deletes a whole master."""
    upserts_df = changes_df.where(~is_true("is_deleted")).drop("is_deleted")
    return upsert(
        masters_df, upserts_df, ["master_id"], replaced=changes_df.select("master_id")
    )


def load_and_report(
    warehouse: Warehouse,
    id_columns: Mapping[Model, str] = REPORTED_TABLES,
    report_columns: Sequence[str] = LOOKUP_COLUMNS,
) -> DataFrame:
    """Run the next load of the stored tables and report the change type of every row present before or after it.

    The `report_columns` hold post-load values, and are null if the table lacks the column or the row was deleted.
    """
    before_dfs = {table: warehouse.table(table).read() for table in id_columns}
    Build(warehouse, list(id_columns)).run()
    changes_by_table = {
        table.name: _classify_row_changes(
            before_dfs[table], warehouse.frame(table), id_column, report_columns
        )
        for table, id_column in id_columns.items()
    }
    return union_tagged(changes_by_table, "table_name").select(
        "table_name", "row_id", "change_type", *report_columns
    )


def _classify_row_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    id_column: str,
    report_columns: Sequence[str],
) -> DataFrame:
    def pack_as_struct(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            col(id_column).cast("string").alias("row_id"),
            struct("*").alias(struct_name),
        )

    old, new = col("old"), col("new")
    change_rules = [
        (old.isNull(), "inserted"),
        (new.isNull(), "deleted"),
        (old.eqNullSafe(new), "unchanged"),
    ]
    new_values = [
        new[name].alias(name) for name in report_columns if name in after_df.columns
    ]
    joined_df = pack_as_struct(before_df, "old").join(
        pack_as_struct(after_df, "new"), "row_id", "full"
    )
    return joined_df.select(
        "row_id", classify(change_rules, "updated").alias("change_type"), *new_values
    )
