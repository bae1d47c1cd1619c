"""A keyed replica of a change feed. Changes are applied idempotently and may arrive out of order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from pumpjack.functions.nulls import is_true
from pumpjack.operators.changes import NEWEST_FIRST, SYNCED_AT, detect_schema_change
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.storage.table import StoredTable

IS_DELETED = "is_deleted"


def apply_changes(
    table: StoredTable, changes_df: DataFrame, on_schema_change: str = "sync"
) -> None:
    """Append change records without reading the table. Reads and compaction resolve the latest record per key.

    Deletes are stored as tombstones, flagged by `is_deleted`. Without them, an older record that
    arrives late would restore the deleted key. Replaying the last batch is a no-op.
    """
    latest_df = get_first_per_key(changes_df, table.key, NEWEST_FIRST)
    [digest] = changes_df.agg(
        F.sum(xxhash64(*table.key, SYNCED_AT).cast("decimal(28,0)")).cast("string")
    ).first()
    base = table.current()
    if base is None:
        table.publish(
            replace(table.write(latest_df), newest_by=SYNCED_AT).noting(batch=digest)
        )
    elif detect_schema_change(
        base.columns, changes_df.schema, on_schema_change
    ) or digest not in (None, base.notes["batch"]):
        table.publish(
            table.merge(base, latest_df, on_schema_change=on_schema_change).noting(
                batch=digest
            )
        )


def exclude_deleted(replica_df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop the `is_deleted` column."""
    return replica_df.where(~is_true(IS_DELETED)).drop(IS_DELETED)
