"""Incremental load helpers: high-water marks, upserts and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from pumpjack.functions.dates import date_literal, timestamp_literal
from pumpjack.functions.rules import decode
from pumpjack.operators.joins import drop_matching, lookup

SYNCED_AT = "synced_at"
NEWEST_FIRST = f"{SYNCED_AT} desc"
# A feed may be partitioned by arrival date, in directories such as `synced_on=2025-06-30`.
SYNCED_ON = "synced_on"


class SchemaChangeError(ValueError):
    """Raised when the incoming schema differs from that of a table that does not allow schema changes."""


def get_high_water_marks(df: DataFrame, stream: Column) -> DataFrame:
    """Return each stream's latest arrival time (`mark`), row count at that time (`rows`) and `total` row count."""
    arrival_counts = df.groupBy(stream.alias("stream"), SYNCED_AT).count()
    return arrival_counts.groupBy("stream").agg(
        F.max(SYNCED_AT).alias("mark"),
        max_by("count", SYNCED_AT).alias("rows"),
        F.sum("count").alias("total"),
    )


def filter_changed_since(
    df: DataFrame, stream: Column, high_water_marks: Mapping[str, datetime | None]
) -> DataFrame:
    """Keep rows that arrived at or after their stream's high-water mark, and all rows of streams without one.

    The bound is inclusive because more rows with the same timestamp may have landed since it was recorded.
    If the feed is partitioned by arrival date, partitions before the earliest of `high_water_marks` are pruned.
    """
    earliest_mark = min(
        (mark or datetime.min for mark in high_water_marks.values()),
        default=datetime.min,
    )
    if SYNCED_ON in df.columns:
        df = df.where(col(SYNCED_ON) >= date_literal(earliest_mark.date()))
    return df.where(~is_before_high_water_mark(stream, high_water_marks))


def is_before_high_water_mark(
    stream: Column, high_water_marks: Mapping[str, datetime | None]
) -> Column:
    """Return whether a row arrived before its stream's high-water mark (false if the stream has none)."""
    mark_literals = {
        name: timestamp_literal(mark) for name, mark in high_water_marks.items() if mark
    }
    return col(SYNCED_AT) < decode(
        stream, mark_literals, timestamp_literal(datetime.min)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert `changes` into `target`, inserting new keys and replacing existing ones.

    `update_columns` limits which columns are overwritten on a match. `replaced` identifies, by all or some
    of the key columns, every row to remove from the target: both updated and deleted rows.
    """
    if update_columns is not None:
        preserved_columns = [
            name for name in target.columns if name not in {*keys, *update_columns}
        ]
        existing_row = col("_old")
        joined = lookup(
            changes,
            target,
            keys,
            {"_old": struct(*keys, *preserved_columns)},
            nulls_match=True,
        )
        preserved_values = {
            name: when(existing_row.isNull(), col(name)).otherwise(existing_row[name])
            for name in preserved_columns
        }
        changes = joined.withColumns(preserved_values).drop("_old")
    if replaced is None:
        replaced = changes.select(*keys)
    return drop_matching(
        target, replaced, replaced.columns, nulls_match=True
    ).unionByName(changes)


def sum_signed_counts(df: DataFrame) -> DataFrame:
    """Sum the signed count `n`, grouping by all other columns, and drop groups that net to zero."""
    return (
        df.groupBy(*(name for name in df.columns if name != "n"))
        .agg(F.sum("n").alias("n"))
        .where("n != 0")
    )


def detect_schema_change(
    stored_schema: StructType, incoming_schema: StructType, on_change: str
) -> bool:
    """Return whether column names or types differ. A difference raises if `on_change` is `fail` rather than `sync`."""
    if on_change not in ("sync", "fail"):
        raise ValueError(f"on_change must be 'sync' or 'fail', not {on_change!r}")
    schema_diff = sorted(
        {field.simpleString() for field in stored_schema}
        ^ {field.simpleString() for field in incoming_schema}
    )
    if schema_diff and on_change == "fail":
        raise SchemaChangeError(
            f"columns differ from the stored table's: {schema_diff}"
        )
    return bool(schema_diff)


def align_schema(target: DataFrame, incoming: DataFrame, on_change: str) -> DataFrame:
    """Align `target` to the schema of `incoming`.

    With `sync`, new columns are filled with nulls and removed ones are dropped. With `fail`, any difference raises.
    """
    if not detect_schema_change(target.schema, incoming.schema, on_change):
        return target.select(incoming.columns)
    target_columns = set(target.columns)
    return target.select(
        *(
            (col(f.name) if f.name in target_columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in incoming.schema
        )
    )
