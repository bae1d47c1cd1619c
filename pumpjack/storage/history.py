"""Row-level diffs between two versions of a stored table, for consumers that maintain a replica or an aggregate.

Files are immutable, so a row can differ only if one version has a change or a data file for it that the other lacks.
Only those rows are compared: keys touched by the intervening loads, and files rewritten by a load or a compaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, struct, to_json, when

from pumpjack.functions.rules import classify
from pumpjack.operators.changes import align_schema
from pumpjack.operators.joins import drop_matching
from pumpjack.operators.reshape import outer_join_summaries, union_all
from pumpjack.storage.keys import KeySet
from pumpjack.storage.table import StoredTable
from pumpjack.storage.version import TableVersion

CHANGE_COLUMNS = ["change_type", "changed_columns", "before", "after"]


def diff_versions(
    table: StoredTable, old: TableVersion, new: TableVersion
) -> DataFrame:
    """Return the row-level changes from `old` to `new` (see `diff_rows`), using the schema of `new`.

    Added columns are treated as null in the old version. Dropped columns, compactions and reverted edits
    produce no changes. The old version's files must not have been removed by retention cleanup.
    """
    if not new.key or old.key != new.key:
        raise ValueError(
            f"versions {old.number} and {new.number} have no common key to match their rows by"
        )
    dfs = (
        _read_candidate_rows(table, old, new)
        if _has_same_column_mapping(old, new)
        else [table.read(old), table.read(new)]
    )
    return diff_rows(align_schema(*dfs, "sync"), dfs[1], new.key)


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key on which two DataFrames differ, with `key` and the `before` and `after` rows as structs.

    `change_type` is inserted, updated or deleted, and `changed_columns` lists the columns an update modified.
    All comparisons are null-safe, including those of keys.
    """
    old_row, new_row = col("before"), col("after")

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct(*key_columns).alias("key"), struct("*").alias(alias))

    def name_if_changed(name: str, dtype: str) -> Column:
        # Spark cannot compare maps or variants directly, so compare them as JSON strings.
        needs_json = "map<" in dtype or "variant" in dtype
        old_value, new_value = (
            to_json(row[name]) if needs_json else row[name]
            for row in (old_row, new_row)
        )
        return when(~old_value.eqNullSafe(new_value), name)

    change_type = classify(
        [(old_row.isNull(), "inserted"), (new_row.isNull(), "deleted")], "updated"
    )
    changed_columns = array_compact(
        array(*(name_if_changed(name, dtype) for name, dtype in after_df.dtypes))
    )
    change_exprs = {
        "change_type": change_type,
        "changed_columns": when(change_type == "updated", changed_columns),
    }
    joined_df = outer_join_summaries(
        [pack_rows(before_df, "before"), pack_rows(after_df, "after")], ["key"]
    ).withColumns(change_exprs)
    return joined_df.where(
        "change_type != 'updated' or size(changed_columns) > 0"
    ).select("key", *CHANGE_COLUMNS)


def _has_same_column_mapping(old: TableVersion, new: TableVersion) -> bool:
    """Return whether the columns common to both versions have the same physical names.

    This is false after a column is dropped and re-added, which makes it read as null in files the versions share.
    """
    common_columns = set(old.columns.names).intersection(new.columns.names)
    return all(
        old.stored_names.get(name) == new.stored_names.get(name)
        for name in common_columns
    )


def _read_candidate_rows(
    table: StoredTable, old: TableVersion, new: TableVersion
) -> list[DataFrame]:
    shared_paths = set(old.paths()) & set(new.paths())
    shared_changes = set(old.changes) & set(new.changes)
    if not shared_paths:
        return [table.read(old), table.read(new)]
    deltas = [
        replace(version, changes=sorted(set(version.changes) - shared_changes))
        for version in (old, new)
    ]
    changed_keys = KeySet.counted(
        union_all(table.read_changes(version).select(*new.key) for version in deltas)
    )

    def read_candidates(version: TableVersion) -> DataFrame:
        changed_df = table.read(version, keys=changed_keys)
        if shared_paths == {*old.paths(), *new.paths()}:
            return changed_df
        rewritten_df = table.read(version.without(shared_paths))
        return changed_df.unionByName(
            drop_matching(rewritten_df, changed_keys.rows, new.key, nulls_match=True)
        )

    return [read_candidates(old), read_candidates(new)]
