"""Skew-tolerant joins from a large table to a lookup table, for data with hot or null join keys.

No broadcast hints are used: Spark broadcasts a side that is under its size threshold and otherwise
shuffles, and adaptive query execution (AQE) then splits the skewed partitions. AQE does that only if
both sides come directly from a shuffle and no downstream step relies on the join's partitioning. A plain
`=` breaks these conditions whenever the lookup table was just deduplicated on the join key, or the result
is grouped by it. Spark plans `<=>` on derived keys that no other step shares, so all joins here use it,
and restore standard null semantics by filtering null keys out of the lookup table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pumpjack.functions.nulls import ColumnOrName, all_not_null, to_column

# One or more column names shared by both sides, or a mapping from left column names to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]
# Column names to select from the lookup table, or a mapping from output names to columns or expressions.
LookupColumns = Sequence[str] | Mapping[str, ColumnOrName]


class LookupStep(NamedTuple):
    """The `lookup` arguments for one child-to-parent join."""

    table: DataFrame
    on: JoinKeys
    take: LookupColumns | None = None
    required: bool = False


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    take: LookupColumns | None = None,
    required: bool = False,
    nulls_match: bool = False,
) -> DataFrame:
    """Add columns from a lookup table with at most one row per join key; by default all non-key columns.

    Unmatched rows get nulls (left join), or are dropped if `required` is set (inner join).
    """
    keys = _normalize_join_keys(on)
    if take is None:
        take = [name for name in table.columns if name not in keys.values()]
    lookup_cols = take if isinstance(take, Mapping) else {name: name for name in take}
    return _join_lookup_table(
        rows, table, keys, lookup_cols, "inner" if required else "left", nulls_match
    )


def chain_lookups(rows: DataFrame, *steps: LookupStep) -> DataFrame:
    """Apply lookups in order; each step may use columns added by earlier steps."""
    for step in steps:
        rows = lookup(rows, *step)
    return rows


def keep_matching(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key is in `keys` (left semi join). `keys` should be deduplicated."""
    return _join_lookup_table(
        rows, keys, _normalize_join_keys(on), {}, "left_semi", nulls_match
    )


def drop_matching(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key is not in `keys` (left anti join). `keys` should be deduplicated."""
    return _join_lookup_table(
        rows, keys, _normalize_join_keys(on), {}, "left_anti", nulls_match
    )


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    if isinstance(on, Mapping):
        return on
    return {on: on} if isinstance(on, str) else {name: name for name in on}


def _join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    lookup_cols: Mapping[str, ColumnOrName],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    if not nulls_match:
        table = table.where(all_not_null(*keys.values()))
        if how in ("inner", "left_semi"):
            rows = rows.where(all_not_null(*keys))
    aliases = {left_key: f"_matched_{left_key}" for left_key in keys}
    projection = {
        aliases[left_key]: right_key for left_key, right_key in keys.items()
    } | dict(lookup_cols)
    table = table.select(*map(to_column, projection.values())).toDF(*projection)
    condition = expr(
        " and ".join(f"{left_key} <=> {alias}" for left_key, alias in aliases.items())
    )
    return rows.join(table, condition, how).drop(*aliases.values())
