"""Key sets that use their known size to choose the cheapest lookup strategy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct

from pumpjack.operators.joins import keep_matching
from pumpjack.storage.scratch import Scratch

# Up to this many keys are inlined as an IN filter, which lets a scan skip buckets, row groups and pages.
MAX_LISTED_KEYS = 2000
# Keys are IDs and dates, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000
FILTERABLE_TYPES = ("string", "int", "bigint", "date")


class KeySet:
    """A set of up to `at_most` keys, all satisfying the optional SQL predicates in `bounds`. Matching is null-safe.

    Small sets are pushed down as a filter to prune the scan, and medium sets are broadcast to avoid a shuffle.
    Larger sets use a regular join.
    """

    def __init__(
        self, keys: DataFrame, at_most: int, bounds: Sequence[str] = ()
    ) -> None:
        self.columns = keys.columns
        self.at_most = at_most
        self._keys = keys
        self._bounds = bounds
        self._is_listed = at_most <= MAX_LISTED_KEYS and all(
            dtype in FILTERABLE_TYPES for _, dtype in keys.dtypes
        )

    @classmethod
    def counted(cls, keys_df: DataFrame) -> KeySet:
        """Build a key set from a cheap-to-reread DataFrame. Min/max bounds let recent IDs and dates skip old files."""
        dtypes = {
            name: dtype for name, dtype in keys_df.dtypes if dtype in FILTERABLE_TYPES
        }
        agg_exprs = [
            struct(count(name), _hex_encode(F.min(name)), _hex_encode(F.max(name)))
            for name in dtypes
        ]
        row_count, *column_stats = keys_df.agg(count("*"), *agg_exprs).first()
        bounds = [
            f"{name} >= {_hex_to_sql_literal(min_hex, dtype)} and {name} <= {_hex_to_sql_literal(max_hex, dtype)}"
            for (name, dtype), (non_null_count, min_hex, max_hex) in zip(
                dtypes.items(), column_stats
            )
            if 0 < row_count == non_null_count
        ]
        return cls(keys_df, row_count, bounds)

    @classmethod
    def computed(cls, keys: DataFrame, scratch: Scratch) -> KeySet:
        """Build a key set from any DataFrame, materializing its distinct keys so they are computed only once."""
        return cls.counted(scratch.keep(keys.distinct()))

    @property
    def needs_join(self) -> bool:
        """Whether `filter` can match keys outside the set, so an exact match also requires a join."""
        return not (self._is_listed and len(self.columns) == 1)

    @property
    def is_broadcast(self) -> bool:
        """Whether the set is small enough to broadcast."""
        return self.at_most <= MAX_BROADCAST_KEYS

    @property
    def rows(self) -> DataFrame:
        """The keys as a DataFrame to join against, with a broadcast hint if small enough."""
        return broadcast(self._keys) if self.is_broadcast else self._keys

    @cached_property
    def filter(self) -> Column:
        """A predicate that matches at least all rows with these keys and that Spark pushes down to Parquet."""
        if not self._is_listed:
            return expr(" and ".join(self._bounds) or "true")
        key_rows = self._keys.select(
            *(_hex_encode(col(name)) for name in self.columns)
        ).collect()
        conditions = []
        for index, (name, dtype) in enumerate(self._keys.dtypes):
            values = {row[index] for row in key_rows}
            literals = ", ".join(
                _hex_to_sql_literal(value, dtype) for value in sorted(values - {None})
            )
            predicates = [f"{name} in ({literals})"] * bool(literals) + [
                f"{name} is null"
            ] * (None in values)
            conditions.append(f"({' or '.join(predicates) or 'false'})")
        return expr(" and ".join(conditions))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        rows = rows.where(self.filter)
        return (
            keep_matching(rows, self.rows, self.columns, nulls_match=True)
            if self.needs_join
            else rows
        )


def _hex_encode(value: Column) -> Column:
    """Cast a value to a string and hex-encode it, so it can be embedded in SQL without escaping."""
    return F.hex(value.cast("string"))


def _hex_to_sql_literal(hex_value: str, kind: str) -> str:
    return f"cast(cast(x'{hex_value}' as string) as {kind})"
