"""Read and stage raw tables: deduplicate to the latest version, drop deletes, trim strings and parse JSON."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from pumpjack.operators.changes import NEWEST_FIRST, SYNCED_ON
from pumpjack.operators.columns import trim_strings
from pumpjack.operators.documents import parse_variant
from pumpjack.operators.ranking import get_first_per_key


@dataclass(frozen=True)
class Feed:
    """A raw table, stored as `<name>.parquet` (a file or a directory) in the source directory.

    Attributes:
        id: The key column that identifies a record across its versions.
        marker: The delete marker column, `op` or `is_deleted`. None for snapshot tables.
        schema: The declared schema as DDL. Columns added by the source are ignored until declared.
        documents: The JSON string columns, which staging parses into VARIANT values.
    """

    name: str
    id: str
    marker: str | None
    schema: str = field(repr=False)
    documents: tuple[str, ...] = field(default=(), repr=False)

    @property
    def has_kinds(self) -> bool:
        """Whether the table holds multiple record kinds, distinguished by a `kind` column."""
        return bool(re.search(r"\bkind string", self.schema))

    def path(self, source_dir: str) -> str:
        """Return the table's path under `source_dir`."""
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read all raw rows: every version of every record, including deletes and duplicates."""
        return spark.read.schema(self.schema).parquet(self.path(source_dir))

    def is_delete(self) -> Column:
        """Return a predicate matching deletes. A change with a null `op` cannot be trusted and counts as a delete."""
        return expr(
            "op is null or op = 'd'"
            if self.marker == "op"
            else f"{self.marker} is true"
        )

    def staged(self, *kinds: str) -> Staged:
        """Return a model input for the live records of the given kinds, or of all kinds if none are given."""
        return Staged(self, kinds)

    def covering(self, kind_filters: Collection[tuple[str, ...]]) -> Staged:
        """Return a staged input for the union of several kind filters. An empty filter selects all kinds."""
        return self.staged(
            *sorted(set().union(*kind_filters)) if all(kind_filters) else ()
        )


@dataclass(frozen=True)
class Staged:
    """A feed's live (latest, non-deleted) records, optionally filtered by kind."""

    feed: Feed
    kinds: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The feed name and the kinds, separated by dots."""
        return ".".join([self.feed.name, *self.kinds])

    @property
    def key(self) -> list[str]:
        """The primary key columns of a staged row."""
        return [self.feed.id]

    def of_kinds(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw rows to the selected kinds. A record's kind never changes, so the filter can be pushed down."""
        return (
            raw_df.where(f"kind in ({', '.join(map(repr, self.kinds))})")
            if self.kinds
            else raw_df
        )

    def history(self, raw_df: DataFrame) -> DataFrame:
        """Filter raw rows to the selected kinds and flatten any struct named after one of them into columns."""
        filtered_df = self.of_kinds(raw_df)
        struct_columns = {
            column.name
            for column in raw_df.schema
            if isinstance(column.dataType, StructType)
        }
        flatten_exprs = [f"{kind}.*" for kind in self.kinds if kind in struct_columns]
        return (
            filtered_df.selectExpr("*", *flatten_exprs).drop(*struct_columns)
            if flatten_exprs
            else filtered_df
        )

    def stage(self, df: DataFrame) -> DataFrame:
        """Reduce raw rows to live records. Deduplicate before dropping deletes, or an older version would reappear."""
        if self.feed.marker:
            latest_df = get_first_per_key(df, self.key, NEWEST_FIRST)
            df = latest_df.where(~self.feed.is_delete()).drop(
                self.feed.marker, SYNCED_ON
            )
        parsed_df = df.withColumns(
            {name: parse_variant(name) for name in self.feed.documents}
        )
        return trim_strings(parsed_df, verbatim=is_identifier)


def is_identifier(name: str) -> bool:
    """Return whether a field is system-generated rather than user-entered, and so must be matched exactly."""
    return name == "kind" or name.startswith("idrec") or name.endswith("_id")
