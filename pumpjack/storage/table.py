"""A keyed, versioned Parquet table with atomic commits.

Every write goes to a new directory and returns a draft `TableVersion`, which can be read and tested. Publishing
it adds a small manifest listing the table's directories. Nothing is overwritten, so a run can safely stop at any point.

Merges are merge-on-read: each writes one change directory with the upserted rows and a tombstone per deleted key.
Readers replace a key's base row with its latest change, and compaction applies the changes to the partitions.
Plain-file tables are copy-on-write: the affected files are rewritten before a version is published.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, replace
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructField, StructType

from pumpjack.functions.dates import date_literal, day_of
from pumpjack.functions.nulls import is_true
from pumpjack.operators.changes import (
    align_schema,
    detect_schema_change,
    sum_signed_counts,
    upsert,
)
from pumpjack.operators.joins import drop_matching, keep_matching
from pumpjack.operators.ranking import get_first_with_ties
from pumpjack.operators.reshape import union_all
from pumpjack.storage.files import Location, VersionedJsonStore
from pumpjack.storage.keys import KeySet
from pumpjack.storage.layout import BUCKET_BYTES, SMALL_FILE_BYTES, Layout
from pumpjack.storage.parquet import TableFiles, parse_bucket_id, is_widening
from pumpjack.storage.version import (
    SignedCounts,
    TableVersion,
    folder_of,
    parse_version_number,
)

# Metadata columns of a change record: the version that wrote it, and whether it is a tombstone.
CHANGED_IN, IS_GONE = "_changed_in", "_is_gone"
# Compaction skips a signed-count directory that is over this many times the combined size of all later ones.
TIER_RATIO = 2
# Estimated cost of one lookup key to its bucket's task, in equivalent on-disk bytes.
KEY_BYTES = 8
# Memory budget per bucket task, in on-disk bytes. Narrow rows take twenty times as much space in memory.
HELD_BYTES = 2**23


class _BaseRows(NamedTuple):
    """A table's base rows. If `streams` is set, the buckets are too large to sort and stream through a hash join."""

    rows: DataFrame
    streams: bool


class StoredTable:
    """A table stored at `path`. `key` and `layout` take effect on the next full write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path).absolute()
        self.key = list(key)
        self.layout = layout
        self.files = TableFiles(self.location)
        self._versions = VersionedJsonStore(self.location / "versions")

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if the table has never been published."""
        manifest = self._versions.latest()
        return TableVersion.from_json(manifest) if manifest else None

    def published(self) -> TableVersion:
        """Return the latest published version, raising FileNotFoundError if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(f"no table has been published at {self.location.path}")

    def history(self) -> Iterator[TableVersion]:
        """Iterate over all published versions, newest first."""
        return map(TableVersion.from_json, self._versions.newest_first())

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Collection[str] | None = None,
        keys: KeySet | None = None,
    ) -> DataFrame:
        """Read a version (the latest published one by default), optionally limited to `partitions`.

        If `keys` is given, only matching rows are returned. It may cover all key columns or a subset.
        """
        version = version or self.published()
        base_rows = self._settled(version, partitions, keys)
        if not version.changes:
            return base_rows.rows
        changes_df = self.read_changes(version)
        order_by = f"{CHANGED_IN} desc"
        partition_filter = version.in_partitions(partitions)
        can_move = version.rows_can_move
        changes_df = changes_df if can_move else changes_df.where(partition_filter)
        changes_df = keys.matching(changes_df) if keys else changes_df
        changed_keys_df = changes_df.select(*version.key)
        if version.newest_by:
            candidates = (
                self._settled(version, keys=keys)
                if can_move and partitions is not None
                else base_rows
            )
            changes_df = union_all(
                [changes_df, _join_on_key(version, candidates, changed_keys_df, "semi")]
            )
            order_by = f"{version.newest_by} desc, {order_by}"
        # Keep duplicate keys from the same merge so that the table's key uniqueness test detects them.
        latest_df = get_upserted_rows(
            _deduplicate_changes(changes_df, version.key, order_by)
        ).where(partition_filter)
        return _join_on_key(version, base_rows, changed_keys_df, "anti").unionByName(
            latest_df
        )

    def read_changes(self, version: TableVersion, after: int = 0) -> DataFrame:
        """Read a version's change records, optionally only those written after version number `after`."""
        change_dirs = [
            path for path in version.changes if parse_version_number(path) > after
        ]
        return self._scan(
            version,
            change_dirs,
            version.columns.add(IS_GONE, "boolean").add(CHANGED_IN, "integer"),
        )

    def write(
        self,
        df: DataFrame,
        partitions_df: DataFrame | None = None,
        layout: Layout | None = None,
    ) -> TableVersion:
        """Draft a full overwrite with `df`. Partitions found only in `partitions_df` are written empty."""
        number = self._next_number()
        layout = layout or self.layout
        draft = TableVersion(
            number,
            df.schema.jsonValue(),
            self.key,
            layout,
            compacted_at=number,
            tidied_in=number,
        )
        draft = self._with_rows(draft, df)
        if partitions_df is None:
            return draft
        directory = next(map(folder_of, draft.paths()), self.new_folder())
        empty_partitions = layout.labels_of(partitions_df) - draft.folders.keys()
        empty_dirs = {
            partition: self.files.write_empty(directory, partition, df)
            for partition in empty_partitions
        }
        return replace(draft, folders=draft.folders | empty_dirs)

    def merge(
        self,
        base: TableVersion,
        source_df: DataFrame,
        replaced: DataFrame | None = None,
        update_columns: Sequence[str] | None = None,
        on_schema_change: str = "fail",
    ) -> TableVersion:
        """Draft a version that upserts `source_df` and deletes the keys that appear only in `replaced`.

        `update_columns` limits which columns are updated on matched rows. Only change records are written, even if
        columns are added, dropped or widened. Any other type change, a type change in a key column, or any schema
        change to a plain-file table triggers a full rewrite.
        """
        draft = replace(base, number=base.number + 1)
        key = base.key
        if detect_schema_change(base.columns, source_df.schema, on_schema_change):
            draft = self._with_columns_of(draft, source_df)
        if update_columns is not None:
            matched_df = self.read(draft, keys=KeySet.counted(source_df.select(*key)))
            source_df = upsert(matched_df, source_df, key, update_columns)

        changes_df = source_df.withColumn(IS_GONE, lit(False))
        if replaced is not None:
            tombstones_df = (
                replaced.select(*key).distinct().withColumn(IS_GONE, lit(True))
            )
            changes_df = _deduplicate_changes(
                union_all([changes_df, tombstones_df]), key, IS_GONE
            )
        changes_df = changes_df.withColumn(
            CHANGED_IN, lit(draft.number)
        ).withColumnsRenamed(draft.stored_names)
        # If rows cannot change partition, sort by partition first so readers can skip other partitions' changes.
        sort_cols = (
            key
            if draft.rows_can_move
            else list(dict.fromkeys([draft.layout.partition_column, *key]))
        )
        return replace(
            draft,
            changes=[
                *draft.changes,
                self._write_sorted(changes_df, sort_cols, key[:1]),
            ],
        )

    def compacted(
        self, min_merges: int = 1, bucket_bytes: int = BUCKET_BYTES
    ) -> TableVersion | None:
        """Draft a compacted version with the same rows and notes, if at least `min_merges` merges are uncompacted.

        Only the affected partitions are rewritten, or for plain-file tables only the small files that can be combined.
        A table that has outgrown its buckets is fully rewritten with more buckets, regardless of `min_merges`.
        """
        base = self.published()
        layout = base.layout
        if layout.bucket_by:
            layout = layout.sized_for(
                self.files.size([*base.paths(), *base.changes]), bucket_bytes
            )
        if layout != base.layout:
            paths = base.paths()
            df = self.read(replace(base, layout=replace(layout, bucket_by=())))
        elif base.loose_merges < max(min_merges, 1):
            return None
        elif layout.plain_files:
            small_files = self.files.smaller_than(
                _find_fragmented_files(base, base.paths()), SMALL_FILE_BYTES
            )
            paths = _find_fragmented_files(base, small_files)
            df = self._scan(base, paths, base.columns)
        else:
            partitions = self._touched_partitions(base)
            paths = base.paths(partitions)
            df = self.read(base, partitions)
        signed_counts = {
            name: self._summed(counts) for name, counts in base.tallies.items()
        }
        draft = replace(
            base,
            number=base.number + 1,
            layout=layout,
            compacted_at=base.number,
            tallies=signed_counts,
        )
        return self._with_rows(
            replace(draft.without(paths), changes=[], tidied_in=draft.number), df
        )

    def compact(self, min_merges: int = 1) -> None:
        """Compact the table if needed and publish the result."""
        if draft := self.compacted(min_merges):
            self.publish(draft)

    def publish(self, draft: TableVersion) -> None:
        """Commit a draft as the current version. Fails if another version was published since it was created."""
        if draft.layout.plain_files and draft.changes:
            draft = self._with_files_replaced(draft)
        self._versions.add(asdict(draft))

    def extend_tally(self, counts: SignedCounts | None, df: DataFrame) -> SignedCounts:
        """Append signed counts, indexed by their first column. The caller must record the result in a version."""
        existing_dirs = counts.folders if counts else []
        # Spark sorts on a single numeric column without full row comparisons; an index has many rows per key.
        lookup_cols = df.columns[:1]
        return SignedCounts(
            df.schema.jsonValue(),
            [*existing_dirs, self._write_sorted(df, lookup_cols, lookup_cols)],
        )

    def read_tally(self, counts: SignedCounts) -> DataFrame:
        """Read all signed-count rows without aggregating them."""
        return self.files.scan(counts.folders, StructType.fromJson(counts.schema))

    def new_folder(self) -> str:
        """Return a unique data directory for the next version, relative to the table root."""
        return f"data/{self._next_number():010d}-{uuid.uuid4().hex}"

    def expired_folders(self, keep: int) -> list[str]:
        """List paths a retention job may delete: those unused by the latest `keep` versions or an in-progress draft."""
        if keep < 1:
            raise ValueError("the published version must be kept")
        retained = list(islice(self.history(), keep))
        referenced = {
            path
            for version in retained
            for path in [*version.paths(), *version.changes]
        }
        referenced |= {
            path
            for version in retained
            for counts in version.tallies.values()
            for path in counts.folders
        }
        dirs = [
            path
            for path in self.files.entries("data")
            if retained and parse_version_number(path) <= retained[0].number
        ]
        return sorted(
            f"{self.location.path}/{path}"
            for path in self.files.unused(dirs, referenced)
        )

    def _next_number(self) -> int:
        current = self.current()
        return current.number + 1 if current else 1

    def _scan(
        self,
        version: TableVersion,
        paths: Sequence[str],
        schema: StructType,
        bucket_layout: Layout | None = None,
    ) -> DataFrame:
        column_mapping = version.stored_names
        physical_schema = StructType(
            [
                StructField(column_mapping.get(f.name, f.name), f.dataType)
                for f in schema
            ]
        )
        df = self.files.scan(paths, physical_schema, bucket_layout)
        df = df.toDF(*schema.names) if column_mapping else df
        # Block predicate pushdown on widened columns: Spark narrows filter literals to the file's type, losing rows.
        pushdown_barriers = {
            name: greatest(name, name)
            for name in version.widened
            if name in schema.names
        }
        return df.withColumns(pushdown_barriers) if pushdown_barriers else df

    def _settled(
        self,
        version: TableVersion,
        partitions: Collection[str] | None = None,
        keys: KeySet | None = None,
    ) -> _BaseRows:
        """Read the partitions' base rows without applying change records."""
        paths, layout = version.paths(partitions), version.layout
        if (
            keys
            and layout.plain_files
            and layout.bucket_by
            and set(layout.bucket_by) <= set(keys.columns)
        ):
            bucket_ids = layout.buckets_of(keys.rows)
            paths = [file for file in paths if parse_bucket_id(file) in bucket_ids]
        can_bucket_join = (
            layout.bucket_by and not layout.plain_files and (keys or version.changes)
        )
        use_bucketed_scan = can_bucket_join and self._fits_buckets(version, paths, keys)
        use_hash_join = (
            bool(use_bucketed_scan)
            and self.files.size(paths) > layout.buckets * HELD_BYTES
        )
        df = self._scan(
            version, paths, version.columns, layout if use_bucketed_scan else None
        )
        if keys:
            df = df.where(keys.filter)
        if keys and keys.needs_join:
            df = _join_on_key(
                version,
                _BaseRows(df, use_hash_join and not keys.is_broadcast),
                keys.rows,
                "semi",
            )
        return _BaseRows(df, use_hash_join)

    def _fits_buckets(
        self, version: TableVersion, paths: Sequence[str], keys: KeySet | None
    ) -> bool:
        """Return whether one task per bucket can join these files to the changes and keys. If not, Spark shuffles."""
        change_bytes = self.files.size(version.changes)
        key_bytes = KEY_BYTES * keys.at_most if keys else 0
        build_bytes = (
            key_bytes
            if keys and set(version.key) <= set(keys.columns)
            else key_bytes + change_bytes
        )
        buckets = version.layout.buckets
        return (
            build_bytes <= buckets * HELD_BYTES
            and self.files.size(paths) + change_bytes + key_bytes
            <= buckets * BUCKET_BYTES
        )

    def _touched_partitions(self, base: TableVersion) -> set[str]:
        affected_df = self.read_changes(base)
        if base.rows_can_move:
            previous_df = _join_on_key(
                base, self._settled(base), affected_df.select(*base.key), "semi"
            )
            affected_df = previous_df.unionByName(get_upserted_rows(affected_df))
        return base.layout.labels_of(affected_df)

    def _summed(self, counts: SignedCounts) -> SignedCounts:
        """Apply size-tiered compaction to signed counts. Directory sizes decrease geometrically, so few remain."""
        sizes = [self.files.size([path]) for path in counts.folders]
        for start, size in enumerate(sizes[:-1]):
            if size <= TIER_RATIO * sum(sizes[start + 1 :]):
                summed_df = sum_signed_counts(
                    self.read_tally(counts._replace(folders=counts.folders[start:]))
                )
                older_counts = counts._replace(folders=counts.folders[:start])
                return self.extend_tally(
                    older_counts, summed_df.repartitionByRange(*summed_df.columns)
                )
        return counts

    def _with_rows(self, draft: TableVersion, df: DataFrame) -> TableVersion:
        """Write `df` and return the draft with the new partitions added, or the new files for a plain-file table."""
        df = df.withColumnsRenamed(draft.stored_names)
        partition_dirs = self.files.write(
            self.new_folder(), df, draft.key, draft.layout
        )
        if not draft.layout.plain_files:
            return replace(draft, folders=draft.folders | partition_dirs)
        files = {
            part: [*draft.files.get(part, ()), *self.files.entries(path)]
            for part, path in partition_dirs.items()
        }
        return replace(draft, files=draft.files | files)

    def _with_columns_of(self, draft: TableVersion, df: DataFrame) -> TableVersion:
        types = {field.name: field.dataType for field in draft.columns}
        retyped_cols = {
            name
            for name, dtype in df.dtypes
            if name in types and types[name].simpleString() != dtype
        }
        all_widening = all(
            is_widening(types[name], df.schema[name].dataType) for name in retyped_cols
        )
        if (
            all_widening
            and retyped_cols.isdisjoint(draft.key)
            and not draft.layout.plain_files
        ):
            return replace(
                draft.with_columns(df.schema),
                widened=sorted(retyped_cols.union(draft.widened)),
            )
        empty_draft = replace(
            draft.without(draft.paths()),
            changes=[],
            widened=[],
            compacted_at=draft.number - 1,
        )
        return self._with_rows(
            empty_draft.with_columns(df.schema),
            align_schema(self.read(draft), df, "sync"),
        )

    def _with_files_replaced(self, draft: TableVersion) -> TableVersion:
        """Apply changes copy-on-write: write the new rows and rewrite only the files that contain a changed key."""
        changed_keys_df = self.read_changes(draft).select(*draft.key)
        layout = draft.layout
        bucket_ids = layout.buckets_of(changed_keys_df) if layout.bucket_by else None
        affected_files = [
            file
            for file in draft.paths()
            if bucket_ids is None or parse_bucket_id(file) in bucket_ids
        ]
        if affected_files:
            index_df = self.files.scan(affected_files, changed_keys_df.schema).select(
                *draft.key, "_metadata.file_path"
            )
            affected_files = self.files.holding(
                KeySet.counted(changed_keys_df).matching(index_df), "file_path"
            )
        df = self.read(draft.without(set(draft.paths()).difference(affected_files)))
        return self._with_rows(
            replace(
                draft.without(affected_files), changes=[], compacted_at=draft.number
            ),
            df,
        )

    def _write_sorted(
        self, df: DataFrame, sort_cols: Sequence[str], lookup_cols: Sequence[str]
    ) -> str:
        directory = self.new_folder()
        options = Layout(point_lookups=lookup_cols).parquet_options()
        df.sortWithinPartitions(*sort_cols).write.options(**options).parquet(
            f"{self.location.path}/{directory}"
        )
        return directory


def read_table(
    spark: SparkSession, path: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read the published table at `path`. An inclusive `days` range prunes partitions and filters rows."""
    table = StoredTable(spark, path)
    version = table.published()
    if days is None:
        return table.read(version)
    if not version.layout.period_of:
        raise ValueError(f"the table at {path} is not laid out by date")
    in_range = day_of(version.layout.period_of).between(*map(date_literal, days))
    return table.read(version, version.layout.periods(*days)).where(in_range)


def get_upserted_rows(changes_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows, dropping tombstones and change metadata columns."""
    return changes_df.where(~is_true(IS_GONE)).drop(CHANGED_IN, IS_GONE)


def _deduplicate_changes(
    changes_df: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the top-ranked changes per key, with ties. Keys have few changes, so a pre-shuffle sort would not help."""
    return get_first_with_ties(changes_df.repartition(*key), key, order_by)


def _join_on_key(
    version: TableVersion, base_rows: _BaseRows, keys: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join base rows to `keys`. Only a plain equi-join on all bucket columns avoids shuffling the base."""
    base_df = base_rows.rows
    if set(keys.columns) == set(version.layout.bucket_by):
        keys = keys.hint("shuffle_hash") if base_rows.streams else keys
        return base_df.join(keys, list(version.layout.bucket_by), how).selectExpr(
            *base_df.columns
        )
    return {"semi": keep_matching, "anti": drop_matching}[how](
        base_df, keys, keys.columns, nulls_match=True
    )


def _find_fragmented_files(version: TableVersion, files: Collection[str]) -> list[str]:
    """Group `files` by partition and bucket, and return those in groups that span multiple writes."""
    groups, candidates = defaultdict(list), set(files)
    for partition, partition_files in version.files.items():
        for file in candidates.intersection(partition_files):
            groups[
                partition, parse_bucket_id(file) if version.layout.bucket_by else None
            ].append(file)
    return sorted(
        file
        for group in groups.values()
        if len(set(map(folder_of, group))) > 1
        for file in group
    )
