"""Base class and shared helpers for the streaming jobs.

Corrections arrive months late, so per-record state cannot be expired with a watermark. Jobs that need a record's
earlier versions keep them in Spark's RocksDB state store, where each micro-batch looks up only its own keys.
Batches are applied idempotently, which turns the checkpoint's at-least-once delivery into exactly-once results.
Each batch writes only its changes, and jobs compact their tables periodically.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, inline, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pumpjack.operators.changes import SYNCED_AT
from pumpjack.sources.feed import Feed
from pumpjack.storage.keys import KeySet
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import exclude_deleted
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable

# Keep state on executor disks instead of the JVM heap, and checkpoint only each batch's state changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for jobs that maintain tables under `output_dir` from a stream of one feed's raw rows."""

    feed: ClassVar[Feed]

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        grain: str = "month",
        compact_after: int = 64,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.grain = grain
        self.compact_after = compact_after
        self._tables: dict[str, StoredTable] = {}

    @abstractmethod
    def project(self, changes: DataFrame) -> DataFrame:
        """Transform the input stream. Column pruning and stateful operations cannot be done in `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one projected micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""

    def arrivals(self, landing_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream Parquet files from `landing_dir` and its subdirectories using the feed's declared schema."""
        options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
        return (
            self.spark.readStream.schema(self.feed.schema)
            .options(**options)
            .parquet(landing_dir)
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval`. If unset, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.project(changes)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        with _with_default_conf(self.spark, STATE_CONF):
            return writer.option(
                "checkpointLocation", f"{self.output_dir}/checkpoint"
            ).start()

    def table(self, name: str, key: Sequence[str], layout: Layout) -> StoredTable:
        """Get or register one of the job's tables. The job's partition grain applies only to new tables."""
        table = StoredTable(
            self.spark,
            f"{self.output_dir}/{name}",
            key,
            replace(layout, grain=self.grain),
        )
        return self._tables.setdefault(name, table)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch)
        for table in self._tables.values():
            table.compact(self.compact_after)


def track_latest_versions(
    changes: DataFrame, id_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Track each record's latest version (`newest`) and every group key it has had (`places`).

    Each micro-batch emits only the records it contains. Deletes stay in state as tombstones, so a late-arriving
    older version cannot restore a deleted record.
    """
    version = struct(*(name for name in changes.columns if name != id_col))
    return changes.groupBy(id_col).agg(
        max_by(version, SYNCED_AT).alias("newest"),
        collect_set(struct(*group_cols)).alias("places"),
    )


def upsert_records(table: StoredTable, batch: DataFrame) -> None:
    """Upsert a batch from `track_latest_versions` into a table keyed by group and ID, without reading the table.

    Each record is removed from its previous groups. Deleted records and records with a null key column are removed
    from all groups.
    """
    with Scratch(table.spark) as scratch:
        batch = scratch.keep(batch)
        upserts = exclude_deleted(
            batch.select("*", "newest.*").drop("newest", "places")
        ).dropna(subset=table.key)
        replaced_keys = batch.select("*", inline("places")).select(*table.key).dropna()
        base_version = table.current()
        table.publish(
            table.merge(base_version, upserts, replaced=replaced_keys)
            if base_version
            else table.write(upserts)
        )


def refresh_rollup(
    rollup: StoredTable,
    detail: StoredTable,
    aggregate: Callable[[DataFrame], DataFrame],
    derived_key: Mapping[str, Column] | None = None,
) -> None:
    """Incrementally refresh a rollup by recomputing the groups affected by changes to its detail table.

    The rollup's key columns must be part of the detail key or derived from it by `derived_key`, and detail rows must
    fall in the same period as their rollup row. Only the affected period partitions are read. The rollup records the
    last detail version it processed, so it catches up if the job stops between the two writes.
    """

    def with_derived_key(df: DataFrame) -> DataFrame:
        return df.withColumns(dict(derived_key or {}))

    detail_version = detail.published()
    rollup_version = rollup.current()
    last_processed = rollup_version.notes["detail_version"] if rollup_version else 0
    if last_processed == detail_version.number:
        return
    if rollup_version is None or last_processed < detail_version.compacted_at:
        staged_version = rollup.write(
            aggregate(with_derived_key(detail.read(detail_version)))
        )
    else:
        with Scratch(rollup.spark) as scratch:
            affected_df = with_derived_key(
                detail.read_changes(detail_version, after=last_processed)
            )
            affected_df = scratch.keep(
                affected_df.select(
                    *rollup.key, detail_version.layout.label().alias("period")
                ).distinct()
            )
            period_counts = dict(affected_df.groupBy("period").count().collect())
            affected_keys = KeySet(
                affected_df.drop("period"), sum(period_counts.values())
            )
            if derived_key:
                detail_df = affected_keys.matching(
                    with_derived_key(detail.read(detail_version, period_counts.keys()))
                )
            else:
                detail_df = detail.read(
                    detail_version, period_counts.keys(), affected_keys
                )
            staged_version = rollup.merge(
                rollup_version, aggregate(detail_df), replaced=affected_df
            )
    rollup.publish(staged_version.noting(detail_version=detail_version.number))


@contextmanager
def _with_default_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a streaming query can copy them on start."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
