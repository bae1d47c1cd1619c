"""Streaming jobs that replicate the general ledger and monitor its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from pumpjack.functions.dates import day_of
from pumpjack.functions.nulls import is_true
from pumpjack.operators.changes import SYNCED_AT
from pumpjack.sources.tables import LEDGER_LINES
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import IS_DELETED, apply_changes, exclude_deleted
from pumpjack.storage.table import StoredTable
from pumpjack.streaming.batches import StreamingJob, refresh_rollup

COPIED_COLUMNS = [
    "gl_id",
    "company_id",
    "account_id",
    "well_id",
    "journal_date",
    "net_value",
    "is_posted",
    SYNCED_AT,
]

OPERATION_COUNTS = {"inserts": "c", "updates": "u", "deletes": "d"}
LATE_AFTER_DAYS = 30


class LedgerReplicationJob(StreamingJob):
    """Maintains a replica with the latest version of every ledger line."""

    feed = LEDGER_LINES

    def project(self, changes: DataFrame) -> DataFrame:
        return changes.select(*COPIED_COLUMNS, self.feed.is_delete().alias(IS_DELETED))

    def apply(self, batch: DataFrame) -> None:
        apply_changes(self._lines(), batch)

    def read(self) -> DataFrame:
        return exclude_deleted(self._lines().read())

    def _lines(self) -> StoredTable:
        return self.table(
            "lines", ["gl_id"], Layout(period_of="journal_date", bucket_by=["gl_id"])
        )


class LoadMonitor(StreamingJob):
    """Counts the ledger feed's change events per load date. Every event is stored for deduplication."""

    feed = LEDGER_LINES

    def project(self, changes: DataFrame) -> DataFrame:
        is_late = is_true(datediff(day_of(SYNCED_AT), "journal_date") > LATE_AFTER_DAYS)
        return changes.select("gl_id", SYNCED_AT, "op", is_late.alias("is_late"))

    def apply(self, batch: DataFrame) -> None:
        changes_table = self.table(
            "changes", ["gl_id", SYNCED_AT], Layout(period_of=SYNCED_AT)
        )
        apply_changes(changes_table, batch)
        refresh_rollup(
            self._days(), changes_table, _daily_counts, {"load_date": day_of(SYNCED_AT)}
        )

    def read(self) -> DataFrame:
        return self._days().read()

    def _days(self) -> StoredTable:
        return self.table("days", ["load_date"], Layout(period_of="load_date"))


def _daily_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("load_date").agg(
        count("*").alias("changes"),
        *(
            count_if(col("op") == op).alias(name)
            for name, op in OPERATION_COUNTS.items()
        ),
        count_if("is_late").alias("late_changes"),
        F.max(SYNCED_AT).alias("last_synced_at"),
    )
