"""Track which of a feed's files have been consumed, using checkpoint state with one entry per day.

New files are detected by modification time. That alone would miss a file copied in with an old timestamp,
so the state also holds a checksum of each day's files. Any day whose files have changed is reprocessed.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr

MILLISECONDS_PER_DAY = 86_400_000
MODIFICATION_TIME_EXPR = "unix_millis(_metadata.file_modification_time)"

# Epoch day -> [latest file modification time, checksum of the day's files].
DailyFileStats = dict[str, list[int]]
# Like DailyFileStats, with an upper bound on the arrival times of the day's rows appended.
ConsumedState = dict[str, list[Any]]


class FeedListing:
    """A snapshot of a feed's file listing. Create it before the feed's scan, so the scan covers every listed file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        df = spark.read.format("binaryFile").load(path)
        self._files = df.selectExpr(
            "unix_millis(modificationTime) as at",
            "xxhash64(path, length, at) as checksum",
        )
        self._earlier_days: dict[int, DailyFileStats] = {}

    @cached_property
    def days(self) -> DailyFileStats:
        """Per-day file statistics, which change whenever a file is added, replaced or removed."""
        return _summarize_files_by_day(self._files)

    def extends(self, previous: DailyFileStats | ConsumedState) -> bool:
        """Return whether all files in a previous listing are unchanged and any others were modified after them."""
        return self._days_until(_latest_modification_time(previous)) == {
            day: stats[:2] for day, stats in previous.items()
        }

    def is_ahead_of(self, previous: DailyFileStats | ConsumedState) -> bool:
        """Return whether any file was modified after all files in a previous listing."""
        return _latest_modification_time(self.days) > _latest_modification_time(
            previous
        )

    def unread(
        self, consumed: ConsumedState, reread_from: datetime = datetime.max
    ) -> Column:
        """Return a filter that skips consumed files, unless they may hold rows that arrived from `reread_from` on."""
        cutoff_ms = _latest_modification_time(consumed)
        skippable = {
            day: stats
            for day, (*stats, bound) in consumed.items()
            if datetime.fromisoformat(bound) < reread_from
        }
        reread_days = ", ".join(
            day
            for day, stats in self._days_until(cutoff_ms).items()
            if stats != skippable.get(day)
        )
        return modified_after(consumed) | expr(
            f"{MODIFICATION_TIME_EXPR} div {MILLISECONDS_PER_DAY} in ({reread_days or 'null'})"
        )

    def consumed(
        self, previous: ConsumedState, latest_arrival: datetime
    ) -> ConsumedState:
        """Return the checkpoint state after a load that read all unread files and saw no row after `latest_arrival`."""
        return {
            day: (
                previous[day]
                if previous.get(day, [])[:2] == stats
                else [*stats, latest_arrival.isoformat()]
            )
            for day, stats in self.days.items()
        }

    def _days_until(self, cutoff_ms: int) -> DailyFileStats:
        cutoff_day = str(cutoff_ms // MILLISECONDS_PER_DAY)
        if cutoff_day not in self.days or self.days[cutoff_day][0] <= cutoff_ms:
            return {
                day: stats for day, stats in self.days.items() if stats[0] <= cutoff_ms
            }
        if cutoff_ms not in self._earlier_days:
            self._earlier_days[cutoff_ms] = _summarize_files_by_day(
                self._files.where(col("at") <= cutoff_ms)
            )
        return self._earlier_days[cutoff_ms]


def modified_after(previous: DailyFileStats | ConsumedState) -> Column:
    """Return a filter that prunes a scan to the files modified after all files in a previous listing."""
    return expr(f"{MODIFICATION_TIME_EXPR} > {_latest_modification_time(previous)}")


def _latest_modification_time(daily_stats: DailyFileStats | ConsumedState) -> int:
    return max((modified_at for modified_at, *_ in daily_stats.values()), default=-1)


def _summarize_files_by_day(files_df: DataFrame) -> DailyFileStats:
    daily_df = files_df.groupBy(expr(f"at div {MILLISECONDS_PER_DAY}")).agg(
        F.max("at"), bit_xor("checksum")
    )
    return {str(day): stats for day, *stats in daily_df.collect()}
