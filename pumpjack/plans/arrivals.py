"""Incremental reads of the rows that change feeds have delivered since a table's last load.

Each record kind is replicated independently and may lag behind the others, so each has its own high-water mark.
Rows from the mark onward are newer than everything already loaded. The checkpoint of consumed files is used to skip
files with no such rows, and to detect late-arriving rows: rows older than the mark in a file delivered out of order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, lit

from pumpjack.operators.changes import (
    SYNCED_AT,
    filter_changed_since,
    get_high_water_marks,
    is_before_high_water_mark,
)
from pumpjack.operators.reshape import union_all
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.feed import Staged
from pumpjack.sources.listing import modified_after

log = logging.getLogger(__name__)


class IncrementalSource:
    """Reads new raw rows for a set of staged datasets, each from its own warehouse's view of the feed.

    `progress` is the checkpoint from the previous load, if any. Set `lookback` or a `since` date to reprocess rows.
    """

    def __init__(
        self,
        sources: Mapping[Staged, Warehouse],
        progress: Mapping[str, Any] | None = None,
        lookback: timedelta = timedelta(),
        since: date | None = None,
    ) -> None:
        self._sources = sources
        self._old_marks, self._old_files = (
            (progress["marks"], progress["files"]) if progress else ({}, {})
        )
        self._altered_before = progress.get("altered", []) if progress else []
        self._lookback = lookback
        self._since = datetime.combine(since or date.max, time.min)
        self._takes_again = bool(lookback or since)

    def of(self, dataset: Staged) -> DataFrame | None:
        """Return the rows to load, or None. They include the latest version of each of their keys not in `late`."""
        streams = _get_matching_streams(self._new_marks, dataset)
        # When consumed files are re-read, rows at a stream's high-water mark only count as new if their count changed.
        if not (self._takes_again or self._skips_files(dataset)):
            streams = [
                stream
                for stream in streams
                if self._new_marks[stream] != self._old_marks.get(stream)
            ]
        dfs = (
            [self._pending[dataset].where(_stream_name_column(dataset).isin(streams))]
            if streams
            else []
        )
        if dataset in self._late:
            dfs.append(self._late[dataset])
        return union_all(dfs) if dfs else None

    def late(self, dataset: Staged) -> DataFrame | None:
        """Return the keys that have late-arriving rows, or None. Their latest version must be looked up."""
        return (
            self._late[dataset].select(*dataset.key) if dataset in self._late else None
        )

    def count(self, dataset: Staged) -> int:
        """Return the number of pending rows from the high-water marks onward."""
        return sum(
            self._summaries[stream]["total"]
            for stream in _get_matching_streams(self._summaries, dataset)
        )

    def progress(self) -> dict[str, Any]:
        """Return the checkpoint to save once these rows are loaded."""
        marks = self._old_marks | self._new_marks
        files = dict(self._old_files)
        for dataset, warehouse in self._sources.items():
            latest_mark = max(
                (
                    _parse_mark_timestamp(marks[stream])
                    for stream in _get_matching_streams(marks, dataset)
                ),
                default=datetime.min,
            )
            listing = warehouse.listings.get(dataset.feed)
            files[dataset.name] = (
                listing.consumed(files.get(dataset.name, {}), latest_mark)
                if listing
                else {}
            )
        return {"marks": marks, "files": files, "altered": sorted(self._altered)}

    def _skips_files(self, dataset: Staged) -> bool:
        return (
            bool(self._old_files.get(dataset.name))
            and dataset.feed in self._sources[dataset].listings
        )

    def _starts(self, dataset: Staged) -> dict[str, datetime]:
        marks = {
            stream: _parse_mark_timestamp(self._old_marks[stream])
            for stream in _get_matching_streams(self._old_marks, dataset)
        }
        return {
            stream: min(mark - self._lookback, self._since)
            for stream, mark in marks.items()
        }

    @cached_property
    def _keeps_files(self) -> dict[Staged, bool]:
        """For each dataset with a file checkpoint, whether all of its consumed files are unchanged."""
        return {
            dataset: warehouse.listings[dataset.feed].extends(
                self._old_files[dataset.name]
            )
            for dataset, warehouse in self._sources.items()
            if self._skips_files(dataset)
        }

    @cached_property
    def _altered(self) -> set[str]:
        """Feeds in which a consumed file has ever been replaced or removed, so record versions may be missing."""
        return {
            *self._altered_before,
            *(
                dataset.feed.name
                for dataset, is_unchanged in self._keeps_files.items()
                if not is_unchanged
            ),
        }

    @cached_property
    def _late(self) -> dict[Staged, DataFrame]:
        """Late-arriving rows by dataset, where a staged table or a complete history exists to compare them against."""
        late_dfs = {}
        for dataset in filter(self._keeps_files.get, self._sources):
            warehouse = self._sources[dataset]
            if not warehouse.listings[dataset.feed].is_ahead_of(
                self._old_files[dataset.name]
            ):
                continue
            late_df = dataset.history(self._unseen(dataset)).where(
                is_before_high_water_mark(
                    _stream_name_column(dataset), self._starts(dataset)
                )
            )
            if late_df.isEmpty():
                continue
            if warehouse.is_stored(dataset) or dataset.feed.name not in self._altered:
                late_dfs[dataset] = late_df
            else:
                log.warning(
                    "%s has new rows behind its mark, which only lookback_hours can load",
                    dataset.name,
                )
        return late_dfs

    def _unseen(self, dataset: Staged) -> DataFrame:
        """Return raw rows from new files, excluding rows already consumed by loads with a different set of kinds."""
        raw_df = (
            self._sources[dataset]
            .frame(dataset.feed)
            .where(modified_after(self._old_files[dataset.name]))
        )
        for name, file_checkpoint in self._old_files.items():
            feed_name, *kinds = name.split(".")
            if feed_name == dataset.feed.name and name != dataset.name:
                is_other_kind = ~col("kind").isin(kinds) if kinds else lit(False)
                raw_df = raw_df.where(modified_after(file_checkpoint) | is_other_kind)
        return raw_df

    @cached_property
    def _pending(self) -> dict[Staged, DataFrame]:
        pending_dfs = {}
        for dataset, warehouse in self._sources.items():
            raw_df = warehouse.frame(dataset.feed)
            start_times = self._starts(dataset)
            if self._skips_files(dataset):
                reprocess_from = (
                    min(start_times.values(), default=datetime.max)
                    if self._takes_again
                    else datetime.max
                )
                raw_df = raw_df.where(
                    warehouse.listings[dataset.feed].unread(
                        self._old_files[dataset.name], reprocess_from
                    )
                )
            # A dataset that the table loads for the first time may include kinds that earlier loads skipped.
            default_streams = (
                _get_declared_streams(dataset)
                if dataset.name in self._old_files
                else [dataset.name]
            )
            pending_dfs[dataset] = filter_changed_since(
                dataset.history(raw_df),
                _stream_name_column(dataset),
                dict.fromkeys(default_streams) | start_times,
            )
        return pending_dfs

    @cached_property
    def _summaries(self) -> dict[str, Row]:
        sync_time_dfs = [
            df.select(_stream_name_column(dataset).alias("stream"), SYNCED_AT)
            for dataset, df in self._pending.items()
        ]
        marks_df = get_high_water_marks(
            union_all(sync_time_dfs), col("stream")
        ).withColumn("mark", col("mark").cast("string"))
        return {row["stream"]: row for row in marks_df.collect()}

    @cached_property
    def _new_marks(self) -> dict[str, dict[str, str | int]]:
        """For each stream with pending rows, the latest sync timestamp and the number of rows at that timestamp."""
        return {
            stream: {"at": row["mark"], "rows": row["rows"]}
            for stream, row in self._summaries.items()
        }


def _stream_name_column(dataset: Staged) -> Column:
    return concat_ws(".", lit(dataset.feed.name), *["kind"] * dataset.feed.has_kinds)


def _get_declared_streams(dataset: Staged) -> list[str]:
    return [dataset.feed.staged(kind).name for kind in dataset.kinds]


def _get_matching_streams(marks: Mapping[str, Any], dataset: Staged) -> list[str]:
    feed_streams = [
        stream for stream in marks if stream.partition(".")[0] == dataset.feed.name
    ]
    return [
        stream
        for stream in feed_streams
        if not dataset.kinds or stream in _get_declared_streams(dataset)
    ]


def _parse_mark_timestamp(mark: Mapping[str, Any]) -> datetime:
    return datetime.fromisoformat(mark["at"])
