"""Physical table layout: partitioning, bucketing, clustering and Parquet writer options."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, pmod, trunc

from pumpjack.functions.dates import day_of

PARTITION_COLUMN = "part"
SINGLE_PARTITION = "all"
# Spark's partition directory name for null and empty values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# For each grain, the date fields to reset to truncate a date to the start of its period.
GRAINS = {"year": {"month": 1, "day": 1}, "month": {"day": 1}, "day": {}}

# Small row groups improve data skipping in sorted files and let Spark split a file across tasks.
ROWS_PER_ROW_GROUP = 2**17
# A point lookup on a file's sort column reads a single page.
ROWS_PER_PAGE = 2**10
# Bounds the number of rows rewritten when one row of a plain-file table changes.
ROWS_PER_PLAIN_FILE = 2**20
# Plain files of at least this size justify the cost of opening them, so compaction skips them.
SMALL_FILE_BYTES = 2**22
# Target input size per task in a bucketed join.
BUCKET_BYTES = 2**26


@dataclass(frozen=True)
class Layout:
    """A table's physical layout, chosen for its read patterns. Changing it requires a full rewrite.

    Attributes:
        period_of: Date column to partition by, with one partition directory per period.
        grain: Granularity of the date partitions.
        partition_by: Low-cardinality string column to partition by, as an alternative to `period_of`.
        bucket_by: Non-null key columns used to hash-bucket each partition. If they cover the full key, changes
            can be joined to the stored rows without shuffling the stored side.
        buckets: Number of buckets. Compaction increases it when the table outgrows them.
        cluster_by: Columns to range-partition and sort files by, to enable data skipping.
        point_lookups: Columns that get Parquet bloom filters.
        plain_files: List individual files in every version, for external readers. Loads are copy-on-write.
        read_whole: The table is only read by full scans, so write it without a shuffle or a sort.
    """

    period_of: str | None = None
    grain: str = "year"
    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 1
    cluster_by: Sequence[str] = ()
    point_lookups: Sequence[str] = ()
    plain_files: bool = False
    read_whole: bool = False

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {list(GRAINS)}, not {self.grain!r}")

    @property
    def partition_column(self) -> str | None:
        """The source column for partitioning, or None if the table is unpartitioned."""
        return self.period_of or self.partition_by

    def sized_for(self, n_bytes: int, bucket_bytes: int = BUCKET_BYTES) -> Layout:
        """Return a copy with the bucket count doubled until the average bucket fits in `bucket_bytes`."""
        doublings = (
            math.ceil(math.log2(max(n_bytes / bucket_bytes / self.buckets, 1)))
            if self.bucket_by
            else 0
        )
        return replace(self, buckets=self.buckets << doublings)

    def label(self) -> Column:
        """Return each row's partition value as a string. Date partitions use the period's start date."""
        return coalesce(
            nullif(self._partition().cast("string"), lit("")), lit(NULL_PARTITION)
        )

    def in_periods(self, partitions: Collection[str]) -> Column:
        """Build a filter for the given date partitions, using range predicates that Parquet can use to skip pages."""
        date_col = self.period_of
        range_sql = f"{date_col} >= date'{{0}}' and {date_col} < date'{{0}}' + interval 1 {self.grain}"
        predicates = [
            f"{date_col} is null" if p == NULL_PARTITION else range_sql.format(p)
            for p in sorted(partitions)
        ]
        return expr(" or ".join(predicates) or "false")

    def labels_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`. Only these values are collected to the driver."""
        return {
            partition for (partition,) in rows.select(self.label()).distinct().collect()
        }

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of `rows`."""
        return {
            bucket for (bucket,) in rows.select(self._bucket()).distinct().collect()
        }

    def periods(self, start_date: date, end_date: date) -> set[str]:
        """Return the partition values that cover `start_date` to `end_date`, inclusive."""
        days = (
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        )
        return {day.replace(**GRAINS[self.grain]).isoformat() for day in days}

    def arranged(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition and sort rows for writing. The key is appended to spread out a skewed partition or well.

        Range partitioning samples the input, so Spark computes it twice. Bucketed date partitions avoid this: each
        bucket is normally small enough for one file, and adaptive query execution splits any that is not.
        """
        partition_cols = [PARTITION_COLUMN] * bool(self.partition_column)
        if partition_cols:
            rows = rows.withColumn(PARTITION_COLUMN, self._partition())
        if self.read_whole:
            return rows
        if self.bucket_by and self.period_of and not self.plain_files:
            return (
                rows.withColumn("_bucket", self._bucket())
                .hint("rebalance", PARTITION_COLUMN, "_bucket")
                .drop("_bucket")
            )
        range_cols = dict.fromkeys([*self.cluster_by, *key])
        if self.bucket_by:
            return rows.repartitionByRange(*partition_cols, self._bucket(), *range_cols)
        order = [*partition_cols, *self.cluster_by]
        return (
            rows.repartitionByRange(*partition_cols, *range_cols).sortWithinPartitions(
                *order
            )
            if order
            else rows
        )

    def parquet_options(self) -> dict[str, bool | int]:
        """Return the Parquet writer options for this layout."""
        lookup_cols = [*self.point_lookups, *self.bucket_by[:1]]
        options = {
            "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        if self.plain_files:
            options["maxRecordsPerFile"] = ROWS_PER_PLAIN_FILE
        if lookup_cols and set(self.cluster_by[:1]) <= set(lookup_cols):
            options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
        return options | {
            f"parquet.bloom.filter.enabled#{name}": True for name in lookup_cols
        }

    def _bucket(self) -> Column:
        """Return the bucket ID that Spark's writer assigns to each row."""
        return pmod(F.hash(*self.bucket_by), lit(self.buckets))

    def _partition(self) -> Column:
        if self.period_of:
            day = day_of(self.period_of)
            return day if self.grain == "day" else trunc(day, self.grain)
        return col(self.partition_by) if self.partition_by else lit(SINGLE_PARTITION)
