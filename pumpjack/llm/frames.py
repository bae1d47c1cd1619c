"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pumpjack.llm.buffers import CHUNK_BYTES, chunk_slices, release_memory
from pumpjack.operators.reshape import union_all

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Broadcast values are hashes, numbers and short names, so this limit amounts to tens of megabytes.
MAX_BROADCAST_VALUES = 1_000_000
# Python is slower per byte than the JVM, so Python stages get more tasks than the session has shuffle partitions.
TASKS_PER_PARTITION = 4
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a chunk of texts to one column of values (Arrow array, NumPy array or list) per output field.
TextFunction = Callable[[pa.Array], Sequence[Any]]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and malformed UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def row_key() -> Column:
    """Hash id and text into a key that distinguishes documents with null or duplicate ids.

    Rows with the same id and text share a key.
    """
    return xxhash64("doc_id", "text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few chunks of text, unless a limit is already configured.

    By default a batch holds up to 64 MiB, and each task keeps several copies of it outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def map_texts(
    rows: DataFrame,
    func_factory: Callable[[], TextFunction],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with `fields`, computed over size-bounded chunks of whole texts.

    `func_factory` is called once per task and returns the function to apply to each chunk.
    """
    passthrough_fields = [field for field in rows.schema if field.name != "text"]
    new_fields = StructType.fromDDL(fields).fields
    schema = StructType(passthrough_fields + new_fields)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        func = func_factory()
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
            ):
                results = zip(func(batch["text"][chunk]), arrow_types, strict=True)
                columns = [
                    _to_arrow_array(values, arrow_type)
                    for values, arrow_type in results
                ]
                yield pa.record_batch(
                    [batch[field.name][chunk] for field in passthrough_fields]
                    + columns,
                    schema.names,
                )

    return rows.mapInArrow(_with_memory_release(map_batches), schema)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Sequence[Any]], fields: str
) -> DataFrame:
    """Map each size-bounded chunk of rows to any number of rows with schema `fields`. `text` must be non-null."""
    schema = StructType.fromDDL(fields)
    arrow_types = [to_arrow_type(field.dataType) for field in schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
                results = zip(func(batch[chunk]), arrow_types, strict=True)
                yield pa.record_batch(
                    [
                        _to_arrow_array(values, arrow_type)
                        for values, arrow_type in results
                    ],
                    schema.names,
                )

    return rows.mapInArrow(map_batches, schema)


def _with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small; larger tables are left to be shuffled.

    This triggers a count, so the table should be materialized. It should not contain document text.
    """
    return (
        broadcast(table)
        if table.count() * len(table.columns) <= MAX_BROADCAST_VALUES
        else table
    )


def group_round_robin(rows: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by the zero-based id column `number`, assigning groups round-robin to a bounded number of tasks."""
    max_tasks = TASKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartitionById(min(max_tasks, n_groups), number).groupBy(number)


def range_bucket(rows: DataFrame, value: Column, width: float) -> Column:
    """Bucket values that span `width` into as many ordered ranges as the session has shuffle partitions."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return floor(value * (n_partitions / max(width, 1)))


def with_prefix_sum(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of `value` per `keys`, ordered by `bucket` and then `order`.

    Buckets are summed independently and only their totals are combined, so a hot key is spread over many tasks.
    Each bucket then gets a leading offset row with the total of all earlier buckets, which avoids a join.
    """
    rows = rows.withColumn("_bucket", bucket)
    bucket_totals = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias(value))
    bucket_offsets = bucket_totals.withColumn(
        value, window_prefix_sum(value, keys, ["_bucket"])
    )
    combined_df = union_all([rows.withColumn("_is_row", lit(True)), bucket_offsets])
    summed_df = combined_df.withColumn(
        name, window_prefix_sum(value, [*keys, "_bucket"], ["_is_row", *order])
    )
    return summed_df.where("_is_row").drop("_bucket", "_is_row")


def window_prefix_sum(value: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return the exclusive prefix sum of `value` within each window partition. Partitions must be bounded in size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - col(value)
