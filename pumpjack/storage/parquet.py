"""Read and write the Parquet files under a table's directory.

Spark only supports bucketing through its catalog, so bucketed files are temporarily registered as an external
table while writing them or planning a scan.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, StructType

from pumpjack.storage.files import Location
from pumpjack.storage.layout import PARTITION_COLUMN, SINGLE_PARTITION, Layout
from pumpjack.storage.version import folder_of

PARTITION_PREFIX = f"{PARTITION_COLUMN}="
# Lossless type promotions that Spark supports on read, keyed by stored type.
WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
    "date": {"timestamp_ntz"},
}


class TableFiles:
    """The immutable data files of one table. Paths are relative to the table root."""

    def __init__(self, location: Location) -> None:
        self.spark = location.spark
        self.location = location
        self._last_bucketed_scan: dict[str, DataFrame] = {}

    def scan(
        self,
        paths: Sequence[str],
        schema: StructType,
        bucket_layout: Layout | None = None,
    ) -> DataFrame:
        """Read the given directories or files. With `bucket_layout`, Spark can join them without a shuffle."""
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths = self._whole_folders(paths)
        if bucket_layout is None:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            return reader.parquet(*(f"{self.location.path}/{path}" for path in paths))

        alternatives = ",".join(path.replace(",", r"\,") for path in paths)
        glob = re.sub(r"['\\]", r"\\\g<0>", f"{self.location.path}/{{{alternatives}}}")
        ddl = (
            f"({schema.toNullable().toDDL()}) using parquet options (recursiveFileLookup true)"
            f" clustered by ({', '.join(bucket_layout.bucket_by)}) into {bucket_layout.buckets} buckets location '{glob}'"
        )
        # Read the cached scan only once, because another thread may replace it at any time.
        if (df := self._last_bucketed_scan.get(ddl)) is None:
            with self._catalog_entry() as table_name:
                self.spark.sql(f"create table {table_name} {ddl}")
                df = self.spark.table(table_name)
            self._last_bucketed_scan = {ddl: df}
        return df

    def write(
        self, directory: str, df: DataFrame, key: Sequence[str], layout: Layout
    ) -> dict[str, str]:
        """Write `df` to a new directory and return the path of each non-empty partition, keyed by partition value."""
        target = self.location / directory
        writer = (
            layout.arranged(df, key)
            .write.format("parquet")
            .options(**layout.parquet_options())
        )
        if layout.partition_column:
            writer = writer.partitionBy(PARTITION_COLUMN)
        if layout.bucket_by:
            writer = writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(
                *layout.cluster_by or key
            )
            with self._catalog_entry() as table_name:
                writer.saveAsTable(table_name, path=target.path)
        else:
            writer.save(target.path)
        if not layout.partition_column:
            return {SINGLE_PARTITION: directory}
        return {
            unquote(path.rpartition(PARTITION_PREFIX)[2]): path
            for path in self.entries(directory)
        }

    def write_empty(
        self, directory: str, partition: str, template_df: DataFrame
    ) -> str:
        """Write an empty partition with the schema of `template_df` and return its path."""
        path = f"{directory}/{PARTITION_PREFIX}{quote(partition, safe='')}"
        template_df.limit(0).write.parquet(f"{self.location.path}/{path}")
        return path

    def entries(self, directory: str) -> list[str]:
        """List the partitions or files in a directory, skipping hidden and metadata files."""
        return [
            f"{directory}/{name}"
            for name in sorted((self.location / directory).names())
            if name[0] not in "._"
        ]

    def size(self, paths: Sequence[str]) -> int:
        """Return the total size of the given directories or files in bytes."""
        return sum((self.location / path).size() for path in self._whole_folders(paths))

    def smaller_than(self, files: Sequence[str], n_bytes: int) -> set[str]:
        """Return the files smaller than `n_bytes`. Spark lists them without opening them."""
        if not files:
            return set()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            [f"{self.location.path}/{path}" for path in self._whole_folders(files)]
        )
        return self.holding(
            files_df.where(col("length") < n_bytes).select("_metadata.file_path"),
            "file_path",
        )

    def holding(self, df: DataFrame, path_col: str) -> set[str]:
        """Collect a `_metadata.file_path` column as relative paths. The result is bounded by a version's file count."""
        path_rows = df.select(path_col).distinct().collect()
        return {
            f"data/{unquote(path).rpartition('/data/')[2]}" for (path,) in path_rows
        }

    def unused(self, paths: Sequence[str], referenced: Collection[str]) -> list[str]:
        """Return the topmost directories and files at or below `paths` that contain no referenced data."""
        ancestors = {
            str(parent) for path in referenced for parent in PurePosixPath(path).parents
        }
        unreferenced, pending = [], list(paths)
        while pending:
            path = pending.pop()
            if path in ancestors:
                pending += self.entries(path)
            elif path not in referenced:
                unreferenced.append(path)
        return unreferenced

    def _whole_folders(self, paths: Sequence[str]) -> list[str]:
        """Collapse a write's full set of partitions into its directory, so Spark does not list each separately."""
        requested = set(paths)
        full_dirs = {
            root
            for root in set(map(folder_of, paths)) - requested
            if requested >= set(self.entries(root))
        }
        return sorted(
            full_dirs | {path for path in paths if folder_of(path) not in full_dirs}
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"pumpjack_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"drop table if exists {table_name}")


def is_widening(from_type: DataType, to_type: DataType) -> bool:
    """Return whether data stored as `from_type` can be read losslessly as `to_type`."""
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            to_type.precision - from_type.precision
            >= to_type.scale - from_type.scale
            >= 0
        )
    return to_type.simpleString() in WIDER_TYPES.get(from_type.simpleString(), ())


def parse_bucket_id(path: str) -> int:
    """Parse the bucket ID from the name of a bucketed file written by Spark."""
    return int(re.search(r"_(\d+)\.[^/]*\Z", path)[1])
