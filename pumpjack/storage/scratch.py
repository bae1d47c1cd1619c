"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pumpjack.storage.files import Location


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pumpjack-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str, under: str | None = None) -> str:
    """Return a unique directory path, by default under the checkpoint root."""
    return (
        f"{under or get_checkpoint_root(spark)}/pumpjack-{purpose}-{uuid.uuid4().hex}"
    )


class Scratch:
    """A temporary directory for intermediate results.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the
    application ends, since a lazily evaluated DataFrame may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Location(spark, new_folder(spark, "scratch"))
        self._folder.file_system.mkdirs(self._folder.hadoop_path)
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def share(self, local_path: Path) -> str:
        """Copy a small local file to shared storage so executors can read it, and return the new path."""
        target = Location(self._folder.spark, self.new_path())
        target.create(local_path.read_bytes())
        return target.path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet to truncate its lineage and give Spark accurate size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
