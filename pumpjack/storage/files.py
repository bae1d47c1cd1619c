"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent run has written to the same location."""


class Location:
    """A file or directory on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> Location:
        """Return this location with an absolute path."""
        if self.hadoop_path.isAbsolute():
            return self
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM: a long-running stream leaves too many versions for one Py4J call per entry.
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\n") if path]

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree, or 0 if the path does not exist."""
        return (
            self.file_system.getContentSummary(self.hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path does not exist."""
        return (
            self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
            if self.exists()
            else 0
        )

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file in this directory, never overwriting an existing file."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        temp_file.create(json.dumps(content, indent=1).encode())
        if target.exists() or not self.file_system.rename(
            temp_file.hadoop_path, target.hadoop_path
        ):
            raise ConcurrentWriteError(f"{target.path} was written by another run")


class VersionedJsonStore:
    """A directory of numbered JSON files, in which the highest number is the current version."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def latest(self) -> dict[str, Any] | None:
        """Return the current entry, or None if the store is empty."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Yield all entries from newest to oldest, reading each file lazily."""
        for name in sorted(
            (name for name in self.folder.names() if name.endswith(".json")),
            reverse=True,
        ):
            yield (self.folder / name).read_json()

    def add(self, entry: dict[str, Any]) -> None:
        """Commit an entry under its version `number`, which must not already exist."""
        self.folder.create_json(f"{entry['number']:010d}.json", entry)
