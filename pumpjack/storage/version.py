"""Table metadata stored in version manifests."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field, fields, replace
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, StructType

from pumpjack.storage.layout import Layout


class SignedCounts(NamedTuple):
    """Append-only rows with a signed count `n`. A row is present as long as its net count is nonzero."""

    schema: dict[str, Any]
    folders: list[str]


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Paths are relative to the table root.

    Attributes:
        folders: Directory of each partition.
        files: Data files of each partition, used instead of `folders` for plain-file tables.
        compacted_at: Version that the base data reflects. All later changes are still available.
        changes: Directories containing those change records.
        tidied_in: Last version produced by a full write or compaction. Later writes are uncompacted.
        newest_by: Ordering column that determines the latest row per key. Defaults to last-write-wins.
        dropped_names: Dropped columns that may still exist in older files.
        stored_names: Logical-to-physical name mapping for columns that reuse a dropped column's name.
        widened: Columns that older files may store with a narrower type.
        notes: Custom metadata set by the writer.
        tallies: Auxiliary signed-count datasets, for writer state that is too large for `notes`.
    """

    number: int
    schema: dict[str, Any]
    key: list[str]
    layout: Layout
    compacted_at: int
    folders: dict[str, str] = field(default_factory=dict)
    files: dict[str, list[str]] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    tidied_in: int = 0
    newest_by: str | None = None
    dropped_names: list[str] = field(default_factory=list)
    stored_names: dict[str, str] = field(default_factory=dict)
    widened: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    tallies: dict[str, SignedCounts] = field(default_factory=dict)

    @classmethod
    def from_json(cls, manifest: dict[str, Any]) -> TableVersion:
        """Deserialize a version from its manifest, ignoring unknown fields."""
        known_fields = {
            f.name: manifest[f.name] for f in fields(cls) if f.name in manifest
        }
        signed_counts = {
            name: SignedCounts(*counts)
            for name, counts in manifest.get("tallies", {}).items()
        }
        return cls(
            **known_fields
            | {"layout": Layout(**manifest["layout"]), "tallies": signed_counts}
        )

    @property
    def columns(self) -> StructType:
        """The table schema as a StructType."""
        return StructType.fromJson(self.schema)

    @property
    def rows_can_move(self) -> bool:
        """Whether an update can move a key to a different partition."""
        return self.layout.partition_column not in self.key

    @property
    def loose_merges(self) -> int:
        """The number of merges that left uncompacted change records, data files or signed counts."""
        dir_groups = [counts.folders for counts in self.tallies.values()]
        dir_groups.append(
            {folder_of(file) for files in self.files.values() for file in files}
        )
        uncompacted = [
            sum(parse_version_number(path) > self.tidied_in for path in dirs)
            for dirs in dir_groups
        ]
        return max(len(self.changes), *uncompacted)

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the base directories or files of `partitions` (all by default), excluding change directories."""
        by_partition = {
            part: [directory] for part, directory in self.folders.items()
        } | self.files
        return [
            path
            for part, paths in by_partition.items()
            if partitions is None or part in partitions
            for path in paths
        ]

    def in_partitions(self, partitions: Collection[str] | None) -> Column:
        """Build a filter for rows in `partitions`. None matches all rows."""
        if partitions is None:
            return lit(True)
        if self.layout.period_of and isinstance(
            self.columns[self.layout.period_of].dataType, DateType
        ):
            return self.layout.in_periods(partitions)
        return self.layout.label().isin(list(partitions))

    def without(self, paths: Collection[str]) -> TableVersion:
        """Return a copy without the given partition directories or files."""
        excluded = set(paths)
        dirs = {
            part: directory
            for part, directory in self.folders.items()
            if directory not in excluded
        }
        files = {
            part: [file for file in group if file not in excluded]
            for part, group in self.files.items()
        }
        return replace(
            self,
            folders=dirs,
            files={part: group for part, group in files.items() if group},
        )

    def noting(self, **notes: Any) -> TableVersion:
        """Return a copy with `notes` added to its metadata. They are published atomically with the data."""
        return replace(self, notes={**self.notes, **json.loads(json.dumps(notes))})

    def with_columns(self, schema: StructType) -> TableVersion:
        """Evolve the schema without rewriting files. Added columns read as null, even if an old file has that name."""
        physical = {
            name: self.stored_names.get(name, name) for name in self.columns.names
        }
        dropped = [
            *self.dropped_names,
            *(physical[name].lower() for name in physical if name not in schema.names),
        ]
        physical = {
            name: f"{name}__{self.number}"
            for name in schema.names
            if name.lower() in dropped
        } | physical
        column_mapping = {
            name: physical[name]
            for name in schema.names
            if physical.get(name, name) != name
        }
        return replace(
            self,
            schema=schema.jsonValue(),
            dropped_names=dropped,
            stored_names=column_mapping,
        )


def folder_of(path: str) -> str:
    """Return the root directory of the write that produced `path`."""
    return "/".join(path.split("/")[:2])


def parse_version_number(path: str) -> int:
    """Parse the version number from a data path."""
    return int(path.removeprefix("data/").partition("-")[0])
