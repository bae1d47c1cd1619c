"""Binds models to a source directory, an output directory and settings."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pumpjack.plans.model import Model, Node, inputs_of, lineage
from pumpjack.plans.staging import RawStaged, staged_table
from pumpjack.settings import Settings
from pumpjack.sources.feed import Feed, Staged
from pumpjack.sources.listing import FeedListing
from pumpjack.storage.files import Location
from pumpjack.storage.keys import KeySet
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable


class Warehouse:
    """Data access for a single run. Each raw table is listed once, so all models see the same files.

    Each entry in `staged_feeds` is a whole feed or a subset of its record kinds. Their live records are read from
    materialized staging tables, which a build refreshes first.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        settings: Settings | None = None,
        staged_feeds: Collection[Feed | Staged] = (),
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.settings = settings or Settings()
        self._staged = [
            node.staged() if isinstance(node, Feed) else node for node in staged_feeds
        ]
        self.staging = {staged.feed: staged_table(staged) for staged in self._staged}
        self.listings: dict[Feed, FeedListing] = {}
        # Stored tables that this run reads without refreshing, even though they may be stale.
        self.outdated: set[Model] = set()
        self._output_dir = output_dir
        self._frames: dict[Node, DataFrame] = {}
        self._provided: set[Node] = set()
        self._columns: dict[Model, StructType] = {}

    @cached_property
    def output_dir(self) -> str:
        """The root directory for tables. Defaults to a scratch directory that lasts as long as the application."""
        return self._output_dir or Scratch(self.spark).new_path()

    def frame(self, node: Node) -> DataFrame:
        """Return the DataFrame stored or provided for a node in this run, or else a lazy plan over its inputs."""
        if node not in self._frames:
            self._frames.setdefault(node, self.compute(node))
        return self._frames[node]

    def columns(self, model: Model) -> StructType:
        """Return a model's schema, which does not depend on its input rows."""
        return self._columns.get(model) or self.compute(model).schema

    def recipe(self, model: Model) -> tuple[str, list[object]]:
        """Return a model's transformation logic and the values of the settings it receives."""
        return model.logic, [
            getattr(self.settings, name) for name in model.setting_names
        ]

    def list_files(self, feed: Feed) -> None:
        """Record a feed's files in `listings`, unless the feed has already been read or overridden."""
        if feed not in self._frames:
            self.listings[feed] = FeedListing(self.spark, feed.path(self.source_dir))
            self.frame(feed)

    def provide(self, node: Node, df: DataFrame) -> None:
        """Register `df` as the node's data for all subsequent computations."""
        self._frames[node] = df
        self._provided.add(node)
        self.listings.pop(node, None)

    def is_provided(self, node: Node) -> bool:
        """Return whether a node's data was registered with `provide` rather than planned from its inputs."""
        return node in self._provided

    def forget_views(self, keep: Collection[Node]) -> None:
        """Evict all DataFrames except those of raw tables and `keep`, as they may depend on expired scratch data."""
        self._frames = {
            node: df
            for node, df in self._frames.items()
            if isinstance(node, Feed) or node in keep
        }
        self._provided.intersection_update(self._frames)

    def replacing(self, source: Node, df: DataFrame) -> Warehouse:
        """Return a copy of this warehouse in which `df` overrides `source` for all downstream nodes."""
        staged_feeds = [staged for staged in self._staged if staged.feed != source]
        clone = Warehouse(
            self.spark, self.source_dir, self.output_dir, self.settings, staged_feeds
        )
        clone._frames = {
            node: frame
            for node, frame in self._frames.copy().items()
            if source not in lineage([node])
        }
        clone._provided = self._provided.copy().intersection(clone._frames)
        clone.listings, clone.outdated, clone._columns = (
            dict(self.listings),
            self.outdated,
            self._columns,
        )
        clone.provide(source, df)
        return clone

    def is_stored(self, node: Node) -> bool:
        """Return whether a node is a staged input that this run materializes in a staging table."""
        if (
            not isinstance(node, Staged)
            or isinstance(node, RawStaged)
            or node.feed not in self.staging
        ):
            return False
        stored_kinds = self.staging[node.feed].incremental.facts.kinds
        return not stored_kinds or set() < set(node.kinds) <= set(stored_kinds)

    def versions(self, staged: Staged) -> DataFrame:
        """Return record versions that can be scanned without a shuffle and include each record's live version."""
        return (
            self.frame(staged)
            if self.is_stored(staged)
            else staged.history(self.frame(staged.feed))
        )

    def live(self, staged: Staged, ids: KeySet | None = None) -> DataFrame:
        """Return the live records, optionally filtered to `ids`."""
        if self.is_stored(staged):
            return staged.history(
                self.table(self.staging[staged.feed]).read(
                    None, staged.kinds or None, ids
                )
            )
        return staged.stage(
            ids.matching(self.versions(staged)) if ids else self.versions(staged)
        )

    def size_of(self, feed: Feed) -> int:
        """Return the total size of a feed's files in bytes."""
        return Location(self.spark, feed.path(self.source_dir)).size()

    def inputs_of(self, node: Node) -> Sequence[Node]:
        """Return a node's direct dependencies in this run."""
        return [self.staging[node.feed]] if self.is_stored(node) else inputs_of(node)

    def compute(self, node: Node) -> DataFrame:
        """Build a lazy plan for a node from its inputs."""
        if isinstance(node, Feed):
            return node.read(self.spark, self.source_dir)
        if isinstance(node, Staged):
            return self.live(node)
        settings = {name: getattr(self.settings, name) for name in node.setting_names}
        df = node(*map(self.frame, node.inputs), **settings)
        if node.incremental and node not in self._columns:
            self._columns[node] = df.schema
        return df

    def table(self, model: Model) -> StoredTable:
        """Return the table in which a model is stored."""
        return StoredTable(
            self.spark, f"{self.output_dir}/{model.name}", model.key, model.layout
        )
