"""Incrementally update a stored table with the changes that have arrived since its last load.

A load's checkpoint is saved in the table version that it produces. Data and checkpoint are therefore committed
atomically, so an interrupted or retried load can neither lose nor duplicate a change.

The checkpoint holds the `IncrementalSource` progress and up to three tallies (signed counts): the lookup snapshot, the
lookup index, and the groups that each fact has belonged to. Late or stale facts are fetched from the feed's staged
table by ID or by group. Only a backfill, or a run without that table, reads them from the raw history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pumpjack.functions.dates import timestamp_literal
from pumpjack.operators.changes import (
    NEWEST_FIRST,
    SYNCED_AT,
    detect_schema_change,
    sum_signed_counts,
)
from pumpjack.operators.joins import drop_matching
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_all
from pumpjack.plans import lookups
from pumpjack.plans.arrivals import IncrementalSource
from pumpjack.plans.model import Model, lineage
from pumpjack.plans.warehouse import Warehouse
from pumpjack.session import run_concurrently
from pumpjack.sources.feed import Staged
from pumpjack.storage.keys import KeySet
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable
from pumpjack.storage.version import SignedCounts, TableVersion

SNAPSHOT = "lookup_snapshot"
INDEX = "lookup_index"
GROUPS = "groups"
# Size a new table's buckets for this multiple of its feed's size, so that wider rows do not immediately outgrow them.
HEADROOM_FACTOR = 2


@dataclass(frozen=True)
class LoadOptions:
    """Selects the source rows to load. Defaults to everything since the table's high-water marks.

    Attributes:
        until: Defer facts that arrived on or after this date to a later load.
        with_parents: Apply `until` to the whole feed, so that header and parent records are also read as of that date.
        since: Also reprocess facts that arrived on or after this date.
    """

    until: date | None = None
    with_parents: bool = False
    since: date | None = None


class IncrementalLoad:
    """A single incremental load of one table.

    `is_compared` indicates whether the table's lookup snapshot is known to match this run's lookups. Passing it to the
    next load avoids comparing lookups that cannot have changed in between. After a merge with no `until` cutoff,
    `arrived` maps each tracked source (`spec.followed`) to its new rows, or to None if there were none.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        model: Model,
        table: StoredTable,
        options: LoadOptions,
        is_snapshot_current: bool = False,
    ) -> None:
        self.model = model
        self.table = table
        self.load = options
        self.spec = model.incremental
        self.facts = model.incremental.facts

        self.fact_source = warehouse
        if options.until:
            raw_df = warehouse.frame(self.facts.feed).where(
                col(SYNCED_AT) < timestamp_literal(options.until)
            )
            self.fact_source = warehouse.replacing(self.facts.feed, raw_df)
        self.warehouse = self.fact_source if options.with_parents else warehouse
        self.sources = dict.fromkeys(self.spec.followed, self.warehouse) | {
            self.facts: self.fact_source
        }
        self.is_compared = is_snapshot_current and not (
            options.with_parents and self.facts.feed in lineage(self.spec.compared)
        )
        self.arrived: dict[Staged, DataFrame | None] = {}

    def draft(self, base: TableVersion | None) -> TableVersion | None:
        """Write and return the unpublished version that follows `base`, or None if there is nothing new to load.

        A table that is empty, or whose schema, logic or settings have changed, is backfilled in its existing layout.
        """
        if base is None:
            return self._rebuild(base)
        if (
            self.load.until
            and self.load.until.isoformat() <= base.notes["loaded_until"]
        ):
            return None
        has_model_changed = detect_schema_change(
            base.columns, self.warehouse.columns(self.model), self.spec.on_schema_change
        )
        has_model_changed |= base.notes["definition"] != self._definition()
        if has_model_changed and self.spec.update_columns is not None:
            raise ValueError(
                f"{self.model.name} has changed, and only a full refresh may drop what it first loaded"
            )
        if has_model_changed or base.notes["row_count"] == 0:
            return self._rebuild(base)
        with Scratch(self.warehouse.spark) as scratch:
            return self._merge_changes(base, scratch)

    def _rebuild(self, base: TableVersion | None) -> TableVersion:
        layout = base.layout if base else self.model.layout
        if not layout.bucket_by and list(self.model.key) == self.facts.key:
            layout = replace(layout, bucket_by=self.facts.key)
        expected_bytes = HEADROOM_FACTOR * self.warehouse.size_of(self.facts.feed)
        layout = layout.sized_for(expected_bytes, self.warehouse.settings.bucket_bytes)
        output_df = (
            self._rows(self.fact_source.frame(self.facts))
            if self.load.until
            else self.warehouse.compute(self.model)
        )
        tally_entries = self._entries(self.fact_source.versions(self.facts))
        if self.spec.compared:
            tally_entries[SNAPSHOT] = lookups.build_lookup_snapshot(
                self.spec, self.warehouse
            )
        return self._with_progress(
            lambda: self.table.write(output_df, layout=layout),
            IncrementalSource(self.sources),
            {},
            tally_entries,
        )

    def _merge_changes(
        self, base: TableVersion, scratch: Scratch
    ) -> TableVersion | None:
        lookback = timedelta(hours=self.warehouse.settings.lookback_hours)
        incremental_source = IncrementalSource(
            self.sources, base.notes["progress"], lookback, self.load.since
        )
        new_facts_df = incremental_source.of(self.facts)
        tally_entries = {} if new_facts_df is None else self._entries(new_facts_df)
        changed_key_dfs = list(
            lookups.trace_changed_lookup_keys(
                self.spec, self.warehouse, incremental_source, scratch
            )
        )
        if (snapshot_diff_df := self._snapshot_differences(base, scratch)) is not None:
            tally_entries[SNAPSHOT] = snapshot_diff_df
            changed_key_dfs.append(snapshot_diff_df.select("key_hash"))

        if not self.load.until:
            self.arrived = {
                source: incremental_source.of(source) for source in self.spec.followed
            }
        if new_facts_df is None and not changed_key_dfs:
            if (progress := self._progress(incremental_source)) == base.notes[
                "progress"
            ]:
                return None
            return self._noted(replace(base, number=base.number + 1), progress)
        if new_facts_df is None:
            new_facts_df = self.facts.history(
                self.fact_source.frame(self.facts.feed)
            ).limit(0)
        stale_keys_df = None
        if changed_key_dfs:
            changed_lookup_keys = KeySet.computed(union_all(changed_key_dfs), scratch)
            stale_keys_df = changed_lookup_keys.matching(
                self.table.read_tally(base.tallies[INDEX])
            ).select(*self.facts.key)
        if (late_keys_df := incremental_source.late(self.facts)) is not None:
            stale_keys_df = (
                late_keys_df
                if stale_keys_df is None
                else stale_keys_df.union(late_keys_df)
            )
            # Groups are always recomputed from their live facts, and late rows are needed to identify affected groups.
            new_facts_df = (
                new_facts_df
                if self.spec.scope
                else drop_matching(new_facts_df, late_keys_df, self.facts.key)
            )

        def merge() -> TableVersion:
            facts_df, replaced_df = self._to_reload(
                base, new_facts_df, stale_keys_df, scratch
            )
            fact_count = incremental_source.count(self.facts)
            if self.load.until or not lookups.should_prune_lookups(
                self.spec, self.warehouse, fact_count
            ):
                return self.table.merge(
                    base, self._rows(facts_df), replaced_df, self.spec.update_columns
                )
            snapshot_df = (
                self.table.read_tally(base.tallies[SNAPSHOT])
                if self.spec.compared
                else None
            )
            snapshot_df = (
                snapshot_df
                if snapshot_diff_df is None
                else snapshot_df.union(snapshot_diff_df)
            )
            output_df = lookups.prune_lookups(
                self.spec, self.warehouse, facts_df, snapshot_df, scratch
            ).compute(self.model)
            return self.table.merge(
                base, output_df, replaced_df, self.spec.update_columns
            )

        return self._with_progress(
            merge, incremental_source, base.tallies, tally_entries
        )

    def _to_reload(
        self,
        base: TableVersion,
        new_facts_df: DataFrame,
        stale_keys_df: DataFrame | None,
        scratch: Scratch,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the live facts to load for the new and stale records, and the keys that they replace."""
        key_columns = self.facts.key
        replaced_df = new_facts_df.select(*key_columns)
        if self.spec.scope:
            fact_keys = KeySet.computed(
                (
                    replaced_df
                    if stale_keys_df is None
                    else replaced_df.union(stale_keys_df)
                ),
                scratch,
            )
            previous_groups_df = fact_keys.matching(
                self.table.read_tally(base.tallies[GROUPS])
            )
            group_keys = KeySet.computed(
                previous_groups_df.unionByName(self._groups(new_facts_df)).select(
                    *self.spec.scope
                ),
                scratch,
            )
            facts_df = self._members(group_keys, scratch)
            replaced_df = (
                group_keys.rows
                if set(group_keys.columns) == set(base.key)
                else self.table.read(base, keys=group_keys)
            )
        elif self.spec.update_columns is not None:
            # Skip record versions that are already loaded, so that rereading one does not apply its update twice.
            existing_df = self.table.read(
                base, keys=KeySet.computed(replaced_df, scratch)
            )
            replaced_df = scratch.keep(
                drop_matching(
                    get_first_per_key(new_facts_df, key_columns, NEWEST_FIRST),
                    existing_df,
                    [*key_columns, SYNCED_AT],
                )
            )
            facts_df = self.facts.stage(replaced_df)
        else:
            facts_df = self.facts.stage(new_facts_df)
        if stale_keys_df is not None and not self.spec.scope:
            fact_keys = KeySet.computed(
                drop_matching(stale_keys_df, replaced_df, key_columns), scratch
            )
            facts_df = facts_df.unionByName(
                self.fact_source.live(self.facts, fact_keys)
            )
            replaced_df = union_all([replaced_df, fact_keys.rows])
        return facts_df, replaced_df

    def _rows(self, facts_df: DataFrame) -> DataFrame:
        """Compute the model's rows without pruning the lookups, for a backfill step or a large load."""
        return self.warehouse.replacing(self.facts, facts_df).compute(self.model)

    def _members(self, group_keys: KeySet, scratch: Scratch) -> DataFrame:
        """Return the groups' live facts, with partition pruning if the staged table is partitioned by their date."""

        def filter_to_groups(facts_df: DataFrame) -> DataFrame:
            group_columns = {name: expr(sql) for name, sql in self.spec.scope.items()}
            return group_keys.matching(facts_df.withColumns(group_columns)).selectExpr(
                *facts_df.columns
            )

        source = self.fact_source
        if not source.is_stored(self.facts):
            fact_keys = KeySet.computed(
                filter_to_groups(source.versions(self.facts)).select(*self.facts.key),
                scratch,
            )
            return filter_to_groups(source.live(self.facts, fact_keys))
        if not self.spec.scope_day:
            return filter_to_groups(source.frame(self.facts))
        staged_table = source.table(source.staging[self.facts.feed])
        partitions = replace(
            staged_table.published().layout, period_of=self.spec.scope_day
        ).labels_of(group_keys.rows)
        return filter_to_groups(
            self.facts.history(staged_table.read(partitions=partitions))
        )

    def _groups(self, versions_df: DataFrame) -> DataFrame:
        group_exprs = [f"{sql} as {name}" for name, sql in self.spec.scope.items()]
        return versions_df.selectExpr(*self.facts.key, *group_exprs, "1L as n")

    def _entries(self, versions_df: DataFrame) -> dict[str, DataFrame]:
        """Build the entries to append to each tally for the given fact versions."""
        tally_entries = {GROUPS: self._groups(versions_df)} if self.spec.scope else {}
        if any(self.spec.lookups.values()):
            tally_entries[INDEX] = lookups.build_index_entries(self.spec, versions_df)
        return tally_entries

    def _snapshot_differences(
        self, base: TableVersion, scratch: Scratch
    ) -> DataFrame | None:
        if self.is_compared or not self.spec.compared:
            return None
        self.is_compared = True
        if lookups.is_snapshot_current(
            self.spec, self.warehouse, base.notes["progress"].get(SNAPSHOT)
        ):
            return None
        negated_snapshot_df = self.table.read_tally(base.tallies[SNAPSHOT]).withColumn(
            "n", -col("n")
        )
        diff_df = scratch.keep(
            sum_signed_counts(
                negated_snapshot_df.union(
                    lookups.build_lookup_snapshot(self.spec, self.warehouse)
                )
            )
        )
        return None if diff_df.isEmpty() else diff_df

    def _progress(self, incremental_source: IncrementalSource) -> dict[str, object]:
        return incremental_source.progress() | {
            SNAPSHOT: lookups.get_snapshot_sources(self.spec, self.warehouse)
        }

    def _with_progress(
        self,
        write_rows: Callable[[], TableVersion],
        incremental_source: IncrementalSource,
        tallies: Mapping[str, SignedCounts],
        tally_entries: Mapping[str, DataFrame],
    ) -> TableVersion:
        """Write the rows and the new tally entries concurrently, and return the draft with its checkpoint."""
        tally_writers = [
            partial(self.table.extend_tally, tallies.get(name), df)
            for name, df in tally_entries.items()
        ]
        tasks = write_rows, partial(self._progress, incremental_source), *tally_writers
        draft, progress, *updated_tallies = run_concurrently(
            self.warehouse.spark, *tasks
        )
        self.is_compared = True
        return self._noted(
            replace(
                draft, tallies={**tallies, **dict(zip(tally_entries, updated_tallies))}
            ),
            progress,
        )

    def _noted(
        self, draft: TableVersion, progress: Mapping[str, object]
    ) -> TableVersion:
        until = self.load.until or date.max
        return draft.noting(
            progress=progress,
            loaded_until=until.isoformat(),
            definition=self._definition(),
        )

    def _definition(self) -> str:
        """Hash the logic that turns source records into rows. Changes to other lookups are detected by snapshot."""
        models = [node for node in lineage([self.model]) if isinstance(node, Model)]
        hashed_models = [
            node
            for node in models
            if self.facts in lineage([node]) or node in lineage(self.spec.origins)
        ]
        lookup_specs = [
            (node.name, list(join_keys), node in self.spec.origins)
            for node, join_keys in self.spec.lookups.items()
        ]
        hash_inputs = (
            self.spec.revision,
            list(map(self.warehouse.recipe, hashed_models)),
            sorted(lookup_specs),
            self.spec.scope,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()
