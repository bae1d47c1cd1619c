"""Find the facts affected by a changed well, account or parent without scanning all facts.

A lookup with a `Origin` propagates changes from its source records. Any other lookup is diffed against a
snapshot, unless none of its source records were added or removed. In both cases, the changed keys are resolved through
a reverse index from each key to every fact that has ever referenced it. Loads append only deltas to snapshot and index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    inline,
    struct,
    to_json,
    when,
)

from pumpjack.functions.nulls import all_not_null
from pumpjack.operators.changes import sum_signed_counts
from pumpjack.operators.reshape import union_all
from pumpjack.plans.arrivals import IncrementalSource
from pumpjack.plans.model import Incremental, Model, Node, inputs_of, lineage
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.feed import Feed, Staged
from pumpjack.sources.listing import modified_after
from pumpjack.storage.keys import KeySet
from pumpjack.storage.scratch import Scratch

LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Pruning lookups requires one extra write per fact, which costs about as much as reading this many lookup source bytes.
BYTES_PER_FACT = 16


def build_index_entries(spec: Incremental, facts_df: DataFrame) -> DataFrame:
    """Return (key_hash, id, n) for each lookup reference in these fact versions. Stale entries only cost a reload."""
    return facts_df.select(
        _references(spec, *spec.lookups), *spec.facts.key, _unit_count()
    ).where(all_not_null("key_hash"))


def build_lookup_snapshot(spec: Incremental, warehouse: Warehouse) -> DataFrame:
    """Return (key_hash, row, n) for each row of the lookups without an origin. JSON rows let them share one table."""
    row_json = to_json(struct("*"), LOSSLESS_JSON_OPTIONS).alias("row")
    return union_all(
        warehouse.frame(node).select(_key_hash(node, node.key), row_json, _unit_count())
        for node in spec.compared
    )


def get_snapshot_sources(
    spec: Incremental, warehouse: Warehouse
) -> dict[str, Any] | None:
    """Return the snapshot's source files and a hash of its logic and settings, or None if they do not determine it."""
    nodes = lineage(spec.compared)
    feeds, models = (
        [node for node in nodes if isinstance(node, node_type)]
        for node_type in (Feed, Model)
    )
    stale_inputs = warehouse.outdated.intersection(
        lineage(spec.compared, warehouse.inputs_of)
    )
    if stale_inputs or any(feed not in warehouse.listings for feed in feeds):
        return None
    definition = (
        [node.name for node in nodes],
        list(map(warehouse.recipe, models)),
        warehouse.settings.lookback_hours,
    )
    files = {feed.name: warehouse.listings[feed].days for feed in feeds}
    return {
        "recipe": hashlib.sha256(repr(definition).encode()).hexdigest(),
        "files": files,
    }


def is_snapshot_current(
    spec: Incremental, warehouse: Warehouse, previous_sources: Mapping[str, Any] | None
) -> bool:
    """Return whether the sources are unchanged, apart from new files holding only record kinds that no lookup uses.

    Meters and assets share a feed with their readings, so that feed's files change on every load.
    """
    current_sources = get_snapshot_sources(spec, warehouse)
    nodes = lineage(spec.compared)
    if not (
        previous_sources
        and current_sources
        and previous_sources["recipe"] == current_sources["recipe"]
    ):
        return False

    def has_no_relevant_changes(feed: Feed) -> bool:
        listing = warehouse.listings[feed]
        previous_files = previous_sources["files"][feed.name]
        if listing.days == previous_files:
            return True
        consumers = [node for node in nodes if feed in inputs_of(node)]
        used_records = feed.covering(
            [node.kinds if isinstance(node, Staged) else () for node in consumers]
        )
        return (
            listing.extends(previous_files)
            and used_records.of_kinds(
                warehouse.frame(feed).where(modified_after(previous_files))
            ).isEmpty()
        )

    return all(
        has_no_relevant_changes(node) for node in nodes if isinstance(node, Feed)
    )


def trace_changed_lookup_keys(
    spec: Incremental,
    warehouse: Warehouse,
    incremental_source: IncrementalSource,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield the `key_hash` of lookup rows whose source record, or one of its parents, changed in this load."""
    for node, origin in spec.origins.items():
        key_hash = _key_hash(node, origin.records.key)
        if (changes_df := incremental_source.of(origin.records)) is not None:
            yield changes_df.select(key_hash)
        for column, parent_records in origin.parents.items():
            if (changes_df := incremental_source.of(parent_records)) is not None:
                parent_ids = KeySet.computed(
                    changes_df.select(col(parent_records.feed.id).alias(column)),
                    scratch,
                )
                yield parent_ids.matching(warehouse.versions(origin.records)).select(
                    key_hash
                )


def should_prune_lookups(
    spec: Incremental, warehouse: Warehouse, fact_count: int
) -> bool:
    """Return whether reading the sources of the unprovided lookups costs more than pruning for `fact_count` facts."""
    feeds = [
        node
        for node in lineage(_get_unprovided_lookups(spec, warehouse))
        if isinstance(node, Feed)
    ]
    return sum(map(warehouse.size_of, feeds)) > fact_count * BYTES_PER_FACT


def prune_lookups(
    spec: Incremental,
    warehouse: Warehouse,
    facts_df: DataFrame,
    snapshot_df: DataFrame | None,
    scratch: Scratch,
) -> Warehouse:
    """Return a warehouse limited to these facts, with each unprovided lookup filtered to the rows they reference."""
    nodes = _get_unprovided_lookups(spec, warehouse)
    facts_df = scratch.keep(facts_df)
    fact_count = facts_df.count()
    pruned_warehouse = warehouse.replacing(spec.facts, facts_df)
    # Process parents first, because replacing a node invalidates everything downstream of it in the warehouse.
    for node in (node for node in lineage(nodes) if node in nodes):
        max_keys = fact_count * len(spec.lookups[node])
        if origin := spec.origins.get(node):
            records_df = _read_referenced_records(
                warehouse,
                origin.records,
                facts_df.select(explode(array(*spec.lookups[node]))),
                max_keys,
            )
            origin_warehouse = warehouse.replacing(origin.records, records_df)
            for column, parent_records in origin.parents.items():
                origin_warehouse = origin_warehouse.replacing(
                    parent_records,
                    _read_referenced_records(
                        warehouse, parent_records, records_df.select(column), max_keys
                    ),
                )
            lookup_df = origin_warehouse.frame(node)
        else:
            referenced_df = KeySet(
                facts_df.select(_references(spec, node)).dropna().distinct(), max_keys
            ).matching(snapshot_df)
            parsed_row = from_json(
                "row", warehouse.frame(node).schema, LOSSLESS_JSON_OPTIONS
            )
            lookup_df = sum_signed_counts(referenced_df).select(
                inline(array(parsed_row))
            )
        pruned_warehouse = pruned_warehouse.replacing(node, lookup_df)
    return pruned_warehouse


def _get_unprovided_lookups(
    spec: Incremental, warehouse: Warehouse
) -> list[Staged | Model]:
    return [
        node
        for node in [*spec.origins, *spec.compared]
        if not warehouse.is_provided(node)
    ]


def _references(spec: Incremental, *nodes: Node) -> Column:
    """Return a column that explodes each fact into one `key_hash` per foreign key to the given lookups."""
    key_hashes = [
        _key_hash(node, [foreign_key] if isinstance(foreign_key, str) else foreign_key)
        for node in nodes
        for foreign_key in spec.lookups[node]
    ]
    return explode(array(*key_hashes)).alias("key_hash")


def _read_referenced_records(
    warehouse: Warehouse, records: Staged, keys_df: DataFrame, max_keys: int
) -> DataFrame:
    return warehouse.live(
        records, KeySet(keys_df.toDF(*records.key).dropna().distinct(), max_keys)
    )


def _key_hash(lookup: Node, columns: Sequence[str]) -> Column:
    values_sql = ", ".join(f"string({name})" for name in columns)
    return when(
        all_not_null(*columns), expr(f"xxhash64('{lookup.name}', {values_sql})")
    ).alias("key_hash")


def _unit_count() -> Column:
    return expr("1L as n")
