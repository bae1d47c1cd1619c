"""A prefix trie over conversation turns, used to measure how much a shared prefix cache would save.

It is built as a burst trie (Heinz, Zobel and Williams, 2002). The root is the first head node, and each head has
one container of suffixes per distinct next turn. An oversized container bursts: it becomes a head, and its suffixes
are partitioned by their next turn. The remaining containers are sharded, sorted and scanned to build their nodes.
Heads are computed only by aggregation, so a prefix shared by most conversations is never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from pumpjack.llm.buffers import group_offsets, lengths_to_offsets, rebatch_by_key
from pumpjack.llm.frames import (
    broadcast_if_small,
    window_prefix_sum,
    sanitize_text,
    with_prefix_sum,
)
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.reshape import union_all
from pumpjack.storage.scratch import Scratch

CONTAINER_TURNS = 1024
# Prefix sums within a conversation are computed in blocks of this many turns.
BLOCK_TURNS = 4096
# Range partitioning uses only this many leading characters of the text, to keep the sampled bounds small.
RANGE_CHARS = 32

# Identity fields are the same for all conversations in a node; stats columns depend on which conversations it has.
NODE_IDENTITY_FIELDS = {
    "depth": "long",
    "turn_id": "binary",
    "n_bytes": "long",
    "node": "decimal(38,0)",
    "parent": "decimal(38,0)",
}
NODE_STATS_COLUMNS = [
    "conv_id",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


@dataclass(frozen=True)
class Trie:
    """A trie in which each node represents a prefix of turns. Its members are the conversations with that prefix.

    Attributes:
        nodes: One row per node: its `depth`, the `turn_id` and `n_bytes` of its last turn, the keys `node` and
            `parent`, their minimum member ids `conv_id` and `parent_conv_id`, and `n_convs` and `n_children`. Over its
            subtree, `n_leaves` counts leaf nodes, and `saved_bytes` sums each node's text for all members but one.
        endings: The `node` at which each `conv_id` ends.
        turns: The `role` and `text` of each `turn_id`.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    container_turns: int = CONTAINER_TURNS,
) -> Trie:
    """Build the trie from (conv_id, turn, role, text) rows. Conversations in `conv_ids` with no rows end at the root.

    The root has depth 0, no turn and no parent. Turns are ordered as in `number_turns`, and are equal if their role
    and full text match; a null role or text is treated as empty. Duplicate rows count as additional turns. Rows with
    a null `conv_id` and other columns are ignored. With no conversations, the trie has no nodes, not even a root.
    `container_turns` limits the number of turns sorted per container and does not affect the result.
    """
    scratch = Scratch(turns.sparkSession)
    steps = scratch.keep(_steps(turns, conv_ids))
    head_steps, entries = _burst_into_containers(steps, container_turns, scratch)
    container_nodes = scratch.keep(_swept(steps, entries))

    is_container_root = col("parent_conv_id").isNull()
    container_roots = container_nodes.where(is_container_root).drop("parent_conv_id")
    heads = _aggregate_head_nodes(head_steps, container_roots, scratch)
    upper_nodes = lookup(
        heads.unionByName(container_roots),
        heads,
        {"parent": "node"},
        {"parent_conv_id": "conv_id"},
    )
    return Trie(
        nodes=container_nodes.where(~is_container_root).unionByName(upper_nodes),
        endings=steps.where("depth = n_turns").select("conv_id", "node"),
        turns=_clean_turns(turns).select(_turn_id(), "role", "text").distinct(),
    )


def number_turns(turns: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return each turn's conv_id, 1-based `depth`, conversation length `n_turns`, and `extra_cols` of role and text.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. They are range-partitioned and
    each partition is numbered independently, so a conversation can span many tasks.
    """
    sort_cols = ["conv_id", "turn", "role"]
    partitioned = _clean_turns(turns).repartitionByRange(
        *sort_cols, left("text", lit(RANGE_CHARS))
    )
    position_cols = spark_partition_id().alias(
        "range"
    ), monotonically_increasing_id().alias("place")
    # Range bounds come from sampling, so materialize the result before two branches of the plan depend on it.
    indexed = partitioned.sortWithinPartitions(*sort_cols, "text").select(
        "conv_id", *position_cols, *extra_cols
    )
    indexed = Scratch(turns.sparkSession).keep(indexed)

    range_stats = indexed.groupBy("conv_id", "range").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    depth_offset = window_prefix_sum("size", ["conv_id"], ["range"]) - col("first") + 1
    n_turns = F.sum("size").over(Window.partitionBy("conv_id"))
    with_offsets = lookup(
        indexed,
        range_stats,
        ["conv_id", "range"],
        {"shift": depth_offset, "n_turns": n_turns},
    )
    return with_offsets.withColumn("depth", col("place") + col("shift")).drop(
        "range", "place", "shift"
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    cleaned = turns.select(
        col("conv_id").cast("long"), "turn", sanitize_text("role"), sanitize_text()
    )
    return cleaned.where(col("conv_id").isNotNull())


def _turn_id() -> Column:
    return unhex(
        left(sha2(concat_ws(":", length("role"), "role", "text"), 256), lit(32))
    ).alias("turn_id")


def _depth_block() -> Column:
    return floor(col("depth") / BLOCK_TURNS)


def _steps(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, from 0. A node's key is its parent's key plus a 92-bit turn hash."""
    steps = number_turns(
        turns, _turn_id(), octet_length("text").cast("long").alias("n_bytes")
    )
    turn_hash = expr(
        "cast(xxhash64(depth, turn_id) as decimal(19,0)) * 268435456 + (hash(depth, turn_id) >>> 4)"
    )
    steps = with_prefix_sum(
        steps.withColumn("term", turn_hash),
        "parent",
        "term",
        ["conv_id"],
        _depth_block(),
        ["depth"],
    )

    members = turns.select(col("conv_id").cast("long"), lit(1).alias("is_turn"))
    if conv_ids is not None:
        members = union_all([members, conv_ids.select(col("conv_id").cast("long"))])
    root_steps = (
        members.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(count("is_turn").alias("n_turns"))
    )
    root_steps = root_steps.withColumns(
        dict.fromkeys(["depth", "n_bytes", "node"], lit(0))
    )
    return union_all(
        [steps.withColumn("node", col("parent") + col("term")).drop("term"), root_steps]
    )


def _burst_into_containers(
    steps: DataFrame, capacity: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the steps on head nodes, and the `container` and entry depth `top` of each conversation that enters one.

    The lookahead doubles on each pass, so even a long shared prefix needs only a few passes.
    """
    head_steps = [steps.where("depth = 0")]
    container_steps = []
    max_depth = 0
    frontier = steps.where("depth = 1")
    while True:
        burst_flags = frontier.groupBy("node").agg(
            (expr("sum(n_turns - depth + 1)") > capacity).alias("bursts")
        )
        flagged = scratch.keep(lookup(frontier, burst_flags.where("bursts"), "node"))
        head_steps.append(flagged.where("bursts").drop("bursts"))
        container_steps.append(flagged.where("bursts is null"))
        max_depth = 2 * max_depth + 1
        active_convs = head_steps[-1].where(
            (col("depth") == max_depth) & (col("n_turns") > max_depth)
        )
        if active_convs.isEmpty():
            break
        frontier = keep_matching(
            steps.where(col("depth").between(max_depth + 1, 2 * max_depth + 1)),
            active_convs,
            "conv_id",
        )
    entry_aggs = F.min("depth").alias("top"), min_by("node", "depth").alias("container")
    return union_all(head_steps), union_all(container_steps).groupBy("conv_id").agg(
        *entry_aggs
    )


@dataclass(slots=True)
class _Node:
    step: int
    parent: _Node | None
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id


def _swept(steps: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the nodes of all containers. `parent_conv_id` is null only for the root of each container."""
    container_steps = lookup(steps, entries, "conv_id", required=True).where(
        "depth >= top"
    )
    suffix = sort_array(collect_list(struct(*NODE_IDENTITY_FIELDS))).alias("suffix")
    suffixes = container_steps.groupBy("container", "conv_id").agg(suffix)
    shards = suffixes.repartition("container").sortWithinPartitions(
        "container", "suffix"
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            NODE_IDENTITY_FIELDS | dict.fromkeys(NODE_STATS_COLUMNS, "long")
        ).items()
    )
    return shards.mapInArrow(
        lambda batches: map(
            _build_container_nodes, rebatch_by_key(batches, "container")
        ),
        schema,
    )


def _build_container_nodes(containers: pa.RecordBatch) -> pa.RecordBatch:
    """Build nodes from sorted suffixes. Each suffix reuses the previous one's nodes along their common prefix."""
    steps = containers["suffix"].flatten()
    turn_ids = steps.field("turn_id").to_pylist()
    n_bytes = steps.field("n_bytes").to_pylist()
    nodes = list(_iter_container_nodes(containers, turn_ids))
    for node in reversed(nodes):
        node.n_leaves += node.n_children == 0
        node.saved_bytes += (node.n_convs - 1) * n_bytes[node.step]
        if parent := node.parent:
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_bytes += node.saved_bytes
    identity_arrays = steps.take([node.step for node in nodes]).flatten()
    stats_arrays = [
        pa.array([getattr(node, name) for node in nodes], pa.int64())
        for name in NODE_STATS_COLUMNS
    ]
    return pa.record_batch(
        identity_arrays + stats_arrays, [*NODE_IDENTITY_FIELDS, *NODE_STATS_COLUMNS]
    )


def _iter_container_nodes(
    containers: pa.RecordBatch, turn_ids: list[bytes]
) -> Iterator[_Node]:
    """Yield nodes in preorder, updating their member counts in place as the scan proceeds."""
    container_starts = set(group_offsets(containers["container"]).tolist())
    bounds = pairwise(
        lengths_to_offsets(containers["suffix"].value_lengths().to_numpy()).tolist()
    )
    path: list[_Node] = []
    for row, (conv_id, (start, end)) in enumerate(
        zip(containers["conv_id"].to_pylist(), bounds)
    ):
        if row in container_starts:
            path.clear()
        for level, step in enumerate(range(start, end)):
            if level < len(path) and turn_ids[path[level].step] == turn_ids[step]:
                path[level].n_convs += 1
                path[level].conv_id = min(path[level].conv_id, conv_id)
            else:
                path[level:] = [
                    _Node(step, path[level - 1] if level else None, conv_id)
                ]
                yield path[-1]


def _aggregate_head_nodes(
    head_steps: DataFrame, container_roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the head nodes and their statistics in a fixed number of stages, regardless of depth.

    Each head and container is attributed to its member with the smallest `conv_id`. Summing over a head's members
    then covers its subtree, plus only those ancestors that share its smallest member, which are subtracted.
    """
    heads = head_steps.groupBy(*NODE_IDENTITY_FIELDS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    child_counts = (
        heads.select("parent")
        .union(container_roots.select("parent"))
        .groupBy("parent")
        .count()
    )
    heads = lookup(
        heads, child_counts, {"node": "parent"}, {"n_children": "count"}
    ).fillna(0, "n_children")
    heads = scratch.keep(
        heads.selectExpr(
            "*", "bigint(n_children = 0) as leaves", "(n_convs - 1) * n_bytes as saved"
        )
    )

    sum_aggs = [F.sum(name).alias(name) for name in ("leaves", "saved")]
    conv_stats = heads.select("conv_id", "leaves", "saved").union(
        container_roots.select("conv_id", "n_leaves", "saved_bytes")
    )
    conv_stats = broadcast_if_small(
        scratch.keep(conv_stats.groupBy("conv_id").agg(*sum_aggs))
    )
    node_totals = (
        lookup(head_steps, conv_stats, "conv_id", required=True)
        .groupBy("node")
        .agg(*sum_aggs)
    )
    heads = with_prefix_sum(
        heads, "saved_above", "saved", ["conv_id"], _depth_block(), ["depth"]
    )
    heads = lookup(
        heads, node_totals, "node", {"n_leaves": "leaves", "saved_by_members": "saved"}
    )
    saved_bytes = (col("saved_by_members") - col("saved_above")).alias("saved_bytes")
    return scratch.keep(
        heads.select(
            *NODE_IDENTITY_FIELDS,
            "conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            saved_bytes,
        )
    )
