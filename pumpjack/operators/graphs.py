"""Graph traversal to any depth, in a number of iterations logarithmic in the path length.

Every iteration is checkpointed to the shared scratch directory, so query plans stay small and losing an
executor means recomputing at most part of one iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from pumpjack.functions.nulls import or_zero
from pumpjack.operators.joins import lookup
from pumpjack.operators.reshape import union_all
from pumpjack.storage.scratch import Scratch


def trace_roots(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve (node, parent) edges, one row per node, to (node, root, depth).

    The root is the first ancestor with no edge of its own. Root and depth are null for a node whose path
    enters a cycle. Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes.
    """
    paths_df = edges_df.selectExpr(
        "node", "parent as reached", "1L as depth", "false as done"
    )
    resolved_dfs: list[DataFrame] = []
    unresolved_count = math.inf
    prev_unresolved_count = None
    # Each iteration resolves at least the unresolved node nearest a root, so no progress means only cycles remain.
    while unresolved_count not in (0, prev_unresolved_count):
        all_paths_df = union_all([*resolved_dfs, paths_df])
        resolved_dfs.append(paths_df.where("done"))
        ancestor_cols = {"_reached": "reached", "_depth": "depth", "_done": "done"}
        next_paths_df = lookup(
            paths_df.where("not done"), all_paths_df, {"reached": "node"}, ancestor_cols
        ).select(
            "node",
            coalesce("_reached", "reached").alias("reached"),
            (col("depth") + or_zero("_depth")).alias("depth"),
            coalesce("_done", lit(True)).alias("done"),
        )
        paths_df = scratch.keep(next_paths_df)
        unresolved_count, prev_unresolved_count = (
            paths_df.where("not done").count(),
            unresolved_count,
        )

    is_resolved = col("done")
    return union_all([*resolved_dfs, paths_df]).select(
        "node",
        when(is_resolved, col("reached")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
    )


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for undirected edges (a, b), using each component's smallest node as its ID.

    The smallest node itself is omitted. Each iteration links every node to its smallest neighbour
    and contracts the resulting trees, until no edges remain between them.
    """
    non_self_edges_df = edges_df.where(col("a") != col("b"))
    edges_df = scratch.keep(
        non_self_edges_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
    )
    if edges_df.isEmpty():
        return edges_df.toDF("node", "component")

    parents_df = edges_df.groupBy(col("a").alias("node")).agg(
        F.min("b").alias("parent")
    )
    trees_df = trace_roots(parents_df, scratch).select(
        "node", col("root").alias("component")
    )
    contracted_df = (
        _map_to_components(_map_to_components(edges_df, "a", trees_df), "b", trees_df)
        .where(col("a") != col("b"))
        .distinct()
    )
    merged_trees_df = connected_components(contracted_df, scratch)
    if merged_trees_df.isEmpty():
        return trees_df
    return scratch.keep(
        _map_to_components(trees_df, "component", merged_trees_df).unionByName(
            merged_trees_df
        )
    )


def _map_to_components(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    joined_df = lookup(df, components_df, {column: "node"}, {"_component": "component"})
    return joined_df.withColumn(column, coalesce("_component", column)).drop(
        "_component"
    )
