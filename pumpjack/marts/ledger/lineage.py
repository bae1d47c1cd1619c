"""Trace allocated ledger lines back to their original entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import classify
from pumpjack.marts.ledger.sources import LEDGER
from pumpjack.operators.graphs import trace_roots
from pumpjack.operators.joins import drop_matching, keep_matching, lookup
from pumpjack.plans.model import model
from pumpjack.storage.scratch import Scratch


@model(LEDGER, key=["gl_id"])
def ledger_allocation_roots(lines: DataFrame) -> DataFrame:
    """Resolve each allocated line to the topmost existing line in its parent chain.

    The outcome is `root` if that line is an original entry, `broken` if it references a missing parent,
    and `cycle` if the chain contains a cycle.
    """
    scratch = Scratch(lines.sparkSession)
    lines = scratch.keep(
        lines.select("gl_id", "allocation_parent_id", "net_value").toDF(
            "node", "parent", "net_value"
        )
    )
    edges = lines.where(all_not_null("parent")).select("node", "parent")
    node_roots = trace_roots(keep_matching(edges, lines, {"parent": "node"}), scratch)
    orphans = drop_matching(edges, lines, {"parent": "node"}).select(
        "node", col("node").alias("root"), lit(0).alias("depth")
    )
    root_columns = {"lost_parent": "parent", "root_net_value": "net_value"}
    return lookup(
        node_roots.unionByName(orphans), lines, {"root": "node"}, root_columns
    ).select(
        col("node").alias("gl_id"),
        classify(
            [(~all_not_null("root"), "cycle"), (all_not_null("lost_parent"), "broken")],
            "root",
        ).alias("outcome"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "root_net_value",
    )
