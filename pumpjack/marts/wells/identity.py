"""Entity resolution: cluster records that describe the same physical well, even if their eids differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, when

from pumpjack.functions.identifiers import EID_LENGTH, to_api_10, eid_of
from pumpjack.functions.nulls import all_not_null
from pumpjack.marts.wells.sources import ALL_RECORDS
from pumpjack.operators.graphs import connected_components
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import model
from pumpjack.storage.scratch import Scratch


@model(ALL_RECORDS, key=["record_id"])
def well_identity_clusters(records: DataFrame) -> DataFrame:
    """Assign each record to a cluster based on shared eids, shared API numbers and drilling references.

    A cluster with multiple eids indicates one physical well that is split across several well master records.
    """
    scratch = Scratch(records.sparkSession)
    valid_eid = when(length("eid") == EID_LENGTH, col("eid"))
    records = scratch.keep(
        records.select(
            "record_id",
            "kind",
            "drilling_id",
            when(col("kind") == "accounting", eid_of("well_code"))
            .otherwise(valid_eid)
            .alias("eid"),
            coalesce("api_10", to_api_10("api_14")).alias("api"),
        )
    )
    components = connected_components(_build_edges(records), scratch).withColumnRenamed(
        "node", "record_id"
    )
    cluster_members = records.join(components, "record_id", "left").select(
        "record_id", "eid", coalesce("component", "record_id").alias("cluster_id")
    )
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_distinct("eid").alias("eid_count")
    )
    return lookup(cluster_members.drop("eid"), cluster_sizes, "cluster_id")


def _build_edges(records: DataFrame) -> DataFrame:
    """Build the edge list (a, b). Records sharing an identifier link to their minimum record ID, not pairwise."""
    identifiers = {scheme: {"value": scheme} for scheme in ("eid", "api")}
    record_identifiers = records.select(
        "record_id", explode_labelled_rows("scheme", identifiers)
    ).where(all_not_null("value"))
    hubs = record_identifiers.groupBy("scheme", "value").agg(
        F.min("record_id").alias("hub")
    )
    identifier_edges = lookup(record_identifiers, hubs, ["scheme", "value"]).select(
        "record_id", "hub"
    )
    drilling_matches = keep_matching(
        records, records.where(col("kind") == "drilling"), {"drilling_id": "record_id"}
    )
    return identifier_edges.union(
        drilling_matches.select("record_id", "drilling_id")
    ).toDF("a", "b")
