"""Cleaned extracts of the operational source tables, published as directories for an external application."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pumpjack.functions.nulls import or_zero
from pumpjack.operators.checks import not_null
from pumpjack.operators.reshape import outer_join_summaries, union_tagged
from pumpjack.plans.build import Build
from pumpjack.plans.model import Model
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.feed import Feed
from pumpjack.sources.tables import (
    ALLOCATIONS,
    DRILLING_RECORDS,
    FIELD_RECORDS,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from pumpjack.storage.layout import Layout


def _build_extract_model(feed: Feed, by_kind: bool = True) -> Model:
    """Build a model of a feed's staged rows. Any `kind` partitions are written in one pass and published atomically."""
    return Model(
        f"extracts/{feed.name}",
        lambda staged_df: staged_df,
        [feed.staged()],
        key=[feed.id],
        purpose=f"The live records of {feed.name}, for an outside application.",
        checks=[not_null(feed.id)],
        layout=Layout(partition_by="kind") if by_kind else Layout(),
        partitions_of=feed if by_kind else None,
    )


EXTRACTS = {
    WELL_RECORDS: _build_extract_model(WELL_RECORDS),
    ALLOCATIONS: _build_extract_model(ALLOCATIONS, by_kind=False),
    UNIT_ENTRIES: _build_extract_model(UNIT_ENTRIES),
    FIELD_RECORDS: _build_extract_model(FIELD_RECORDS),
    DRILLING_RECORDS: _build_extract_model(DRILLING_RECORDS),
}


def app_extracts_publish(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one extract per source table and kind, and return the raw and published row counts for each."""
    warehouse = Warehouse(spark, source_dir, output_dir)
    Build(warehouse, list(EXTRACTS.values())).run()

    raw_groups = _group_by_extract({feed: warehouse.frame(feed) for feed in EXTRACTS})
    published_groups = _group_by_extract(
        {feed: warehouse.frame(model) for feed, model in EXTRACTS.items()}
    )
    count_dfs = [
        raw_groups.agg(count("*").alias("raw_rows")),
        published_groups.agg(
            count("*").alias("row_count"), F.max("synced_at").alias("last_synced_at")
        ),
    ]
    return outer_join_summaries(count_dfs, ["table_name", "kind"]).withColumn(
        "row_count", or_zero("row_count")
    )


def _group_by_extract(dfs_by_feed: Mapping[Feed, DataFrame]) -> GroupedData:
    """Group rows by table and kind, using the table name as the kind if there is no `kind` column."""
    dfs_by_table = {
        feed.name: df.select(
            "kind" if "kind" in df.columns else lit(feed.name).alias("kind"),
            "synced_at",
        )
        for feed, df in dfs_by_feed.items()
    }
    return union_tagged(dfs_by_table, "table_name").groupBy("table_name", "kind")
