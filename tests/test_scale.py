"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pumpjack.marts.ledger.details import ledger_details
from pumpjack.marts.marketing.prices import price_curve
from pumpjack.marts.quality.ledger import ledger_balance_check
from pumpjack.operators.joins import drop_matching, keep_matching, lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.sources.tables import DECK_RECORDS, LEDGER_LINES, WELL_RECORDS
from tests.support import configured

# Lower the thresholds so that thousands of rows are planned like billions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("join", "hot_key"),
    [(lookup, 7), (lookup, None), (keep_matching, 7), (drop_matching, None)],
)
def test_skew_join_splits_hot_key_between_deduplication_and_aggregation(
    spark, join, hot_key
):
    skewed_key = when(col("id") % 3 == 0, lit(hot_key)).when(
        col("id") > 1, col("id") % 1000
    )
    fact_df = spark.range(0, 90_000, numPartitions=8).withColumn("key", skewed_key)
    dim_df = get_first_per_key(
        spark.range(2000).selectExpr("nullif(id % 1000, 1) as key", "id as version"),
        ["key"],
        "version",
    )
    with configured(spark, LARGE_SCALE_CONF):
        joined_df = join(fact_df, dim_df, "key")
        totals_df = joined_df.groupBy("key").agg(*map(F.sum, joined_df.columns))
        totals_df.collect()
        assert "skew=true" in get_executed_plan(totals_df)


def test_ledger_joins_handle_skew_from_hot_well_and_null_keys(spark, sources):
    def write_feed(feed, n_rows, *exprs):
        df = spark.range(0, n_rows, numPartitions=8).selectExpr(
            *exprs, "timestamp_ntz'2025-01-01' as synced_at"
        )
        df.write.mode("append").parquet(feed.path(sources.path))

    write_feed(
        WELL_RECORDS,
        1000,
        "string(id) as record_id",
        "'accounting' as kind",
        "string(id) as well_code",
    )
    write_feed(DECK_RECORDS, 1000, "id as node_id", "'revision' as kind", "'c' as op")
    write_feed(
        LEDGER_LINES,
        90_000,
        "id as gl_id",
        "'c' as op",
        "string(if(id % 3 = 0, 7, id % 1000)) as well_id",
        "if(id % 3 = 1, null, string(id % 1000)) as location_well_id",
        "if(id % 3 = 2, null, id % 1000) as deck_revision_id",
    )
    with configured(spark, LARGE_SCALE_CONF):
        details_df = sources.evaluate(ledger_details)
        assert details_df.toArrow().num_rows == 90_000
    skew_joins = "\n".join(
        re.findall(r"Join\(skew=true\).*", get_executed_plan(details_df))
    )
    assert all(
        f"({key}#" in skew_joins
        for key in ["well_id", "location_well_id", "deck_revision_id"]
    )


def test_staging_partially_deduplicates_before_shuffle(sources):
    assert re.search(
        r"Exchange hashpartitioning\(gl_id.*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(sources.evaluate(ledger_balance_check)),
    )


def test_scans_prune_columns_and_push_down_kind_filter(spark, sources):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        [read_schema] = re.findall(
            r"ReadSchema: (.*)",
            get_executed_plan(sources.evaluate(ledger_balance_check)),
        )
        price_plan = get_executed_plan(sources.evaluate(price_curve))
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "gl_id",
        "company_id",
        "journal_date",
        "net_value",
        "is_posted",
        "op",
        "synced_at",
    }
    assert (
        "EqualTo(kind,price_quote)" in price_plan and "gas_statement" not in price_plan
    )
