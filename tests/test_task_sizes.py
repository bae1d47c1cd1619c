"""Tests that no single task processes an entire stored table and no write computes its input twice."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from pumpjack.marts.ledger.details import ledger_details
from pumpjack.marts.production.volumes import production_daily
from pumpjack.operators.checks import differing_rows
from pumpjack.plans.run import store
from pumpjack.plans.warehouse import Warehouse
from pumpjack.storage.history import diff_versions
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import apply_changes
from pumpjack.storage.table import StoredTable
from tests.support import configured, rows_moved, to_sorted_tuples

N_ROWS = 24_000
# Make Spark partition small tables the way it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "1m",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def large_feeds(monkeypatch):
    """Patch the reported size of every feed to 256 MiB."""
    monkeypatch.setattr(Warehouse, "size_of", lambda warehouse, feed: 2**28)


@contextmanager
def no_task_takes(spark, n_rows):
    with rows_moved(spark) as metrics:
        yield
    assert metrics["most_in_a_task"] < n_rows


def make_amounts(spark, amount_expr="id"):
    return spark.range(0, N_ROWS, numPartitions=8).selectExpr(
        "id", f"{amount_expr} as amount"
    )


def test_large_ledger_is_split_into_task_sized_buckets(
    spark, sources, output_dir, large_feeds
):
    assert (
        store(spark, sources.path, output_dir, [ledger_details])
        .table(ledger_details)
        .current()
        .layout.buckets
        == 8
    )


@pytest.fixture
def outgrown(spark, output_dir, monkeypatch):
    """Return a table with one oversized bucket and its versions before and after updating a third of its rows."""
    monkeypatch.setattr("pumpjack.storage.table.BUCKET_BYTES", 2**12)
    monkeypatch.setattr("pumpjack.storage.keys.MAX_BROADCAST_KEYS", 100)
    target = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"]))
    target.publish(base := target.write(make_amounts(spark)))
    target.publish(
        merged := target.merge(base, make_amounts(spark, "id + 1").where("id % 3 = 0"))
    )
    return target, base, merged


def test_replica_created_with_one_bucket_is_read_in_parallel(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("pumpjack.storage.table.BUCKET_BYTES", 2**12)
    replica = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"]))
    for amount_expr in ("1", "2 * (id % 2)"):
        apply_changes(
            replica,
            make_amounts(spark, amount_expr).withColumn(
                "synced_at", col("amount").cast("long")
            ),
        )
    with no_task_takes(spark, N_ROWS // 2):
        assert to_sorted_tuples(replica.read().groupBy("synced_at").count()) == [
            (1, N_ROWS // 2),
            (2, N_ROWS // 2),
        ]


def test_incremental_table_is_compared_with_full_rebuild_in_parallel(spark, outgrown):
    target, _, _ = outgrown
    with no_task_takes(spark, N_ROWS // 2):
        assert (
            differing_rows(
                make_amounts(spark, "id + int(id % 3 = 0)"), target.read(), ["id"]
            ).count()
            == 0
        )


def test_version_diff_of_large_load_runs_in_parallel(spark, outgrown):
    with no_task_takes(spark, N_ROWS // 2):
        assert to_sorted_tuples(
            diff_versions(*outgrown).groupBy("change_type").count()
        ) == [("updated", N_ROWS // 3)]


def test_tally_is_sorted_by_first_column_only(spark, output_dir):
    target = StoredTable(spark, output_dir)
    # Spark cannot order maps, so the map column must stay out of the sort key.
    entries_df = spark.range(0, 9, numPartitions=1).selectExpr(
        "-id % 3 as key_hash", "map(id, id) as named", "1L as n"
    )
    tally_df = target.read_tally(target.extend_tally(None, entries_df))
    assert [row.key_hash for row in tally_df.collect()] == [-2] * 3 + [-1] * 3 + [0] * 3


def test_merge_on_read_of_large_daily_production_table_runs_in_parallel(
    spark, sources, output_dir, large_feeds
):
    target = store(spark, sources.path, output_dir, [production_daily]).table(
        production_daily
    )
    daily_df = make_amounts(spark).selectExpr(
        "string(id div 100) as unit_id",
        "date'2024-01-01' + int(id % 100) as production_date",
        "'well' as eid",
    )
    base = target.write(daily_df, layout=target.current().layout)
    with no_task_takes(spark, N_ROWS // 2):
        assert (
            target.read(target.merge(base, daily_df.where("unit_id = '7'"))).count()
            == N_ROWS
        )


def test_write_computes_input_once_and_produces_one_sorted_file_per_partition_and_bucket(
    spark, tmp_path
):
    make_amounts(spark).write.parquet(str(tmp_path / "raw"))
    df = spark.read.parquet(str(tmp_path / "raw")).withColumn(
        "day", expr("date'2023-12-01' + int(id % 62)")
    )
    layout = Layout(period_of="day", bucket_by=["id"], buckets=2, cluster_by=["amount"])
    target = StoredTable(spark, str(tmp_path / "stored"), ["id"], layout)
    with rows_moved(spark) as metrics:
        version = target.write(df)
    amounts_per_file = [
        pq.read_table(file)["amount"].to_pylist()
        for file in (tmp_path / "stored").rglob("*.parquet")
    ]
    assert (
        metrics["read"],
        len(version.folders),
        len(amounts_per_file),
        sum(map(len, amounts_per_file)),
    ) == (N_ROWS, 2, 4, N_ROWS)
    assert all(amounts == sorted(amounts) for amounts in amounts_per_file)


def test_replica_with_oversized_changes_per_bucket_is_read_in_parallel(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("pumpjack.storage.table.HELD_BYTES", 2**12, raising=False)
    replica = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"]))
    for amount_expr in ("1", "2 * (id % 2)"):
        apply_changes(
            replica,
            make_amounts(spark, amount_expr).withColumn(
                "synced_at", col("amount").cast("long")
            ),
        )
    with no_task_takes(spark, N_ROWS // 2):
        assert to_sorted_tuples(replica.read().groupBy("synced_at").count()) == [
            (1, N_ROWS // 2),
            (2, N_ROWS // 2),
        ]


@pytest.fixture
def too_large_to_sort(spark, output_dir, monkeypatch):
    """Return a table with one large bucket and its versions before and after updating 1% of its rows."""
    monkeypatch.setattr("pumpjack.storage.keys.MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr("pumpjack.storage.keys.MAX_LISTED_KEYS", 10)
    target = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"]))
    target.publish(base := target.write(make_amounts(spark)))
    target.publish(
        merged := target.merge(
            base, make_amounts(spark, "id + 1").where("id % 100 = 0").coalesce(1)
        )
    )
    monkeypatch.setattr(
        "pumpjack.storage.table.HELD_BYTES",
        target.files.size(base.paths()) // 2,
        raising=False,
    )
    return target, base, merged


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_on_read_does_not_sort_or_shuffle_large_bucket(spark, too_large_to_sort):
    df = too_large_to_sort[0].read()
    with rows_moved(spark) as metrics:
        assert to_sorted_tuples(df.groupBy(expr("amount - id")).count()) == [
            (0, N_ROWS - N_ROWS // 100),
            (1, N_ROWS // 100),
        ]
    assert metrics[
        "shuffled"
    ] < N_ROWS // 10 and "SortMergeJoin" not in get_executed_plan(df)


def test_version_diff_does_not_sort_large_bucket(spark, too_large_to_sort):
    changes_df = diff_versions(*too_large_to_sort)
    with rows_moved(spark) as metrics:
        assert to_sorted_tuples(changes_df.groupBy("change_type").count()) == [
            ("updated", N_ROWS // 100)
        ]
    assert metrics[
        "shuffled"
    ] < N_ROWS // 5 and "SortMergeJoin [id#" not in get_executed_plan(changes_df)
