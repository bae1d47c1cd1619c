"""Tests for stored tables, replicas and scratch directories."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from pumpjack.cli import main
from pumpjack.operators.changes import SchemaChangeError, sum_signed_counts
from pumpjack.plans.nightly import nightly_build
from pumpjack.settings import Settings
from pumpjack.sources.tables import LEDGER_LINES
from pumpjack.storage import keys
from pumpjack.storage.files import ConcurrentWriteError
from pumpjack.storage.layout import Layout
from pumpjack.storage.replica import apply_changes, exclude_deleted
from pumpjack.storage.scratch import Scratch, get_checkpoint_root
from pumpjack.storage.table import StoredTable, read_table
from tests.support import (
    configured,
    frame,
    rows_moved,
    count_written_rows,
    to_sorted_tuples,
    unreadable,
)

SCHEMA = "id int, day date, well string"


@pytest.fixture
def table(spark, output_dir):
    target = StoredTable(
        spark,
        output_dir,
        ["id"],
        Layout(period_of="day", grain="month", cluster_by=["well"]),
    )
    df = frame(
        spark,
        SCHEMA,
        (1, "2024-01-05", "b"),
        (2, "2024-02-05", "b"),
        (3, "2024-03-05", "c"),
        (4, "2024-03-06", "a"),
        (5, None, "a"),
    )
    target.publish(target.write(df))
    return target


def test_draft_is_not_visible_until_published(spark, table, output_dir):
    snapshot_df = read_table(spark, output_dir)
    draft = table.write(frame(spark, SCHEMA))
    assert table.read().count() == 5
    table.publish(draft)
    assert (table.read().count(), table.read().columns, snapshot_df.count()) == (
        0,
        ["id", "day", "well"],
        5,
    )


def test_second_concurrent_publish_raises(spark, table):
    first_draft = table.write(frame(spark, SCHEMA))
    second_draft = table.write(frame(spark, SCHEMA))
    table.publish(first_draft)
    with pytest.raises(ConcurrentWriteError):
        table.publish(second_draft)


def test_merge_writes_only_changes_and_compaction_rewrites_only_affected_partitions(
    spark, table, output_dir
):
    base = table.current()
    rows_before = count_written_rows(output_dir)
    updates_df = frame(spark, SCHEMA, (1, "2024-03-09", "b"))
    table.publish(
        table.merge(base, updates_df, replaced=frame(spark, "id int", (1,), (5,), (5,)))
    )
    expected = [
        (1, "2024-03-09"),
        (2, "2024-02-05"),
        (3, "2024-03-05"),
        (4, "2024-03-06"),
    ]
    assert (
        to_sorted_tuples(table.read(), "id", "day"),
        count_written_rows(output_dir) - rows_before,
    ) == (expected, 2)

    main(["compact", output_dir, "--min-loads", "2"])
    assert table.current().folders == base.folders
    main(["compact", output_dir])
    compacted = table.current()
    assert (to_sorted_tuples(table.read(), "id", "day"), compacted.changes) == (
        expected,
        [],
    )
    assert compacted.folders.keys() == {"2024-02-01", "2024-03-01"}
    assert compacted.folders["2024-02-01"] == base.folders["2024-02-01"]


def test_nightly_build_compacts_tables_at_load_threshold(spark, sources, output_dir):
    targets = [
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("ledger_details", "staged/ledger_lines")
    ]
    settings = Settings(compact_after_loads=2)
    for night, n_changes in enumerate([0, 1, 0], start=1):
        lines = dict(gl_id=0), dict(gl_id=night)
        sources.land(
            LEDGER_LINES,
            *lines,
            description=f"night {night}",
            synced_at=f"2025-01-0{night}",
        )
        nightly_build(
            spark, sources.path, output_dir, ["ledger_details"], settings=settings
        )
        assert [len(target.current().changes) for target in targets] == [n_changes] * 2
    expected = [(0, "night 3"), (1, "night 1"), (2, "night 2"), (3, "night 3")]
    assert [
        to_sorted_tuples(target.read(), "gl_id", "description") for target in targets
    ] == [expected] * 2


def test_latest_merge_wins_and_duplicate_keys_within_a_merge_are_preserved(
    spark, table
):
    for rows in ([(1, None, "x")], [], [(1, None, "y"), (1, None, "z")]):
        table.publish(
            table.merge(
                table.current(),
                frame(spark, SCHEMA, *rows),
                replaced=frame(spark, "id int", (1,)),
            )
        )
        assert to_sorted_tuples(table.read().where("id = 1")) == rows


def test_merge_updates_only_selected_columns(spark, table):
    updates_df = frame(
        spark,
        SCHEMA,
        (1, "2030-01-01", None),
        (5, "2030-01-01", "x"),
        (6, "2030-01-01", "x"),
    )
    merged_df = table.read(
        table.merge(table.current(), updates_df, update_columns=["well"])
    )
    assert to_sorted_tuples(merged_df.where("id in (1, 5, 6)")) == [
        (1, "2024-01-05", None),
        (5, None, "x"),
        (6, "2030-01-01", "x"),
    ]


def test_superseded_partitions_and_abandoned_drafts_expire_but_active_draft_does_not(
    spark, table, output_dir
):
    base = table.current()
    updates_df = frame(spark, SCHEMA, (1, "2024-01-09", "b"))
    [abandoned_folder] = table.write(updates_df).folders.values()
    table.publish(merged := table.merge(base, updates_df))
    table.compact()
    table.write(updates_df)
    assert table.expired_folders(keep=2) == [
        str(Path(output_dir, abandoned_folder).parent)
    ]
    superseded_folders = [
        f"{output_dir}/{folder}"
        for folder in [base.folders["2024-01-01"], *merged.changes]
    ]
    assert table.expired_folders(keep=1) == sorted(
        [*superseded_folders, *table.expired_folders(2)]
    )


def test_read_by_date_prunes_partitions_and_reflects_cross_partition_updates(
    spark, table, output_dir
):
    updates_df = frame(spark, SCHEMA, (1, "2024-03-05", "b"), (3, "2024-04-05", "c"))
    table.publish(merged := table.merge(table.current(), updates_df))
    day_df = read_table(spark, output_dir, days=(date(2024, 3, 5), date(2024, 3, 5)))
    assert to_sorted_tuples(day_df, "id") == [(1,)]
    scanned_folders = {
        file.removeprefix(f"file://{output_dir}/").rpartition("/")[0]
        for file in day_df.inputFiles()
    }
    assert scanned_folders == {merged.folders["2024-03-01"], *merged.changes}


def test_clustering_writes_sorted_ranges_and_splits_hot_key(spark, output_dir):
    target = StoredTable(
        spark, output_dir, ["id"], Layout(period_of="day", cluster_by=["well"])
    )
    df = spark.range(30_000).selectExpr(
        "id", "date'2024-05-05' as day", "if(id % 3 = 0, 500, id % 1000) as well"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        target.write(df)
    wells_per_file = sorted(
        pq.ParquetFile(file).read()["well"].to_pylist()
        for file in Path(output_dir).rglob("*.parquet")
    )
    assert (
        sum(wells_per_file, []) == sorted(sum(wells_per_file, []))
        and max(map(len, wells_per_file)) < 6000
    )


@pytest.mark.parametrize(
    ("max_listed", "max_broadcast"), [(100, 100), (0, 100), (0, 0)]
)
def test_key_set_matches_same_rows_regardless_of_size_thresholds(
    spark, monkeypatch, max_listed, max_broadcast
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", max_listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", max_broadcast)
    lookup_rows = [
        (-7, "0001-01-01", ""),
        (3, "2024-02-29", "it's ${x} \\ é🙂"),
        (5, None, None),
    ]
    df = frame(
        spark, SCHEMA, *lookup_rows, (4, "2024-02-29", ""), (9, "9999-12-31", "z")
    )

    def get_matching_ids(*columns, key_rows=lookup_rows):
        key_set = keys.KeySet.counted(frame(spark, SCHEMA, *key_rows).select(*columns))
        return [row_id for (row_id,) in to_sorted_tuples(key_set.matching(df), "id")]

    assert (
        get_matching_ids("id"),
        get_matching_ids("day", "well"),
        get_matching_ids("well"),
    ) == ([-7, 3, 5], [-7, 3, 5], [-7, 3, 4, 5])
    assert get_matching_ids("id", key_rows=[]) == []


def test_plain_files_reflect_deletes_and_are_listed_for_external_readers(
    spark, table, tmp_path, capsys
):
    plain_table = StoredTable(
        spark,
        str(tmp_path / "a b"),
        ["id"],
        Layout(partition_by="well", plain_files=True),
    )
    plain_table.publish(
        plain_table.write(
            frame(spark, SCHEMA, (1, None, "50%/x"), (2, None, "y"), (3, None, None))
        )
    )
    updates_df = frame(spark, SCHEMA, (1, None, "y"))
    deletes_df = frame(spark, "id int", (3,))
    plain_table.publish(
        plain_table.merge(plain_table.current(), updates_df, replaced=deletes_df)
    )
    main(["files", plain_table.location.path])
    files = capsys.readouterr().out.splitlines()
    assert [pq.ParquetFile(file).read()["id"].to_pylist() for file in files] == [
        [2],
        [1],
    ]

    table.publish(table.merge(table.current(), updates_df))
    with pytest.raises(SystemExit, match="compact"):
        main(["files", table.location.path])


def test_compaction_combines_small_plain_files_per_bucket_without_reading_others(
    spark, tmp_path, monkeypatch
):
    def make_wells(first_id, last_id):
        return spark.range(first_id, last_id + 1).selectExpr(
            "id", "date'2024-05-05' as day", "md5(string(id)) as well"
        )

    monkeypatch.setattr("pumpjack.storage.table.SMALL_FILE_BYTES", 150_000)
    layout = Layout(period_of="day", bucket_by=["id"], buckets=2, plain_files=True)
    plain_table = StoredTable(spark, str(tmp_path / "a b"), ["id"], layout)
    plain_table.publish(base := plain_table.write(make_wells(100, 20_099)))
    for start in (0, 10, 20):
        plain_table.publish(
            plain_table.merge(plain_table.current(), make_wells(start, start + 9))
        )
    assert (
        len(plain_table.current().paths()) - len(base.paths()),
        plain_table.current().loose_merges,
    ) == (6, 3)

    rows_before = count_written_rows(plain_table.location.path)
    with unreadable([Path(plain_table.location.path, file) for file in base.paths()]):
        plain_table.compact(min_merges=3)
    assert (
        len(set(plain_table.current().paths()) ^ set(base.paths())),
        plain_table.compacted(),
    ) == (2, None)
    assert count_written_rows(plain_table.location.path) - rows_before == 30
    assert to_sorted_tuples(plain_table.read()) == to_sorted_tuples(
        make_wells(0, 29).union(make_wells(100, 20_099))
    )


def test_compaction_rewrites_large_tally_only_after_significant_growth(
    spark, table, output_dir
):
    def append_entries(first_id, last_id, n):
        base = table.current()
        entries_df = spark.range(first_id, last_id + 1).selectExpr(
            "xxhash64(id) as key", f"{n}L as n"
        )
        tally = table.extend_tally(base.tallies.get("index"), entries_df.coalesce(1))
        table.publish(replace(base, number=base.number + 1, tallies={"index": tally}))

    def compact_and_get_stats():
        """Compact the table and return (rows written, tally folder count, net tally row count)."""
        rows_before = count_written_rows(output_dir)
        table.compact()
        tally = table.current().tallies["index"]
        return (
            count_written_rows(output_dir) - rows_before,
            len(tally.folders),
            sum_signed_counts(table.read_tally(tally)).count(),
        )

    append_entries(1, 50_000, 1)
    append_entries(1, 10, -1)
    append_entries(6, 10, 1)
    assert (compact_and_get_stats(), table.compacted()) == ((5, 2, 49_995), None)
    append_entries(50_001, 50_010, 1)
    assert compact_and_get_stats() == (15, 2, 50_005)
    append_entries(60_001, 110_000, 1)
    assert compact_and_get_stats() == (100_005, 1, 100_005)


def test_point_lookup_columns_get_bloom_filters(spark, output_dir):
    target = StoredTable(
        spark, output_dir, ["id"], Layout(cluster_by=["id"], point_lookups=["code"])
    )
    target.publish(
        target.write(spark.range(5000).selectExpr("id", "md5(string(id)) as code"))
    )
    metadata_table = f"parquet_metadata('{output_dir}/data/*/*.parquet')"
    bloom_columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM {metadata_table} WHERE bloom_filter_offset > 0"
    )
    assert bloom_columns.fetchall() == [("code",)]


def test_replica_applies_or_rejects_schema_changes(spark, output_dir):
    replica = StoredTable(spark, output_dir, ["id"], Layout(period_of="day"))
    base_schema = "id int, day date, is_deleted boolean, synced_at int"
    apply_changes(
        replica,
        frame(
            spark,
            f"{base_schema}, old int",
            (1, "2024-01-01", None, 1, 7),
            (2, "2024-02-01", None, 1, 7),
        ),
    )
    changes_df = frame(spark, f"{base_schema}, new int", (2, "2024-02-01", False, 2, 8))

    base = replica.current()
    with pytest.raises(SchemaChangeError):
        apply_changes(replica, changes_df, on_schema_change="fail")
    assert replica.current() == base

    apply_changes(replica, changes_df)
    merged = replica.current()
    assert (merged.folders, count_written_rows(output_dir)) == (base.folders, 3)
    apply_changes(replica, changes_df)
    assert replica.current() == merged
    assert to_sorted_tuples(exclude_deleted(replica.read()), "id", "new") == [
        (1, None),
        (2, 8),
    ]
    # Re-adding a dropped column must not restore its previous values.
    apply_changes(
        replica, frame(spark, f"{base_schema}, old int", (2, "2024-02-01", False, 3, 9))
    )
    assert to_sorted_tuples(exclude_deleted(replica.read()), "id", "old") == [
        (1, None),
        (2, 9),
    ]
    assert (
        to_sorted_tuples(replica.read().where("old is null"), "id"),
        count_written_rows(output_dir),
    ) == ([(1,)], 4)
    replica.compact()
    assert to_sorted_tuples(replica.read(), "id", "old") == [(1, None), (2, 9)]
    apply_changes(
        replica, frame(spark, f"{base_schema}, old string", (3, None, False, 4, "ten"))
    )
    assert to_sorted_tuples(replica.read(), "id", "old") == [
        (1, None),
        (2, "9"),
        (3, "ten"),
    ]


# (stored type, wider type, stored value, matching predicate with a literal the stored type cannot represent)
WIDENINGS = [
    ("int", "bigint", "7", "not in (1, 4294967303)"),
    ("smallint", "int", "7", "< 70000"),
    ("tinyint", "double", "7", "< 7.5"),
    ("float", "double", "1.5", "< 1e300"),
    ("date", "timestamp_ntz", "2024-01-05", "< timestamp_ntz'2024-01-05 01:00:00'"),
    ("decimal(9,2)", "decimal(18,2)", "7.25", "< 42949672.97"),
    ("decimal(18,2)", "decimal(20,4)", "7.25", "< 7.2501"),
    ("decimal(19,4)", "decimal(38,4)", "7.25", f"< {10**30}"),
]


def test_type_widening_avoids_rewrite_and_filters_still_match_existing_rows(
    spark, output_dir
):
    def make_row_df(row_id, is_wide):
        exprs = [
            f"cast('{case[2]}' as {case[is_wide]}) as v{n}"
            for n, case in enumerate(WIDENINGS)
        ]
        return spark.range(row_id, row_id + 1).selectExpr("id", *exprs)

    target = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"], buckets=2))
    target.publish(target.write(make_row_df(1, is_wide=False)))
    target.publish(
        target.merge(
            target.current(), make_row_df(2, is_wide=True), on_schema_change="sync"
        )
    )
    predicate = " and ".join(f"v{n} {case[3]}" for n, case in enumerate(WIDENINGS))
    expected_df = make_row_df(1, is_wide=True).union(make_row_df(2, is_wide=True))
    assert (target.read().dtypes, count_written_rows(output_dir)) == (
        expected_df.dtypes,
        2,
    )
    assert to_sorted_tuples(target.read().where(predicate)) == to_sorted_tuples(
        expected_df
    )
    target.compact()
    assert to_sorted_tuples(target.read().where(predicate)) == to_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize(
    "columns", ["id bigint, amount decimal(9,2)", "id int, amount decimal(9,3)"]
)
def test_widening_key_or_reducing_decimal_integer_digits_rewrites_table(
    spark, output_dir, columns
):
    target = StoredTable(spark, output_dir, ["id"], Layout(bucket_by=["id"], buckets=4))
    target.publish(
        base := target.write(
            frame(spark, "id int, amount decimal(9,2)", *((n, 1) for n in range(20)))
        )
    )
    merged = target.merge(
        base,
        frame(spark, columns, *((n, 2) for n in range(10))),
        on_schema_change="sync",
    )
    assert set(merged.paths()).isdisjoint(base.paths())
    assert to_sorted_tuples(target.read(merged).selectExpr("id", "int(amount)")) == [
        (n, 2 - n // 10) for n in range(20)
    ]


@pytest.mark.parametrize("key", [["id"], ["id", "day"]])
def test_merge_on_read_does_not_shuffle_bucketed_table(spark, tmp_path, key):
    layout = Layout(partition_by="well", bucket_by=key, buckets=4)
    target = StoredTable(spark, str(tmp_path / "it's 100%"), key, layout)
    df = spark.range(30_000).selectExpr(
        "id", "date'2024-05-05' as day", "concat('a,b:', id % 3) as well"
    )
    target.publish(target.write(df))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for n_rows in (29_990, 29_980):
            deletes_df = df.where(f"id % 3 = 0 and id < {3 * (30_000 - n_rows)}")
            target.publish(
                target.merge(
                    target.current(), df.where("id = 300"), replaced=deletes_df
                )
            )
            with rows_moved(spark) as metrics:
                assert target.read().toArrow().num_rows == n_rows
            assert metrics["shuffled"] < 100
            target.compact()
    target.publish(
        target.compacted(bucket_bytes=target.files.size(target.current().paths()) // 7)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_df = target.read(
            target.merge(
                target.current(), df.where("id in (0, 1)"), df.where("id >= 100")
            )
        )
        assert (
            to_sorted_tuples(remaining_df.join(df, key).groupBy(*key).count(), "count")
            == [(1,)] * 81
        )
    assert (target.current().layout.buckets, spark.catalog.listTables()) == (8, [])


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        scratch_path = Path(scratch.new_path()).parent
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
