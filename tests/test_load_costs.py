"""Incremental loads must scale with the size of the change and match a full rebuild and full data test run."""

import os
import random
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from pumpjack.marts.drilling.activity import drilling_costs
from pumpjack.marts.production.readings import meter_readings
from pumpjack.marts.production.volumes import production_daily
from pumpjack.operators.checks import WARN, differing_rows, in_range, not_null
from pumpjack.plans.audit import run_data_tests, get_check_results
from pumpjack.plans.build import Build, BuildError
from pumpjack.plans.model import ForeignKey, Incremental, Model, model
from pumpjack.plans.run import run_incremental_loads, publish, store
from pumpjack.plans.staging import staged_table
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.tables import (
    ALLOCATIONS,
    DRILLING_RECORDS,
    LEDGER_LINES,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from pumpjack.storage import layout
from pumpjack.storage.table import StoredTable, read_table
from tests.support import (
    assert_same_rows,
    configured,
    rows_moved,
    count_written_rows,
    run_sql,
    to_sorted_tuples,
    unreadable,
)

LEDGER = LEDGER_LINES.staged()
N_LINES = 200_000


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@model(
    LEDGER,
    key=["gl_id"],
    checks=[
        not_null("description", WARN),
        ForeignKey("well_id", WELL_RECORDS.staged("accounting")),
    ],
    incremental=Incremental(LEDGER),
)
def remarks(lines):
    """Explode semicolon-separated descriptions, so a line with several of them violates the unique key."""
    return lines.selectExpr(
        "gl_id", "well_id", "explode_outer(split(description, ';')) as description"
    )


def list_feed_files(feed, sources):
    return list(Path(feed.path(sources.path)).rglob("*.parquet"))


def land_generated_rows(spark, sources, feed, n_rows, *exprs):
    df = spark.range(n_rows).selectExpr(
        *exprs, "timestamp_ntz'2025-01-01' as synced_at"
    )
    sources.land_table(
        feed, feed.read(spark, sources.path).limit(0).unionByName(df, True).toArrow()
    )


@pytest.fixture
def small_row_groups(monkeypatch):
    """Shrink row groups so a few hundred thousand rows span as many as tens of millions normally would."""
    monkeypatch.setattr(layout, "ROWS_PER_ROW_GROUP", 1024)


def test_load_cost_of_report_or_job_change_scales_with_affected_lines(
    spark, sources, output_dir, small_row_groups
):
    def run_load():
        return run_incremental_loads(
            spark, sources.path, output_dir, drilling_costs, cutoffs=[]
        )

    def land_records(n_rows, kind, *exprs):
        land_generated_rows(
            spark,
            sources,
            DRILLING_RECORDS,
            n_rows,
            f"concat('{kind}', id) idrec",
            f"'{kind}' kind",
            *exprs,
        )

    land_records(
        N_LINES,
        "cost",
        "concat('report', id % 20000) as parent_id",
        "string(id % 20000) as well_id",
    )
    well_exprs = [
        "string(id) as record_id",
        "'drilling' as kind",
        "string(100000 + id) as eid",
    ]
    land_generated_rows(spark, sources, WELL_RECORDS, 90_000, *well_exprs)
    land_records(19_999, "report", "concat('job', id % 200) as job_id")
    land_records(200, "job")
    land_records(50, "station")
    run_load()
    assert to_sorted_tuples(
        read_table(spark, f"{output_dir}/staged/drilling_records")
        .select("kind")
        .distinct()
    ) == [("cost",), ("job",), ("report",)]

    new_report = dict(
        idrec="report19999", kind="report", job_id="job3", synced_at=day(2)
    )
    updated_job = dict(idrec="job7", kind="job", category="Workover", synced_at=day(3))
    orphaned_report = dict(
        idrec="report5", kind="report", job_id="unknown", synced_at=day(4)
    )
    for record, n_lines in [
        (new_report, 10),
        (updated_job, 1000),
        (orphaned_report, 10),
    ]:
        n_written_before = count_written_rows(output_dir)
        sources.land(DRILLING_RECORDS, record)
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), rows_moved(spark) as metrics:
            run_load()
        assert (
            n_lines < count_written_rows(output_dir) - n_written_before <= n_lines + 3
        )
        assert metrics["shuffled"] < 1000 + 10 * n_lines
        assert metrics["read"] < 5000 * n_lines
    assert differing_rows(
        sources.evaluate(drilling_costs), run_load(), ["idrec"]
    ).isEmpty()
    version = StoredTable(spark, f"{output_dir}/drilling_costs").current()
    assert get_check_results(version)[-1] == ("job_id_exists", WARN, N_LINES, 10)


def test_job_inserts_and_deletes_update_orphan_count_incrementally(
    spark, sources, output_dir
):
    def run_load():
        return store(
            spark, sources.path, output_dir, [drilling_costs], [DRILLING_RECORDS]
        )

    def land_records(n_rows, kind, *exprs):
        land_generated_rows(
            spark,
            sources,
            DRILLING_RECORDS,
            n_rows,
            f"concat('{kind}', id) idrec",
            f"'{kind}' kind",
            *exprs,
        )

    land_records(10_000, "cost", "concat('report', id % 5000) as parent_id")
    land_records(5000, "report", "concat('job', id) as job_id")
    land_records(4997, "job")
    table = run_load().table(drilling_costs)
    assert get_check_results(table.current())[-1] == ("job_id_exists", WARN, 10_000, 6)

    late_job = dict(idrec="job4999")
    deleted_orphan = dict(idrec="cost4998", kind="cost", is_deleted=True)
    deleted_jobs = [dict(idrec=f"job{n}", is_deleted=True) for n in (7, 4997, 4999)]
    batches = [
        ([late_job, deleted_orphan], 3),
        ([*deleted_jobs, dict(idrec="job8", category="Workover")], 7),
    ]
    for batch_day, (records, n_orphans) in enumerate(batches, start=2):
        sources.land(DRILLING_RECORDS, *records, kind="job", synced_at=day(batch_day))
        with configured(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), rows_moved(spark) as metrics:
            warehouse = run_load()
        assert metrics["shuffled"] < 500
        assert get_check_results(table.current())[-1] == (
            "job_id_exists",
            WARN,
            9999,
            n_orphans,
        )
    assert get_check_results(table.current()) == run_data_tests(
        warehouse, drilling_costs, sources.evaluate(drilling_costs)
    )


def test_new_readings_do_not_reprocess_meters_from_same_feed(
    spark, sources, output_dir
):
    def load_meter_names():
        return to_sorted_tuples(
            publish(spark, sources.path, output_dir, meter_readings),
            "idrec",
            "meter_name",
        )

    land_generated_rows(
        spark,
        sources,
        UNIT_ENTRIES,
        20_000,
        "concat('m', id) as idrec",
        "'meter' as kind",
        "'old' as name",
    )
    sources.land(UNIT_ENTRIES, dict(idrec="a", kind="gas", idrecparent="m1"))
    load_meter_names()
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="b", kind="gas", idrecparent="m2"),
        dict(idrec="t", kind="tank"),
    )
    with rows_moved(spark) as metrics:
        assert load_meter_names() == [("a", "old"), ("b", "old")]
    assert metrics["shuffled"] < 100

    existing_files = list_feed_files(UNIT_ENTRIES, sources)
    sources.land(
        UNIT_ENTRIES, dict(idrec="m1", kind="meter", name="new", synced_at=day(2))
    )
    assert load_meter_names() == [("a", "new"), ("b", "old")]
    # Deleting a source file produces no change record.
    [new_file] = set(list_feed_files(UNIT_ENTRIES, sources)) - set(existing_files)
    new_file.unlink()
    assert load_meter_names() == [("a", "old"), ("b", "old")]


def test_header_update_before_resume_propagates_to_facts_in_next_build(
    spark, sources, output_dir
):
    def run_build(run_id, table):
        warehouse = Warehouse(
            spark, sources.path, output_dir, staged_feeds=[UNIT_ENTRIES]
        )
        Build(warehouse, [table], run_id=run_id).run()
        return warehouse.frame(table)

    sources.land(
        UNIT_ENTRIES,
        dict(idrec="m", kind="meter", name="old"),
        dict(idrec="a", kind="gas", idrecparent="m"),
    )
    run_build("stopped", staged_table(UNIT_ENTRIES.staged()))
    sources.land(
        UNIT_ENTRIES, dict(idrec="m", kind="meter", name="new", synced_at=day(2))
    )
    assert to_sorted_tuples(run_build("stopped", meter_readings), "meter_name") == [
        ("old",)
    ]
    assert to_sorted_tuples(run_build("next", meter_readings), "meter_name") == [
        ("new",)
    ]


def test_single_row_load_prunes_row_groups_and_shuffles_only_changed_key(
    spark, sources, output_dir, small_row_groups
):
    land_generated_rows(
        spark,
        sources,
        LEDGER_LINES,
        N_LINES,
        "id as gl_id",
        "'c' as op",
        "'text' as description",
    )
    store(
        spark, sources.path, output_dir, [remarks], [LEDGER_LINES], bucket_bytes=2**18
    )
    sources.land(LEDGER_LINES, dict(gl_id=777, synced_at=day(2)))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), rows_moved(
        spark
    ) as metrics:
        version = (
            store(spark, sources.path, output_dir, [remarks], [LEDGER_LINES])
            .table(remarks)
            .current()
        )
    assert (
        metrics["read"] < 5000
        and metrics["shuffled"] < 100
        and version.layout.buckets > 1
    )
    assert [result[2:] for result in get_check_results(version)] == [
        (N_LINES, 0),
        (N_LINES, 1),
        (0, 0),
    ]


def test_incremental_check_counts_match_full_run_and_duplicate_key_blocks_publish(
    spark, sources, output_dir
):
    rng = random.Random(5)
    strict_model = replace(
        remarks, checks=[in_range("gl_id", high=9, severity=WARN), *remarks.checks]
    )
    for batch_day, table in enumerate([remarks] * 3 + [strict_model] * 3, start=1):
        choices = {
            "op": "ccd",
            "description": [None, "x"],
            "well_id": [None, "a", "b", "c"],
        }
        lines = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(12)
        ]
        lines = [
            line | {"gl_id": n} for line, n in zip(lines, rng.sample(range(20), 12))
        ]
        sources.land(LEDGER_LINES, *lines, synced_at=day(batch_day))
        well = dict(record_id="abc"[batch_day % 3], is_deleted=batch_day > 3)
        sources.land(WELL_RECORDS, well, kind="accounting", synced_at=day(batch_day))
        warehouse = store(
            spark, sources.path, output_dir, [table], compact_after_loads=4
        )
        version = warehouse.table(table).current()
        assert get_check_results(version) == run_data_tests(
            warehouse, table, sources.evaluate(table)
        )
    assert len(version.changes) == 1

    sources.land(LEDGER_LINES, dict(gl_id=3, description="one;two", synced_at=day(9)))
    with pytest.raises(BuildError, match=r"unique_key \(1\)"):
        publish(spark, sources.path, output_dir, strict_model)
    assert warehouse.table(strict_model).current() == version


def test_unpartitioned_feed_reads_only_new_files(spark, sources, output_dir):
    def run_load(**settings):
        return to_sorted_tuples(
            publish(spark, sources.path, output_dir, remarks, **settings),
            "gl_id",
            "description",
        )

    def land_file(mtime_offset_days, *lines, synced):
        """Land a file with a shifted mtime and return a context manager that makes earlier files unreadable."""
        existing_files = list_feed_files(LEDGER_LINES, sources)
        sources.land(LEDGER_LINES, *lines, synced_at=day(synced))
        [new_file] = set(list_feed_files(LEDGER_LINES, sources)) - set(existing_files)
        os.utime(new_file, (0, time.time() + mtime_offset_days * 86_400))
        return unreadable(existing_files)

    land_file(0, dict(gl_id=1, description="old"), dict(gl_id=2), synced=5)
    run_load()
    with land_file(0, dict(gl_id=3), dict(gl_id=4), synced=5):
        assert run_load() == [(1, "old"), (2, None), (3, None), (4, None)]
    with land_file(
        4, dict(gl_id=1, description="new"), dict(gl_id=2, op="d"), synced=9
    ):
        assert run_load() == [(1, "new"), (3, None), (4, None)]
        land_file(5, dict(gl_id=1, description="late"), dict(gl_id=5), synced=8)
        assert run_load(lookback_hours=48) == [
            (1, "new"),
            (3, None),
            (4, None),
            (5, None),
        ]
    # A file copied into the feed keeps its original modification time.
    with land_file(-30, dict(gl_id=6), synced=10):
        loaded_rows = run_load()
    assert (
        loaded_rows
        == to_sorted_tuples(sources.evaluate(remarks), "gl_id", "description")
        and len(loaded_rows) == 5
    )


def test_staged_table_backfills_kinds_on_first_use(spark, sources, output_dir):
    def load_ids(*kinds):
        records = DRILLING_RECORDS.staged(*kinds)
        copy_model = Model(
            "copy", lambda df: df.select("idrec"), [records], key=["idrec"]
        )
        return [
            idrec
            for (idrec,) in to_sorted_tuples(
                store(spark, sources.path, output_dir, [copy_model], [records]).frame(
                    copy_model
                )
            )
        ]

    sources.land(
        DRILLING_RECORDS, dict(idrec="r1", kind="rig"), dict(idrec="z1", kind="zone")
    )
    sources.land(DRILLING_RECORDS, dict(idrec="j1", kind="job", synced_at=day(9)))
    assert (load_ids("job"), load_ids("job", "rig")) == (["j1"], ["j1", "r1"])
    sources.land(DRILLING_RECORDS, dict(idrec="r2", kind="rig", synced_at=day(2)))
    assert (load_ids("job"), load_ids("rig"), load_ids()) == (
        ["j1"],
        ["r1", "r2"],
        ["j1", "r1", "r2", "z1"],
    )


def test_rows_staged_by_run_with_more_kinds_are_not_treated_as_late(
    spark, sources, output_dir
):
    def stage_kinds(*kinds):
        store(
            spark,
            sources.path,
            output_dir,
            [staged_table(DRILLING_RECORDS.staged(*kinds))],
        )
        return count_written_rows(output_dir)

    sources.land(DRILLING_RECORDS, dict(idrec="j1", kind="job"))
    stage_kinds("job")
    sources.land(
        DRILLING_RECORDS,
        *(dict(idrec=f"j{n}", synced_at=day(n)) for n in range(2, 9)),
        kind="job",
    )
    n_written_before = stage_kinds("job", "rig")
    # Only the row exactly at the watermark is reprocessed.
    assert stage_kinds("job") - n_written_before == 1


def test_production_daily_reads_only_affected_staged_partitions(
    spark, sources, output_dir
):
    sources.land(
        WELL_RECORDS, dict(record_id="u", kind="production", record_type="pvunitcomp")
    )
    allocations = [
        dict(idrec=f"{month}{suffix}", dttm=datetime(2024, month, 9))
        for month in range(1, 13)
        for suffix in "ab"
    ]
    sources.land(ALLOCATIONS, *allocations, idrecunit="u")
    store(spark, sources.path, output_dir, [production_daily], [ALLOCATIONS])
    processed_files = list_feed_files(ALLOCATIONS, sources)
    sources.land(
        ALLOCATIONS,
        dict(idrec="1a", idrecunit="u", dttm=datetime(2024, 2, 9), synced_at=day(2)),
    )
    store(spark, sources.path, output_dir, [staged_table(ALLOCATIONS.staged())])

    staged_files = Path(output_dir, "staged/allocations").glob(
        "data/*/part=*/*.parquet"
    )
    with unreadable(
        [
            *processed_files,
            *(file for file in staged_files if file.parent.name > "part=2024-02-01"),
        ]
    ):
        store(spark, sources.path, output_dir, [production_daily], [ALLOCATIONS])
    table = StoredTable(spark, f"{output_dir}/production_daily")
    assert to_sorted_tuples(table.read_changes(table.current()), "idrec") == [
        ("1a",),
        ("1b",),
    ]
    assert_same_rows(table.read(), run_sql(sources.path, "production_daily"))
