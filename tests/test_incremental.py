"""Tests that incremental loads match a full rebuild, regardless of what changed between runs."""

import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pumpjack.marts.drilling.activity import drilling_costs
from pumpjack.marts.ledger.queries import ledger_details
from pumpjack.marts.production.readings import meter_readings
from pumpjack.marts.production.volumes import production_daily
from pumpjack.plans.audit import run_data_tests, get_check_results
from pumpjack.plans.build import Build
from pumpjack.plans.model import Incremental, Origin, model
from pumpjack.plans.run import run_incremental_loads, publish, store
from pumpjack.plans.staging import get_required_change_feeds, staged_table
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.tables import (
    ALLOCATIONS,
    DRILLING_RECORDS,
    LEDGER_LINES,
    LEDGER_MASTERS,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from pumpjack.storage import keys
from pumpjack.storage.layout import Layout
from pumpjack.storage.table import StoredTable
from tests.support import (
    ALL_FEEDS,
    MODELS,
    arrow_table,
    assert_same_rows,
    count_written_rows,
    run_sql,
    to_sorted_tuples,
)

LEDGER = LEDGER_LINES.staged()


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@model(LEDGER, key=["gl_id"], incremental=Incremental(LEDGER))
def descriptions(lines):
    return lines.select("gl_id", "description")


@pytest.mark.parametrize("is_staged", [False, True])
def test_incremental_tables_apply_changes_from_all_feeds(
    spark, data_dir, sources, output_dir, is_staged
):
    """Load the change feeds in two batches so wells, headers and parents change after their facts are loaded."""
    tables = [
        table
        for table in MODELS.values()
        if table.incremental and table.incremental.update_columns is None
    ]

    def load():
        warehouse = Warehouse(
            spark,
            sources.path,
            output_dir,
            staged_feeds=get_required_change_feeds(tables * is_staged),
        )
        Build(warehouse, tables).run()
        return warehouse

    samples = {
        feed: pq.read_table(feed.path(str(data_dir / "sf0.01"))) for feed in ALL_FEEDS
    }
    in_first_batch = pc.field("synced_at") < datetime(2024, 6, 1)
    for feed, rows in samples.items():
        sources.land_table(feed, rows.filter(in_first_batch) if feed.marker else rows)
    load()
    for feed, rows in samples.items():
        if feed.marker:
            sources.land_table(feed, rows.filter(~in_first_batch))
    warehouse = load()

    for table in tables:
        assert warehouse.table(table).current().number == 2
        assert_same_rows(
            warehouse.frame(table), run_sql(data_dir / "sf0.01", table.name)
        )


def test_rerun_is_noop_but_late_row_at_watermark_is_loaded(spark, sources, output_dir):
    table = StoredTable(spark, f"{output_dir}/descriptions")
    sources.land(
        LEDGER_LINES, dict(gl_id=1), dict(gl_id=2, synced_at=datetime(2025, 6, 9))
    )
    run_incremental_loads(spark, sources.path, output_dir, descriptions)
    initial_version = table.current()
    run_incremental_loads(spark, sources.path, output_dir, descriptions)
    assert table.current() == initial_version

    sources.land(LEDGER_LINES, dict(gl_id=3, synced_at=datetime(2025, 6, 9)))
    assert (
        run_incremental_loads(spark, sources.path, output_dir, descriptions).count()
        == 3
    )


def test_late_file_is_loaded_without_overriding_newer_updates_or_deletes(
    spark, sources, output_dir
):
    def load():
        return to_sorted_tuples(publish(spark, sources.path, output_dir, descriptions))

    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, description="new"),
        dict(gl_id=2, op="d"),
        synced_at=day(9),
    )
    sources.land(LEDGER_LINES, dict(gl_id=3), dict(gl_id=4), description="old")
    load()
    late_rows = [
        dict(gl_id=gl_id, op="d" if gl_id == 4 else "u") for gl_id in range(1, 6)
    ]
    sources.land(LEDGER_LINES, *late_rows, description="late", synced_at=day(8))
    assert load() == load() == [(1, "new"), (3, "late"), (5, "late")]
    assert StoredTable(spark, f"{output_dir}/descriptions").current().number == 2


def test_rows_before_watermark_require_lookback_after_source_file_is_deleted(
    spark, sources, output_dir, caplog
):
    def load(**settings):
        return to_sorted_tuples(
            publish(spark, sources.path, output_dir, descriptions, **settings)
        )

    [source_file] = Path(LEDGER_LINES.path(sources.path)).iterdir()
    sources.land(LEDGER_LINES, dict(gl_id=1, synced_at=day(9), description="new"))
    load()
    source_file.unlink()
    load()
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, description="old"),
        dict(gl_id=2, description="late"),
        synced_at=day(8),
    )
    assert load() == [(1, "new")] and "behind its mark" in caplog.text
    assert load(lookback_hours=24) == [(1, "new"), (2, "late")]


def test_out_of_order_files_match_full_rebuild_rows_and_check_results(
    spark, data_dir, sources, output_dir
):
    """Randomly split each feed into two files so facts, reports, jobs, meters and wells all have late-arriving rows."""
    tables = [drilling_costs, production_daily, meter_readings]
    rng = random.Random(0)
    staged_feeds = get_required_change_feeds(tables)
    samples = {
        records.feed: pq.read_table(records.feed.path(str(data_dir / "sf0.001")))
        for records in staged_feeds
    }
    batch_assignments = {
        feed: rng.choices(range(2), k=rows.num_rows) for feed, rows in samples.items()
    }
    for batch in range(2):
        for feed, rows in samples.items():
            sources.land_table(
                feed,
                rows.filter(
                    [row_batch == batch for row_batch in batch_assignments[feed]]
                ),
            )
        warehouse = store(spark, sources.path, output_dir, tables, staged_feeds)

    for table in tables:
        assert warehouse.table(table).current().changes
        assert_same_rows(
            warehouse.frame(table), run_sql(data_dir / "sf0.001", table.name)
        )
    stored_results = get_check_results(warehouse.table(drilling_costs).current())
    assert stored_results == run_data_tests(
        warehouse, drilling_costs, warehouse.frame(drilling_costs)
    )


def test_date_partitioned_feed_prunes_partitions_before_watermark(
    spark, tmp_path, output_dir
):
    def write_partition(day_of_month):
        partition_dir = Path(
            LEDGER_LINES.path(str(tmp_path)), f"synced_on=2025-01-0{day_of_month}"
        )
        partition_dir.mkdir(parents=True)
        rows = arrow_table(
            LEDGER_LINES.schema,
            [dict(gl_id=day_of_month, op="c", synced_at=day(day_of_month))],
        )
        pq.write_table(rows, partition_dir / "rows.parquet")
        return partition_dir / "rows.parquet"

    first_day_file = write_partition(1)
    _ = write_partition(2)
    publish(spark, str(tmp_path), output_dir, descriptions)
    first_day_file.write_text("made-up damage that would fail any scan of this file")
    write_partition(3)
    assert publish(spark, str(tmp_path), output_dir, descriptions).count() == 3


def test_partition_grain_is_unchanged_until_full_refresh(spark, sources, output_dir):
    yearly = replace(
        descriptions,
        transform=lambda lines: lines,
        layout=Layout(period_of="journal_date"),
    )
    monthly = replace(yearly, layout=Layout(period_of="journal_date", grain="month"))
    sources.land(LEDGER_LINES, dict(gl_id=1, journal_date="2024-03-09"))
    table = store(spark, sources.path, output_dir, [yearly]).table(yearly)
    store(
        spark,
        sources.path,
        output_dir,
        [replace(monthly, incremental=Incremental(LEDGER, revision=2))],
    )
    assert (table.current().number, list(table.current().folders)) == (
        2,
        ["2024-01-01"],
    )
    Build(
        Warehouse(spark, sources.path, output_dir), [monthly], full_refresh=True
    ).run()
    assert list(table.current().folders) == ["2024-03-01"]


def test_updates_across_all_partitions_write_only_changed_rows(
    spark, sources, output_dir
):
    lines = [
        dict(gl_id=n, journal_date=date(2023 + n // 12 % 2, n % 12 + 1, 9))
        for n in range(2400)
    ]
    sources.land(LEDGER_LINES, *lines, dict(gl_id=-1, synced_at=datetime(2025, 6, 9)))
    ledger_details(spark, sources.path, output_dir)
    rows_written_before = count_written_rows(output_dir)
    sources.land(
        LEDGER_LINES, *lines[:24], description="edited", synced_at=datetime(2025, 6, 10)
    )
    loaded_df = ledger_details(spark, sources.path, output_dir)
    assert to_sorted_tuples(loaded_df.groupBy("description").count()) == [
        ("No Description", 2377),
        ("edited", 24),
    ]
    # Each updated row is written twice: once to the staged ledger and once to ledger_details.
    assert count_written_rows(output_dir) - rows_written_before == 2 * 24


def test_backfill_batches_are_based_on_as_of_date(spark, sources, output_dir):
    sources.land(
        LEDGER_LINES,
        *(dict(gl_id=month, synced_at=datetime(2026, month, 9)) for month in (1, 2, 3)),
    )
    ledger_details(spark, sources.path, output_dir, as_of=date(2026, 4, 1))
    assert (
        len(StoredTable(spark, f"{output_dir}/ledger_details").current().changes) == 2
    )


def test_model_logic_change_triggers_backfill(spark, sources, output_dir):
    def with_docstring(lines):
        """Apply the same logic as `descriptions`; a docstring alone must not trigger a backfill."""
        return lines.select("gl_id", "description")

    def with_uppercase(lines):
        return lines.selectExpr("gl_id", "upper(description) as description")

    def with_extra_column(lines):
        return lines.selectExpr("gl_id", "description", "length(description) as size")

    sources.land(
        LEDGER_LINES, dict(gl_id=1, description="old"), dict(gl_id=2, synced_at=day(2))
    )
    table = store(spark, sources.path, output_dir, [descriptions]).table(descriptions)
    for transform, version, first_row in [
        (with_docstring, 1, (1, "old")),
        (with_uppercase, 2, (1, "OLD")),
        (with_extra_column, 3, (1, "old", 3)),
    ]:
        loaded_df = publish(
            spark, sources.path, output_dir, replace(descriptions, transform=transform)
        )
        assert (table.current().number, to_sorted_tuples(loaded_df)[0]) == (
            version,
            first_row,
        )


@pytest.mark.parametrize("is_compacted", [False, True])
def test_well_and_date_updates_do_not_require_raw_history(
    spark, sources, output_dir, is_compacted
):
    unit = dict(
        record_id="u",
        kind="production",
        record_type="pvunitcomp",
        sub_type="Oil Well",
        status="ACTIVE",
    )
    sources.land(WELL_RECORDS, unit)
    sources.land(
        ALLOCATIONS,
        dict(idrec="second", dttm=day(1), synced_at=day(2)),
        dict(idrec="moved", dttm=day(1), synced_at=day(3)),
        dict(idrec="latest", dttm=day(2), synced_at=datetime(2025, 6, 9)),
        idrecunit="u",
    )
    run_incremental_loads(spark, sources.path, output_dir, production_daily)
    if is_compacted:
        staged_allocations = StoredTable(spark, f"{output_dir}/staged/allocations")
        run_incremental_loads(
            spark, sources.path, output_dir, production_daily, lookback_hours=1
        )
        staged_allocations.compact()
        assert (
            staged_allocations.current().number,
            staged_allocations.current().changes,
        ) == (3, [])
    for source_file in Path(ALLOCATIONS.path(sources.path)).iterdir():
        pq.write_table(arrow_table(ALLOCATIONS.schema, []), source_file)

    sources.land(
        ALLOCATIONS,
        dict(
            idrec="moved", idrecunit="u", dttm=day(3), synced_at=datetime(2025, 6, 10)
        ),
    )
    expected = [
        ("2025-01-01", "second"),
        ("2025-01-02", "latest"),
        ("2025-01-03", "moved"),
    ]
    assert (
        to_sorted_tuples(
            run_incremental_loads(spark, sources.path, output_dir, production_daily),
            "production_date",
            "idrec",
        )
        == expected
    )
    sources.land(WELL_RECORDS, unit, eid="100001", synced_at=day(9))
    assert (
        to_sorted_tuples(
            run_incremental_loads(spark, sources.path, output_dir, production_daily),
            "eid",
        )
        == [("100001",)] * 3
    )


def test_date_update_staged_and_compacted_by_another_run_leaves_no_stale_row(
    spark, sources, output_dir
):
    sources.land(
        WELL_RECORDS, dict(record_id="u", kind="production", record_type="pvunitcomp")
    )
    sources.land(ALLOCATIONS, dict(idrec="moved", idrecunit="u", dttm=day(1)))
    store(spark, sources.path, output_dir, [production_daily], [ALLOCATIONS])
    for source_file in Path(ALLOCATIONS.path(sources.path)).iterdir():
        pq.write_table(arrow_table(ALLOCATIONS.schema, []), source_file)

    sources.land(
        ALLOCATIONS, dict(idrec="moved", idrecunit="u", dttm=day(3), synced_at=day(9))
    )
    staging_model = staged_table(ALLOCATIONS.staged())
    store(spark, sources.path, output_dir, [staging_model]).table(
        staging_model
    ).compact()
    loaded_df = store(
        spark, sources.path, output_dir, [production_daily], [ALLOCATIONS]
    ).frame(production_daily)
    assert to_sorted_tuples(loaded_df, "production_date", "idrec") == [
        ("2025-01-03", "moved")
    ]


def test_watermark_is_tracked_per_meter_type(spark, sources, output_dir):
    sources.land(UNIT_ENTRIES, dict(idrec="m", kind="meter"))
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="a", kind="gas", synced_at=day(20)),
        dict(idrec="b", kind="liquid", synced_at=day(2)),
        idrecparent="m",
    )
    publish(spark, sources.path, output_dir, meter_readings)
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="c", kind="liquid"),
        dict(idrec="d", kind="gas_pd"),
        idrecparent="m",
        synced_at=day(3),
    )
    assert publish(spark, sources.path, output_dir, meter_readings).count() == 4


def test_deduplication_falls_back_when_latest_record_is_deleted_or_changes_date(
    spark, sources, output_dir, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    sources.land(
        WELL_RECORDS, dict(record_id="u", kind="production", record_type="pvunitcomp")
    )
    sources.land(
        ALLOCATIONS,
        dict(idrec="second", dttm=day(1), synced_at=day(2)),
        dict(idrec="left", dttm=day(1), synced_at=day(3)),
        dict(idrec="left", dttm=day(7), synced_at=day(4)),
        dict(idrec="deleted", dttm=day(1), synced_at=day(5)),
        dict(idrec="moved", dttm=day(2), synced_at=day(6)),
        idrecunit="u",
    )
    publish(spark, sources.path, output_dir, production_daily)
    sources.land(
        ALLOCATIONS,
        dict(idrec="deleted", is_deleted=True),
        dict(idrec="moved", idrecunit="u", dttm=day(3)),
        synced_at=day(9),
    )
    assert to_sorted_tuples(
        publish(spark, sources.path, output_dir, production_daily),
        "production_date",
        "idrec",
    ) == [("2025-01-01", "second"), ("2025-01-03", "moved"), ("2025-01-07", "left")]


def test_report_and_job_changes_propagate_to_cost_lines(spark, sources, output_dir):
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="j", kind="job", category="Drilling"),
        dict(idrec="r1", kind="report", job_id="j"),
        dict(idrec="r2", kind="report", job_id="j"),
        dict(idrec="c1", kind="cost", parent_id="r1"),
        dict(idrec="c2", kind="cost", parent_id="r2"),
        dict(idrec="c3", kind="cost", synced_at=day(2)),
    )
    run_incremental_loads(
        spark, sources.path, output_dir, drilling_costs, with_parents=True
    )
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="j", kind="job", category="Workover"),
        dict(idrec="r2", kind="report", is_deleted=True),
        synced_at=day(5),
    )
    assert to_sorted_tuples(
        publish(spark, sources.path, output_dir, drilling_costs),
        "idrec",
        "job_category",
        "changed_at",
    ) == [
        ("c1", "Workover", str(day(5))),
        ("c2", None, str(day(1))),
        ("c3", None, str(day(2))),
    ]


FORECAST = dict(
    kind="series",
    project_id="p",
    run_name="Mid Year Reserves",
    body='[{"phase": "oil", "series": [{"startDate": "2025-01-01", "volumes": [1, 2]}]}]',
)


def test_incremental_model_rejects_untracked_inputs():
    with pytest.raises(ValueError, match="would miss changes of .*ledger_masters"):
        model(LEDGER, LEDGER_MASTERS.staged(), incremental=Incremental(LEDGER))(
            lambda lines, masters: lines
        )
    with pytest.raises(ValueError, match="would miss changes of .*ledger_masters"):
        model(LEDGER, LEDGER_MASTERS.staged(), origin=Origin(LEDGER))(
            lambda lines, masters: lines
        )
