"""Tests for multi-table jobs: dependency order, data tests, failure handling and resuming runs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit

from pumpjack.cli import main
from pumpjack.marts.drilling.queries import drilling_jobs
from pumpjack.operators.checks import WARN, not_null
from pumpjack.plans import extracts, jobs, relationships, validation, value_tests
from pumpjack.plans.build import Build, BuildError
from pumpjack.plans.catalog import JOBS
from pumpjack.plans.model import ForeignKey, Incremental, Model, model
from pumpjack.plans.nightly import nightly_build, resolve_job_tables
from pumpjack.plans.warehouse import Warehouse
from pumpjack.sources.tables import (
    DRILLING_RECORDS,
    LEDGER_LINES,
    LEDGER_MASTERS,
    STATEMENT_SHEET,
    UNIT_ENTRIES,
    WELL_RECORDS,
)
from pumpjack.storage.scratch import Scratch
from pumpjack.storage.table import StoredTable, read_table
from tests.support import (
    assert_same_rows,
    run_selected_cases,
    run_sql,
    to_sorted_tuples,
)

LEDGER = LEDGER_LINES.staged()

ENTRY_POINTS = {
    entry_point.__name__: entry_point
    for entry_point in [
        validation.refresh_validation,
        jobs.finance_marts_build,
        jobs.production_marts_build,
        jobs.drilling_marts_build,
        jobs.planning_marts_build,
        jobs.field_marts_build,
        jobs.well_master_build,
        jobs.well_facts_build,
        jobs.subledger_marts_build,
        extracts.app_extracts_publish,
        value_tests.mart_value_tests,
    ]
}


@model(LEDGER, key=["voucher_id"])
def vouchers(lines):
    return lines.select("voucher_id")


@model(vouchers, key=["vouchers"])
def voucher_count(rows):
    return rows.agg(count("*").alias("vouchers"))


@model(
    LEDGER,
    key=["gl_id"],
    checks=[
        not_null("description", WARN),
        ForeignKey("company_id", LEDGER_MASTERS.staged()),
    ],
)
def notes(lines):
    return lines.select("gl_id", "company_id", "description")


def get_version_number(spark, output_dir, table_name):
    version = StoredTable(spark, f"{output_dir}/{table_name}").current()
    return version and version.number


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    return run_selected_cases(
        request,
        "name",
        lambda name: assert_same_rows(
            ENTRY_POINTS[name](spark, source_dir), run_sql(source_dir, name)
        ),
    )


@pytest.mark.parametrize("name", ENTRY_POINTS)
def test_job_summary_matches_crosscheck_sql(comparisons, name):
    comparisons[name].result()


def test_selected_job_includes_upstream_dependencies():
    names = [table.name for table in resolve_job_tables(["scorecard"])]
    lineage = [
        "statement_map",
        "chart_of_accounts",
        "ledger_details",
        "operating_statement_lines",
        "well_scorecard",
    ]
    assert [name for name in names if name in lineage] == lineage
    assert "golden_wells" in names and "price_curve" not in names
    with pytest.raises(ValueError, match="unknown jobs"):
        resolve_job_tables(["payroll"])


def test_failed_check_keeps_previous_version_and_skips_only_downstream_tables(
    spark, sources, output_dir, monkeypatch
):
    monkeypatch.setitem(JOBS, "toy", [vouchers, voucher_count, notes])
    sources.land(LEDGER_LINES, dict(gl_id=1, voucher_id=7, company_id=9))
    nightly_build(spark, sources.path, output_dir, ["toy"])

    sources.land(LEDGER_LINES, dict(gl_id=2, voucher_id=7))
    with pytest.raises(
        BuildError,
        match="vouchers failed its tests: unique_key .* skipped: voucher_count",
    ):
        nightly_build(spark, sources.path, output_dir, ["toy"])
    assert [
        get_version_number(spark, output_dir, table.name) for table in JOBS["toy"]
    ] == [1, 1, 2]
    failures_df = read_table(spark, f"{output_dir}/test_results").where("failures > 0")
    assert to_sorted_tuples(
        failures_df, "table_name", "rule", "severity", "failures"
    ) == [
        ("notes", "company_id_exists", "warn", 1),
        ("notes", "description_not_null", "warn", 2),
        ("vouchers", "unique_key", "error", 1),
    ]


def test_failed_run_resumes_unless_sources_changed(
    spark, sources, output_dir, monkeypatch
):
    pending_errors = [RuntimeError("cluster lost")] * 2

    def count_vouchers(rows):
        if pending_errors:
            raise pending_errors.pop()
        return voucher_count(rows)

    monkeypatch.setitem(
        JOBS,
        "toy",
        [vouchers, Model("flaky", count_vouchers, [vouchers], key=["vouchers"])],
    )
    for attempt in (1, 2):
        sources.land(LEDGER_LINES, dict(gl_id=attempt, voucher_id=attempt))
        with pytest.raises(BuildError):
            nightly_build(spark, sources.path, output_dir, ["toy"])
        assert get_version_number(spark, output_dir, "vouchers") == attempt

    nightly_build(spark, sources.path, output_dir, ["toy"])
    assert get_version_number(spark, output_dir, "vouchers") == 2
    assert to_sorted_tuples(read_table(spark, f"{output_dir}/flaky")) == [(2,)]
    nightly_build(spark, sources.path, output_dir, ["toy"])
    assert get_version_number(spark, output_dir, "vouchers") == 3


def test_shared_input_is_computed_once(spark, sources, output_dir):
    shared_model = Model(
        "stamped",
        lambda lines: lines.selectExpr("gl_id", "now() as at"),
        [LEDGER],
        shared=True,
    )
    first = Model("first", lambda rows: rows, [shared_model], key=["gl_id"])
    second = Model(
        "second", lambda rows: rows, [shared_model], key=["gl_id"], after=[first]
    )
    sources.land(LEDGER_LINES, dict(gl_id=1))
    warehouse = Warehouse(spark, sources.path, output_dir)
    Build(warehouse, [first, second]).run()
    assert to_sorted_tuples(warehouse.frame(first)) == to_sorted_tuples(
        warehouse.frame(second)
    )


def test_finance_build_without_new_data_does_not_rewrite_ledger_lines(
    spark, sources, output_dir, monkeypatch
):
    sources.land(LEDGER_MASTERS, dict(master_id=1, kind="account", code="701 / 1"))
    sources.land(
        STATEMENT_SHEET,
        dict(sheet_row=1, account="701 / 1", report_header="OIL REVENUE"),
    )
    sources.land(
        LEDGER_LINES,
        *(dict(gl_id=n, account_id=1, is_posted=True, voucher_id=7) for n in range(50)),
    )
    jobs.finance_marts_build(spark, sources.path, output_dir)
    assert (
        to_sorted_tuples(
            read_table(spark, f"{output_dir}/staged/ledger_lines"), "voucher_id"
        )
        == [(7,)] * 50
    )

    scratch_columns, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, rows: scratch_columns.extend(rows.columns)
        or original_keep(scratch, rows),
    )
    jobs.finance_marts_build(spark, sources.path, output_dir)
    incremental_tables = [
        "staged/ledger_lines",
        "ledger_details",
        "operating_statement_lines",
    ]
    assert "gl_id" not in scratch_columns and [
        get_version_number(spark, output_dir, name) for name in incremental_tables
    ] == [1, 1, 1]


def test_relationship_tests_run_against_stored_marts(spark, sources, output_dir):
    well = dict(record_id="w", kind="drilling", eid="100001")
    sources.land(WELL_RECORDS, well)
    sources.land(
        DRILLING_RECORDS,
        dict(idrec="j", kind="job", well_id="w"),
        *(
            dict(idrec=f"n{n}", kind="npt", job_id=job_id)
            for n, job_id in enumerate(["j", "lost", "lost", None])
        ),
    )
    drilling_jobs(spark, sources.path, output_dir)
    sources.land(WELL_RECORDS, well, is_deleted=True, synced_at="2025-02-01")

    results_df = relationships.mart_relationship_tests(spark, sources.path, output_dir)
    assert results_df.count() == 26
    assert to_sorted_tuples(results_df.where("status != 'pass'")) == [
        ("drilling_jobs", "eid", "golden_wells", 0, 1, 1, 1, "error", "error"),
        (
            "npt_and_safety_events",
            "job_id",
            "drilling_jobs",
            1,
            3,
            2,
            1,
            "warn",
            "warn",
        ),
    ]
    failures_df = read_table(spark, f"{output_dir}/relationship_failures")
    assert to_sorted_tuples(failures_df, "row_key") == [
        ('{"idrec":"n1"}',),
        ('{"idrec":"n2"}',),
        ('{"job_id":"j"}',),
    ]


def test_value_tests_report_all_results_for_stored_marts(spark, sources, output_dir):
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, company_id=-1, description="a"),
        dict(gl_id=2, company_id=-1),
    )
    Build(Warehouse(spark, sources.path, output_dir), [notes]).run()
    sources.land(
        LEDGER_LINES, dict(gl_id=1), dict(gl_id=2), op="d", synced_at="2025-02-01"
    )
    tests = [
        value_tests.not_null(notes, "description"),
        value_tests.accepted_values(notes, "description", ["A"], WARN),
        value_tests.not_negative(notes, "company_id", among="gl_id = 2"),
        value_tests.not_null(vouchers, "voucher_id"),
    ]
    results_df = value_tests.mart_value_tests(spark, sources.path, output_dir, tests)
    assert (
        to_sorted_tuples(results_df)
        == to_sorted_tuples(read_table(spark, f"{output_dir}/value_test_results"))
        == [
            ("notes", "company_id", "not_negative", 1, 1, "error", "error"),
            ("notes", "description", "accepted_values", 2, 1, "warn", "warn"),
            ("notes", "description", "not_null", 2, 1, "error", "error"),
            ("vouchers", "voucher_id", "not_null", 0, 0, "error", "pass"),
        ]
    )


def test_validation_detects_model_that_cannot_load_incrementally(
    spark, sources, output_dir
):
    @model(LEDGER, key=["gl_id"], incremental=Incremental(LEDGER))
    def numbered(lines):
        return lines.selectExpr(
            "gl_id", "row_number() over (order by gl_id) as position"
        )

    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, synced_at="2023-01-01"),
        dict(gl_id=2, synced_at="2024-06-01"),
    )
    results_df = validation.refresh_validation(
        spark, sources.path, output_dir, [numbered]
    )
    assert to_sorted_tuples(results_df) == [("numbered", 2, 2, 1)]
    [diff_path] = Path(output_dir).glob("*/differences/numbered")
    assert to_sorted_tuples(
        read_table(spark, str(diff_path)),
        "gl_id",
        "expected.position",
        "actual.position",
    ) == [(2, 2, 1)]


def test_kind_with_only_deleted_records_gets_empty_extract(spark, sources, output_dir):
    sources.land(
        UNIT_ENTRIES,
        dict(idrec="a", kind="tank / old", is_deleted=True),
        dict(idrec="b", kind="gas: 100%"),
    )
    summary_df = extracts.app_extracts_publish(spark, sources.path, output_dir)
    assert to_sorted_tuples(summary_df, "kind", "raw_rows", "row_count") == [
        ("gas: 100%", 1, 1),
        ("tank / old", 1, 0),
    ]
    table = StoredTable(spark, f"{output_dir}/extracts/unit_entries")
    assert table.current().folders.keys() == {"gas: 100%", "tank / old"}
    assert "is_deleted" not in table.read().columns


def test_cli_build_with_settings_and_full_refresh(
    spark, sources, output_dir, tmp_path, monkeypatch, capsys
):
    @model(LEDGER, key=["gl_id"], incremental=Incremental(LEDGER))
    def stamped(lines, *, as_of, own_operator):
        return lines.select("gl_id", lit(f"{own_operator} {as_of}").alias("stamp"))

    monkeypatch.setitem(JOBS, "toy", [stamped])
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('own_operator = "ACME"')
    command = [
        "build",
        "toy",
        "--source",
        sources.path,
        "--output",
        output_dir,
        "--as-of",
        "2026-02-03",
    ]
    command += ["--settings", str(settings_path)]
    sources.land(LEDGER_LINES, dict(gl_id=1))
    main(command)
    sources.land(LEDGER_LINES, dict(gl_id=2, synced_at="2020-01-01"))
    main([*command, "--full-refresh"])
    assert to_sorted_tuples(read_table(spark, f"{output_dir}/stamped")) == [
        (1, "ACME 2026-02-03"),
        (2, "ACME 2026-02-03"),
    ]
    assert "stamped" in capsys.readouterr().out


def test_every_stored_table_has_key_and_description(capsys):
    assert all(
        table.key and table.purpose for tables in JOBS.values() for table in tables
    )
    main(["list"])
    assert "ledger_details [merged; key: gl_id]" in capsys.readouterr().out
