"""Tests that loads affecting a large fraction of a table avoid redundant work."""

import pytest
from pyspark.sql.functions import udf

from pumpjack.marts.ledger.sources import COMPANIES, LEDGER
from pumpjack.operators.checks import differing_rows, expression
from pumpjack.operators.joins import lookup
from pumpjack.plans.audit import run_data_tests, get_check_results
from pumpjack.plans.model import ForeignKey, Incremental, model
from pumpjack.plans.run import store
from pumpjack.plans.validation import refresh_validation
from pumpjack.sources.tables import LEDGER_LINES, LEDGER_MASTERS
from pumpjack.storage.layout import Layout
from pumpjack.storage.scratch import Scratch
from tests.support import configured, frame, rows_moved, to_sorted_tuples

N_ROWS = 3000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("pumpjack.storage.keys.MAX_BROADCAST_KEYS", 100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@model(
    LEDGER,
    COMPANIES,
    key=["gl_id"],
    checks=[
        expression("is_coded", "code is not null", "warn"),
        ForeignKey("company_id", COMPANIES),
    ],
    incremental=Incremental(LEDGER, lookups={COMPANIES: ["company_id"]}),
)
def coded_lines(lines, companies):
    return lookup(lines, companies, {"company_id": "master_id"}, ["code"]).select(
        "gl_id", "company_id", "code"
    )


@pytest.fixture
def reissued(spark, sources, output_dir):
    """Store a table, then land a new version of every row, a third of them referencing an unknown company."""
    sources.land(
        LEDGER_MASTERS,
        dict(master_id=1, code="one"),
        dict(master_id=2, code="two"),
        kind="company",
    )
    sources.land(
        LEDGER_LINES,
        *(dict(gl_id=n, company_id=n % 2) for n in range(N_ROWS)),
        synced_at="2024-01-01"
    )
    store(spark, sources.path, output_dir, [coded_lines])
    sources.land(
        LEDGER_LINES, *(dict(gl_id=n, company_id=n % 3) for n in range(N_ROWS))
    )


def test_load_larger_than_lookup_tables_does_not_materialize_facts(
    spark, sources, output_dir, reissued, monkeypatch
):
    materialized_columns = []
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_columns.extend(df.columns)
        or original_keep(scratch, df),
    )
    loaded_df = store(spark, sources.path, output_dir, [coded_lines]).frame(coded_lines)
    assert to_sorted_tuples(loaded_df.where("gl_id < 3"), "gl_id", "code") == [
        (0, None),
        (1, "one"),
        (2, "two"),
    ]
    assert "voucher_id" not in materialized_columns


def test_large_merge_checks_read_replaced_rows_once(
    spark, sources, output_dir, reissued
):
    with rows_moved(spark) as row_counts:
        warehouse = store(spark, sources.path, output_dir, [coded_lines])
    results = get_check_results(warehouse.table(coded_lines).published())
    assert results == run_data_tests(
        warehouse, coded_lines, warehouse.frame(coded_lines)
    )
    assert [result.failures for result in results] == [0, N_ROWS // 3, N_ROWS // 3]
    assert row_counts["read"] < 13 * N_ROWS


def test_validation_computes_each_row_once_per_build(spark, sources, output_dir):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda day: call_count.add(1) or day, "date")

    @model(
        LEDGER,
        key=["gl_id"],
        layout=Layout(period_of="day"),
        incremental=Incremental(LEDGER),
    )
    def dated(lines):
        return lines.select("gl_id", counting_udf("journal_date").alias("day"))

    early_rows = (dict(gl_id=n, synced_at="2023-01-01") for n in range(2, N_ROWS))
    later_rows = dict(gl_id=0, synced_at="2023-06-01"), dict(
        gl_id=1, synced_at="2025-06-01"
    )
    sources.land(LEDGER_LINES, *early_rows, *later_rows, journal_date="2023-01-01")
    assert to_sorted_tuples(
        refresh_validation(spark, sources.path, output_dir, [dated])
    ) == [("dated", N_ROWS, N_ROWS, 0)]
    assert call_count.value < 2.5 * N_ROWS


def test_differing_rows_matches_null_keys_and_distinguishes_missing_from_all_null_rows(
    spark,
):
    schema = "well string, day int, oil double"
    expected_df = frame(
        spark, schema, (None, None, None), (None, 1, 1.0), ("a", None, 2.0)
    )
    actual_df = frame(spark, schema, (None, 1, 1.0), ("a", None, 3.0), ("", 0, None))
    assert set(
        map(tuple, differing_rows(expected_df, actual_df, ["well", "day"]).collect())
    ) == {
        (None, None, (None, None, None), None),
        ("a", None, ("a", None, 2.0), ("a", None, 3.0)),
        ("", 0, None, ("", 0, None)),
    }
