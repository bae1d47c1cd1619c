"""Tests for how streaming jobs handle late data, duplicates, deletes, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pumpjack.sources.tables import ALLOCATIONS, LEDGER_LINES
from pumpjack.storage import keys
from pumpjack.storage.table import StoredTable
from pumpjack.streaming import production
from pumpjack.streaming.ledger import LedgerReplicationJob, LoadMonitor
from tests.support import (
    configured,
    rows_moved,
    count_written_rows,
    to_sorted_tuples,
    unreadable,
)

CUBIC_METERS_PER_BBL = 0.158987294928


@pytest.fixture
def drain(spark, sources, output_dir):
    """Provide a function that starts a new job instance, processes all available input and returns its table."""

    def run_job(job_class, **options):
        job = job_class(spark, output_dir, **options)
        job.start(job.arrivals(job.feed.path(sources.path))).awaitTermination()
        return job.read()

    return run_job


def test_deletes_persist_until_newer_version_arrives(sources, drain):
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, op="d"),
        dict(gl_id=2, op=None),
        dict(gl_id=3, journal_date="2024-01-01"),
        synced_at="2025-01-05",
    )
    assert to_sorted_tuples(drain(LedgerReplicationJob), "gl_id") == [(3,)]
    sources.land(
        LEDGER_LINES,
        dict(gl_id=1, synced_at="2025-01-04"),
        dict(gl_id=2, synced_at="2025-01-06"),
        dict(gl_id=3, synced_at="2025-01-04"),
        journal_date="2024-05-05",
    )
    assert to_sorted_tuples(drain(LedgerReplicationJob), "gl_id", "journal_date") == [
        (2, "2024-05-05"),
        (3, "2024-01-01"),
    ]


def test_load_monitor_deduplicates_across_batches(sources, drain):
    change = dict(gl_id=1, synced_at="2025-03-01 10:00:00", journal_date="2025-01-29")
    sources.land(
        LEDGER_LINES,
        change,
        change,
        dict(gl_id=2, synced_at="2025-03-01 09:00:00", journal_date="2025-01-30"),
    )
    drain(LoadMonitor)
    sources.land(
        LEDGER_LINES, change, dict(gl_id=1, op="d", synced_at="2023-01-01 00:00:00")
    )
    assert to_sorted_tuples(drain(LoadMonitor)) == [
        ("2023-01-01", 1, 0, 0, 1, 0, "2023-01-01 00:00:00"),
        ("2025-03-01", 2, 2, 0, 0, 1, "2025-03-01 10:00:00"),
    ]


def test_totals_recover_from_crash_between_merge_and_rollup_refresh(
    sources, drain, monkeypatch
):
    sources.land(
        ALLOCATIONS,
        dict(idrec="moved", dttm="2024-01-31"),
        dict(idrec="deleted", dttm="2024-02-10"),
        dict(idrec="kept", dttm="2024-03-10"),
        idrecunit="u",
        volprodallocoil=CUBIC_METERS_PER_BBL,
    )
    drain(production.MonthlyProductionJob)
    sources.land(
        ALLOCATIONS,
        dict(
            idrec="moved",
            idrecunit="u",
            dttm="2024-02-01",
            volprodallocoil=2 * CUBIC_METERS_PER_BBL,
        ),
        dict(idrec="deleted", is_deleted=True),
        synced_at="2025-02-01",
    )

    def simulate_crash(*args):
        raise RuntimeError("stopped after the records were merged")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(production, "refresh_rollup", simulate_crash)
        drain(production.MonthlyProductionJob)
    assert to_sorted_tuples(drain(production.MonthlyProductionJob)) == [
        ("u", "2024-02-01", 1, 2, 0),
        ("u", "2024-03-01", 1, 1, 0),
    ]


def test_updates_across_all_months_write_only_affected_records_and_totals(
    spark, sources, drain, output_dir
):
    records = [
        dict(idrec=str(n), idrecunit=f"u{n // 120}", dttm=f"2024-{n % 12 + 1:02}-09")
        for n in range(1200)
    ]
    sources.land(ALLOCATIONS, *records)
    drain(production.MonthlyProductionJob)
    rows_before = count_written_rows(output_dir)
    sources.land(
        ALLOCATIONS,
        *records[:12],
        volprodallocoil=CUBIC_METERS_PER_BBL,
        synced_at="2025-02-01",
    )
    expected = [("u0", f"2024-{month:02}-01", 10, 1, 0) for month in range(1, 13)]
    assert (
        to_sorted_tuples(drain(production.MonthlyProductionJob).where("oil_bbl > 0"))
        == expected
    )
    assert count_written_rows(output_dir) - rows_before == 2 * 12

    for stale_synced_at in ("2024-12-01", "2025-01-15"):
        sources.land(
            ALLOCATIONS, *records[:12], is_deleted=True, synced_at=stale_synced_at
        )
        assert (
            to_sorted_tuples(
                drain(production.MonthlyProductionJob, compact_after=2).where(
                    "oil_bbl > 0"
                )
            )
            == expected
        )
    assert len(StoredTable(spark, f"{output_dir}/records").current().changes) == 1


def test_batch_reads_only_affected_month_partitions(spark, sources, drain, output_dir):
    records = [
        dict(idrec=str(month), dttm=f"2024-{month:02}-09") for month in range(1, 13)
    ]
    sources.land(ALLOCATIONS, *records, idrecunit="u")
    drain(production.MonthlyProductionJob)
    sources.land(
        ALLOCATIONS,
        dict(idrec="1", idrecunit="u", dttm="2024-02-01"),
        dict(idrec="3", is_deleted=True),
        synced_at="2025-02-01",
    )
    files = Path(output_dir).glob("*/data/*/part=*/*.parquet")
    with unreadable([file for file in files if file.parent.name > "part=2024-03-01"]):
        totals_df = drain(production.MonthlyProductionJob, compact_after=1)
    expected = [
        ("2024-02-01", 2),
        *((f"2024-{month:02}-01", 1) for month in range(4, 13)),
    ]
    assert to_sorted_tuples(totals_df, "production_month", "record_count") == expected
    assert any(Path(output_dir, "checkpoint/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_large_batch_skips_unaffected_months_and_shuffles_only_affected_units(
    spark, sources, drain, monkeypatch
):
    records = [
        dict(idrec=str(n), idrecunit=f"u{n // 120}", dttm=f"2024-{n % 12 + 1:02}-09")
        for n in range(120_000)
    ]
    for synced_at in ("2025-01-01", "2025-01-02"):
        sources.land(ALLOCATIONS, *records, synced_at=synced_at)
        drain(production.MonthlyProductionJob)
    sources.land(
        ALLOCATIONS,
        records[2],
        records[-2],
        volprodallocoil=CUBIC_METERS_PER_BBL,
        synced_at="2025-01-03",
    )
    # Force two unit-month keys through the code path normally used for many thousands.
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), rows_moved(
        spark
    ) as metrics:
        totals_df = drain(production.MonthlyProductionJob)
    assert to_sorted_tuples(totals_df.where("oil_bbl > 0")) == [
        ("u0", "2024-03-01", 10, 1, 0),
        ("u999", "2024-11-01", 10, 1, 0),
    ]
    assert metrics["shuffled"] < 200 and metrics["read"] < len(records)
