"""Scheduled build of the whole warehouse, or of selected jobs and their upstream dependencies."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pumpjack.functions.rules import decode
from pumpjack.operators.reshape import count_rows_by_table
from pumpjack.plans.build import Build, StepOutcome, raise_for_failures
from pumpjack.plans.catalog import JOBS, NIGHTLY_JOBS
from pumpjack.plans.extracts import EXTRACTS
from pumpjack.plans.model import Model, Node, inputs_of, lineage
from pumpjack.plans.staging import get_required_change_feeds
from pumpjack.plans.warehouse import Warehouse
from pumpjack.settings import Settings
from pumpjack.sources.feed import Feed
from pumpjack.storage.files import Location, VersionedJsonStore
from pumpjack.storage.table import StoredTable

RESULTS_TABLE = "test_results"
RESULTS_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "table_name": pa.string(),
        "rule": pa.string(),
        "severity": pa.string(),
        "checked_rows": pa.int64(),
        "failures": pa.int64(),
    }
)


def nightly_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = NIGHTLY_JOBS,
    as_of: date | None = None,
    full_refresh: bool = False,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build, test and publish the given jobs' tables, and return their row counts and build order.

    A failed table blocks only its downstream tables: the rest are built and the test results are stored
    before `BuildError` is raised. If the previous run did not succeed and the sources and arguments
    are unchanged, this run resumes it and reuses its completed tables.
    """
    tables = resolve_job_tables(jobs)
    settings = replace(settings, as_of=as_of or settings.as_of)
    warehouse = Warehouse(
        spark, source_dir, output_dir, settings, get_required_change_feeds(tables)
    )
    run_log = VersionedJsonStore(Location(spark, f"{warehouse.output_dir}/runs"))
    run = _begin_run(run_log, _compute_fingerprint(warehouse, tables, full_refresh))

    outcomes = Build(
        warehouse, tables, full_refresh=full_refresh, run_id=run["id"]
    ).attempt()
    _store_test_results(warehouse, run["id"], outcomes)
    statuses = {table.name: outcomes[table.name].status for table in tables}
    succeeded = not any(outcome.error for outcome in outcomes.values())
    run_log.add(
        run | {"number": run["number"] + 1, "succeeded": succeeded, "tables": statuses}
    )
    raise_for_failures(outcomes)

    marts = [table for table in tables if table not in EXTRACTS.values()]
    build_order = {
        table.name: position for position, table in enumerate(marts, start=1)
    }
    counts_df = count_rows_by_table(
        {table.name: warehouse.frame(table) for table in marts}
    )
    return counts_df.withColumn("build_order", decode("table_name", build_order))


def resolve_job_tables(jobs: Sequence[str]) -> list[Model]:
    """Resolve job or table names to their tables and all upstream stored tables, in topological order."""
    tables_by_name = {table.name: table for tables in JOBS.values() for table in tables}
    if unknown := [
        name for name in jobs if name not in JOBS and name not in tables_by_name
    ]:
        raise ValueError(
            f"unknown jobs {unknown}; choose from {list(JOBS)} or name one of their tables"
        )

    def get_dependencies(node: Node) -> list[Node]:
        return [*inputs_of(node), *(node.after if isinstance(node, Model) else ())]

    selected_tables = [
        table for name in jobs for table in JOBS.get(name) or [tables_by_name[name]]
    ]
    return [
        node
        for node in lineage(selected_tables, get_dependencies)
        if node in tables_by_name.values()
    ]


def _compute_fingerprint(
    warehouse: Warehouse, tables: Sequence[Model], full_refresh: bool
) -> str:
    """Hash the source state and arguments to detect when tables from an earlier attempt are unsafe to reuse."""
    feeds = [node for node in lineage(tables) if isinstance(node, Feed)]
    sources = [
        Location(warehouse.spark, feed.path(warehouse.source_dir)) for feed in feeds
    ]
    source_state = [
        (source.path, source.modified_at(), source.size()) for source in sources
    ]
    return hashlib.sha256(
        repr((source_state, tables, warehouse.settings, full_refresh)).encode()
    ).hexdigest()


def _begin_run(run_log: VersionedJsonStore, fingerprint: str) -> dict:
    previous_run = run_log.latest()
    should_resume = (
        previous_run is not None
        and not previous_run["succeeded"]
        and previous_run["fingerprint"] == fingerprint
    )
    run = {
        "number": previous_run["number"] + 1 if previous_run else 1,
        "id": previous_run["id"] if should_resume else uuid.uuid4().hex,
        "fingerprint": fingerprint,
        "succeeded": False,
    }
    run_log.add(run)
    return run


def _store_test_results(
    warehouse: Warehouse, run_id: str, outcomes: Mapping[str, StepOutcome]
) -> None:
    results = [
        {"run_id": run_id, "table_name": name, **check._asdict()}
        for name, outcome in outcomes.items()
        for check in outcome.checks
    ]
    results_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(results, RESULTS_SCHEMA)
    )
    table = StoredTable(warehouse.spark, f"{warehouse.output_dir}/{RESULTS_TABLE}")
    table.publish(table.write(results_df))
