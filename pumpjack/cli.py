"""Build, validate and stream the marts from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.drilling.metrics import MetricRequest
from pumpjack.marts.drilling.queries import metrics_on_request
from pumpjack.plans.catalog import JOBS, NIGHTLY_JOBS
from pumpjack.plans.nightly import nightly_build
from pumpjack.plans.validation import refresh_validation
from pumpjack.session import start_session
from pumpjack.settings import Settings
from pumpjack.storage.history import diff_versions
from pumpjack.storage.layout import GRAINS
from pumpjack.storage.table import StoredTable
from pumpjack.streaming.ledger import LedgerReplicationJob, LoadMonitor
from pumpjack.streaming.production import MonthlyProductionJob

STREAMS = {
    "ledger": LedgerReplicationJob,
    "load-monitor": LoadMonitor,
    "unit-months": MonthlyProductionJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with a non-zero status if a build or validation fails."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pumpjack").setLevel(logging.INFO)
    if arguments.command == "list":
        _list_jobs()
    else:
        arguments.run(
            SparkSession.getActiveSession() or start_session(arguments.master),
            arguments,
        )


def _list_jobs() -> None:
    for job, tables in JOBS.items():
        print(f"{job} (nightly)" if job in NIGHTLY_JOBS else job)
        for table in tables:
            refresh_mode = "merged" if table.incremental else "replaced"
            print(
                f"  {table.name} [{refresh_mode}; key: {', '.join(table.key)}]\n      {table.purpose}"
            )


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = (
        Settings.from_toml(arguments.settings) if arguments.settings else Settings()
    )
    summary_df = nightly_build(
        spark,
        arguments.source,
        arguments.output,
        jobs=arguments.jobs or NIGHTLY_JOBS,
        as_of=arguments.as_of,
        full_refresh=arguments.full_refresh,
        settings=settings,
    )
    _show_summary(summary_df)


def _run_validate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    validation_df = refresh_validation(spark, arguments.source, arguments.output)
    _show_summary(validation_df)
    if not validation_df.where("differing_rows > 0").isEmpty():
        raise SystemExit("incremental loads differ from a full build")


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = STREAMS[arguments.stream](spark, arguments.output, arguments.grain)
    job.start(
        job.arrivals(job.feed.path(arguments.source)), arguments.interval
    ).awaitTermination()


def _show_metrics(spark: SparkSession, arguments: argparse.Namespace) -> None:
    filters = {dimension: values for dimension, *values in arguments.where}
    metrics_df = metrics_on_request(
        spark, arguments.source, MetricRequest(arguments.metrics, arguments.by, filters)
    )
    table = StoredTable(spark, arguments.output)
    table.publish(table.write(metrics_df))
    table.read().show(truncate=False)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in arguments.tables:
        StoredTable(spark, path).compact(arguments.min_loads)


def _list_expired_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in StoredTable(spark, arguments.table).expired_folders(arguments.keep):
        print(folder)


def _files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = StoredTable(spark, arguments.table)
    version = table.published()
    if version.changes:
        raise SystemExit("these files would not be the table's rows; compact it first")
    for path in version.paths():
        print(f"{table.location.path}/{path}")


def _run_changes(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = StoredTable(spark, arguments.table)
    change_feed = StoredTable(spark, arguments.output)
    latest = table.published()
    base = next(
        (version for version in table.history() if version.number == arguments.since),
        None,
    )
    if base is None:
        raise SystemExit(
            f"there is no version {arguments.since}; the latest is {latest.number}"
        )
    change_feed.publish(
        change_feed.write(diff_versions(table, base, latest)).noting(
            since=base.number, until=latest.number
        )
    )
    print(latest.number)


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.orderBy("table_name").show(sum(map(len, JOBS.values())), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pumpjack", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs and their tables")
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--source", required=True, help="folder of the raw tables")
    io_parser.add_argument("--output", required=True, help="folder for the results")

    build = commands.add_parser(
        "build", parents=[io_parser], help="build jobs and all that they depend on"
    )
    build.add_argument(
        "jobs",
        nargs="*",
        help=f"any of {', '.join(JOBS)}, or table names; default: the nightly jobs",
    )
    build.add_argument(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day that counts as today",
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild incremental tables from scratch",
    )
    build.add_argument("--settings", help="TOML file with company settings")
    build.set_defaults(run=_run_build)

    validate = commands.add_parser(
        "validate",
        parents=[io_parser],
        help="compare incremental loads with full builds",
    )
    validate.set_defaults(run=_run_validate)

    stream = commands.add_parser(
        "stream", parents=[io_parser], help="follow a feed's landing folder"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--interval",
        help="keep running, such as '5 minutes'; default: stop when caught up",
    )
    stream.add_argument(
        "--grain",
        choices=GRAINS,
        default="month",
        help="period of a new table's partitions",
    )
    stream.set_defaults(run=_run_stream)

    metrics = commands.add_parser(
        "metrics", parents=[io_parser], help="store named drilling metrics as a table"
    )
    metrics.add_argument("metrics", nargs="+", help="such as total_cost or npt_share")
    metrics.add_argument(
        "--by", nargs="+", default=[], help="dimensions, such as state or rig_name"
    )
    metrics.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        help="a dimension and the values to keep",
    )
    metrics.set_defaults(run=_show_metrics)

    compact = commands.add_parser(
        "compact", help="move the changes of past loads into the tables' partitions"
    )
    compact.add_argument("tables", nargs="+", help="folders of the tables")
    compact.add_argument(
        "--min-loads",
        type=int,
        default=1,
        help="leave tables that have had fewer loads since",
    )
    compact.set_defaults(run=_compact)

    files = commands.add_parser(
        "files",
        help="list the Parquet files or folders that hold a table, for other readers",
    )
    files.add_argument("table", help="folder of the table")
    files.set_defaults(run=_files)

    changes = commands.add_parser(
        "changes",
        help="store a table's changed rows, and print the version that they reach",
    )
    changes.add_argument("table", help="folder of the table")
    changes.add_argument(
        "--since", type=int, required=True, help="the version that the consumer has"
    )
    changes.add_argument("--output", required=True, help="folder for the changed rows")
    changes.set_defaults(run=_run_changes)

    expired = commands.add_parser(
        "expired", help="list a table's folders and files that only old versions use"
    )
    expired.add_argument("table", help="folder of the table")
    expired.add_argument(
        "--keep",
        type=int,
        default=3,
        help="how many of the latest versions stay readable",
    )
    expired.set_defaults(run=_list_expired_folders)
    return parser
