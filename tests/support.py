"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import inspect
import json
import math
import os
import pkgutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pumpjack.marts
from pumpjack.crosscheck import SqlLibrary
from pumpjack.plans.model import Model
from pumpjack.plans.run import evaluate
from pumpjack.sources.feed import Feed
from pumpjack.sources.tables import (
    CHANGE_FEEDS,
    LEDGER_MASTERS,
    MASTER_CHANGES,
    STATEMENT_SHEET,
)

ALL_FEEDS = (*CHANGE_FEEDS, LEDGER_MASTERS, MASTER_CHANGES, STATEMENT_SHEET)
SQL = SqlLibrary()

_MART_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.walk_packages(pumpjack.marts.__path__, "pumpjack.marts.")
]
MODELS = {
    value.name: value
    for module in _MART_MODULES
    for value in vars(module).values()
    if isinstance(value, Model)
}
ENTRY_POINTS = {
    name: function
    for module in _MART_MODULES
    if module.__name__.endswith(".queries")
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def arrow_table(ddl: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from rows. Dates, timestamps and decimals may be passed as strings."""
    schema = arrow_schema(ddl)
    assert {name for row in rows for name in row} <= set(schema.names)

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.Table.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def frame(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    names = arrow_schema(ddl).names
    return spark.createDataFrame(
        arrow_table(ddl, [dict(zip(names, row, strict=True)) for row in rows]), ddl
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""
    passthrough_types = (bool, int, float, str, list, tuple, type(None))
    selected_df = df.select(*columns) if columns else df
    rows = [
        tuple(
            value if isinstance(value, passthrough_types) else str(value)
            for value in row
        )
        for row in selected_df.collect()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def apply_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    values: Sequence[Any],
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = frame(spark, f"position int, value {data_type}", *enumerate(values))
    return [
        result
        for _, result in to_sorted_tuples(
            input_df.select("position", function("value"))
        )
    ]


class SourceFolder:
    """A source directory with one folder per table. Each `land` call appends a Parquet file."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.path = str(folder)
        for feed in ALL_FEEDS:
            Path(feed.path(self.path)).mkdir(parents=True)
            self.land(feed)

    def land(self, feed: Feed, *rows: Mapping[str, Any], **common_values: Any) -> None:
        """Append rows to a feed. Change feed rows default to not deleted and synced on 2025-01-01."""
        defaults = {"synced_at": datetime(2025, 1, 1)} if feed.marker else {}
        defaults |= {"op": "c"} if feed.marker == "op" else {}
        self.land_table(
            feed,
            arrow_table(
                feed.schema, [defaults | common_values | dict(row) for row in rows]
            ),
        )

    def land_table(self, feed: Feed, table: pa.Table) -> None:
        pq.write_table(table, f"{feed.path(self.path)}/{uuid.uuid4().hex}.parquet")

    def evaluate(self, model: Model, **settings: Any) -> DataFrame:
        return evaluate(self.spark, self.path, model, **settings)


def count_written_rows(folder: str | Path) -> int:
    """Count the rows in all Parquet part files under a folder, across all table versions."""
    return sum(
        pq.ParquetFile(file).metadata.num_rows
        for file in Path(folder).rglob("part-*.parquet")
    )


def run_sql(source_dir: str | Path, name: str) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(SQL.statement(name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [
        (a.name, a.type, b.type)
        for a, b in zip(actual.schema, expected.schema)
        if a.type != b.type
    ] == []
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    def values_match(actual_value: Any, expected_value: Any) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7
            )
        return actual_value == expected_value

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not values_match(row[name], expected_row[name])
        }
        assert not diffs, f"(found, wanted) {diffs} in {expected_row}"


def assert_rows(actual_df: DataFrame, ddl: str, *expected_rows: tuple) -> None:
    """Assert that the columns listed in `ddl` have the expected types and rows."""
    expected_df = frame(actual_df.sparkSession, ddl, *expected_rows)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the block from a dedicated event log. The counter is populated on exit.

    `read` counts records read from files and `shuffled` counts shuffle records written.
    `most_in_a_task` is the maximum number of file and shuffle records, combined, read by a single task.
    """
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = spark._jvm.java.net.URI(Path(log_dir).as_uri())
        listener_class = getattr(
            spark._jvm, "org.apache.spark.scheduler.EventLoggingListener"
        )
        listener = listener_class("log", context.applicationAttemptId(), log_uri, conf)
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "log").read_text().splitlines()):
            if task := event.get("Task Metrics"):
                metrics["read"] += task["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                rows_read = (
                    task["Input Metrics"]["Records Read"]
                    + task["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics["most_in_a_task"] = max(metrics["most_in_a_task"], rows_read)


@contextmanager
def unreadable(files: Sequence[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any scan of them fails, preserving their sizes and timestamps."""
    assert files
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def overwrite_files(transform: Callable[[bytes], bytes]) -> None:
        for file, (original, file_stat) in originals.items():
            file.write_bytes(transform(original))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(lambda original: bytes(len(original)))
    try:
        yield
    finally:
        overwrite_files(bytes)


def run_selected_cases(
    request: pytest.FixtureRequest, param_name: str, check: Callable[[str], Any]
) -> dict[str, Future]:
    """Run `check` for each selected test case in the requesting module.

    Cases run concurrently because small Spark jobs spend most of their time waiting.
    """
    selected_cases = [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module
        and hasattr(item, "callspec")
        and param_name in item.callspec.params
    ]
    with ThreadPoolExecutor(8) as executor:
        return {
            name: executor.submit(check, name) for name in dict.fromkeys(selected_cases)
        }
