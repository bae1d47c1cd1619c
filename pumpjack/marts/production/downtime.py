"""Downtime events. Operators log downtime daily, so consecutive entries with the same reason form one event."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, lower

from pumpjack.functions.dates import date_literal, day_of
from pumpjack.functions.units import to_hours
from pumpjack.marts.production.allocations import DOWNTIME_ENTRIES
from pumpjack.marts.production.equipment import completions
from pumpjack.marts.wells.golden import WELL_CHECKS
from pumpjack.operators.joins import lookup
from pumpjack.operators.sequences import assign_run_ids
from pumpjack.plans.model import model

REASON_CODE_COLUMNS = ["code_1", "code_2", "code_3"]


@model(DOWNTIME_ENTRIES, key=["idrec"], shared=True)
def downtime_runs(entries: DataFrame) -> DataFrame:
    """Assign a run ID to consecutive downtime records (gaps and islands). A run has at most one record per day."""
    records = entries.select(
        "idrec",
        col("idrecparent").alias("completion_id"),
        *REASON_CODE_COLUMNS,
        "entry_type",
        day_of("dttm").alias("first_day"),
        day_of("dttm_end").alias("last_day"),
        to_hours(coalesce("duration_total", "duration", lit(0.0))).alias("hours"),
    )
    is_single_day = lower("entry_type") == "single day"
    return assign_run_ids(
        records,
        ["completion_id", *REASON_CODE_COLUMNS],
        "first_day",
        "idrec",
        continues=is_single_day,
    )


def _event_aggregates() -> dict[str, Column]:
    return {
        "event_id": F.min("idrec"),
        "event_start": F.min("first_day"),
        "event_end": F.max("last_day"),
        "event_hours": F.sum("hours"),
    }


@model(downtime_runs, key=["idrec"])
def downtime_detail(records: DataFrame) -> DataFrame:
    """Add event-level aggregates to each downtime record."""
    run_window = Window.partitionBy("run_id")
    event_columns = [
        aggregate.over(run_window).alias(name)
        for name, aggregate in _event_aggregates().items()
    ]
    return records.select(
        "idrec", "completion_id", "first_day", "hours", *event_columns
    )


@model(
    downtime_runs,
    completions,
    key=["event_id"],
    checks=WELL_CHECKS,
    after=[downtime_detail],
)
def downtime_events(
    records: DataFrame, headers: DataFrame, *, as_of: date
) -> DataFrame:
    """Return one row per downtime event with its well ID. Open events count through the day before `as_of`."""
    event_columns = [
        aggregate.alias(name) for name, aggregate in _event_aggregates().items()
    ]
    events = records.groupBy("run_id", "completion_id", *REASON_CODE_COLUMNS).agg(
        *event_columns, count("*").alias("record_count")
    )
    last_day = coalesce("event_end", date_literal(as_of - timedelta(days=1)))
    return lookup(events, headers, "completion_id", ["eid"]).select(
        "event_id",
        "completion_id",
        "eid",
        *REASON_CODE_COLUMNS,
        "event_start",
        "event_end",
        "event_hours",
        "record_count",
        datediff(last_day, "event_start").alias("days_down"),
    )
