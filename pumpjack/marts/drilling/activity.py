"""Job activity facts: costs, rig time, non-productive time (NPT), safety events and daily report rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import day_of
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.functions.rules import decode
from pumpjack.functions.units import to_hours
from pumpjack.marts.drilling.jobs import JOB_FOREIGN_KEY, JOBS, drilling_jobs
from pumpjack.marts.wells.golden import WELL_EXISTS, drilling_eids
from pumpjack.operators.checks import WARN, in_range, not_null
from pumpjack.operators.columns import add_changed_at
from pumpjack.operators.joins import LookupStep, keep_matching, lookup, chain_lookups
from pumpjack.operators.matching import MatchTier, aggregate_by_match_tier
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_all
from pumpjack.plans.model import Incremental, Origin, model
from pumpjack.sources.tables import DRILLING_RECORDS
from pumpjack.storage.layout import Layout

EVENT_TYPES = {"npt": "npt", "safety_check": "check", "safety_incident": "incident"}

REPORTS = DRILLING_RECORDS.staged("report")
COST_LINES = DRILLING_RECORDS.staged("cost")
TIME_LOGS = DRILLING_RECORDS.staged("time_log")
EVENTS = DRILLING_RECORDS.staged(*EVENT_TYPES)

# A daily time log longer than one day is a data entry error.
MAX_LOG_DAYS = 1
# Floating-point tolerance for comparing summed hours.
HOURS_TOLERANCE = 0.000001


@model(REPORTS, key=["report_id"], shared=True)
def report_days(reports: DataFrame) -> DataFrame:
    """Return the job, report number and date of each daily report."""
    return reports.select(
        col("idrec").alias("report_id"),
        "job_id",
        "report_number",
        day_of("started_at").alias("report_date"),
        col("synced_at").alias("report_synced_at"),
    )


@model(
    report_days,
    JOBS,
    key=["report_id"],
    origin=Origin(REPORTS, {"job_id": JOBS}),
    shared=True,
)
def report_jobs(reports: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the lookup of report and job attributes used to enrich cost lines."""
    return lookup(
        reports,
        jobs,
        {"job_id": "idrec"},
        {"job_category": "category", "job_synced_at": "synced_at"},
    )


@model(
    COST_LINES,
    report_jobs,
    drilling_eids,
    key=["idrec"],
    checks=[not_null("idrec"), JOB_FOREIGN_KEY, WELL_EXISTS],
    layout=Layout(cluster_by=["eid", "job_id"]),
    incremental=Incremental(
        COST_LINES, lookups={report_jobs: ["parent_id"], drilling_eids: ["well_id"]}
    ),
    after=[drilling_jobs],
)
def drilling_costs(lines: DataFrame, reports: DataFrame, wells: DataFrame) -> DataFrame:
    """Enrich each field cost estimate with its report date, job and well."""
    joined = chain_lookups(
        lines.drop("job_id"),
        LookupStep(reports, {"parent_id": "report_id"}),
        LookupStep(wells, "well_id"),
    )
    return add_changed_at(
        joined, "synced_at", "report_synced_at", "job_synced_at"
    ).select(
        "idrec",
        "job_id",
        "job_category",
        "eid",
        "report_date",
        col("category").alias("spend_category"),
        col("name").alias("vendor_name"),
        "cost",
        "changed_at",
    )


@model(TIME_LOGS, key=["idrec"])
def active_time_logs(logs: DataFrame) -> DataFrame:
    """Filter out excluded time logs and convert durations to hours."""
    return logs.where(~is_true("is_excluded")).select(
        "idrec",
        "well_id",
        "job_id",
        "parent_id",
        "started_at",
        col("category").alias("activity"),
        to_hours("duration").alias("hours"),
        to_hours("problem_duration").alias("problem_hours"),
    )


@model(
    active_time_logs,
    report_days,
    drilling_eids,
    key=["idrec"],
    checks=[
        not_null("hours", WARN),
        in_range("hours", low=0, severity=WARN),
        JOB_FOREIGN_KEY,
        WELL_EXISTS,
    ],
    layout=Layout(cluster_by=["job_id", "report_date"]),
)
def drilling_time(logs: DataFrame, reports: DataFrame, wells: DataFrame) -> DataFrame:
    """Build the rig time fact table, using the report date and falling back to the log's start date."""
    return chain_lookups(
        logs,
        LookupStep(
            reports,
            {"parent_id": "report_id"},
            {"report_date": "report_date", "has_report": lit(True)},
        ),
        LookupStep(wells, "well_id"),
    ).select(
        "idrec",
        "job_id",
        "eid",
        "activity",
        coalesce("report_date", day_of("started_at")).alias("report_date"),
        col("has_report").isNull().alias("is_date_inferred"),
        "hours",
        "problem_hours",
    )


@model(EVENTS, key=["idrec"])
def job_events(events: DataFrame) -> DataFrame:
    """Normalize NPT events, safety checks and incidents to one schema. Checks have null hours and cost."""
    has_loss = col("kind") != "safety_check"
    return events.select(
        "idrec",
        "well_id",
        "job_id",
        "category",
        decode("kind", EVENT_TYPES).alias("event_type"),
        day_of("started_at").alias("event_date"),
        when(has_loss, to_hours("duration")).alias("hours"),
        when(has_loss, col("cost")).alias("cost"),
        ((col("kind") == "npt") & ~is_true("is_excluded")).alias("is_countable_npt"),
    )


@model(job_events, drilling_eids, key=["idrec"], checks=[JOB_FOREIGN_KEY, WELL_EXISTS])
def npt_and_safety_events(events: DataFrame, wells: DataFrame) -> DataFrame:
    """Enrich NPT and safety events with the well's `eid`."""
    return lookup(events, wells, "well_id").select(
        "idrec",
        "event_type",
        "job_id",
        "eid",
        "category",
        "event_date",
        "hours",
        "cost",
        "is_countable_npt",
    )


@model(
    report_days,
    COST_LINES,
    TIME_LOGS,
    EVENTS,
    key=["report_id"],
    checks=[JOB_FOREIGN_KEY],
    layout=Layout(cluster_by=["job_id", "report_date"]),
)
def daily_drilling(
    reports: DataFrame, costs: DataFrame, logs: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate costs, time logs, NPT and safety events per daily report.

    Costs join on report ID, as do time logs that have one. Other time logs and all events match every report
    with the same job and report number or, if the number is null, the job's last report on the same date.
    """
    kind = col("kind")
    valid_logs = logs.where(
        ~is_true("is_excluded") & ~is_true(F.abs("duration") > MAX_LOG_DAYS)
    )
    entries = union_all([costs, valid_logs, events]).withColumns(
        {"report_id": col("parent_id"), "report_date": day_of("started_at")}
    )
    last_report_per_day = get_first_per_key(
        reports, ["job_id", "report_date"], "report_number desc, report_id desc"
    )
    tiers = {
        "id": MatchTier(
            (kind == "cost") | ((kind == "time_log") & all_not_null("report_id")),
            ["report_id"],
            reports,
        ),
        "number": MatchTier(
            all_not_null("report_number"), ["job_id", "report_number"], reports
        ),
        "date": MatchTier(lit(True), ["job_id", "report_date"], last_report_per_day),
    }
    measures = {
        "cost_lines": count_if(kind == "cost"),
        "cost": sum_where(kind == "cost", "cost"),
        "time_logs": count_if(kind == "time_log"),
        "logged_hours": sum_where(kind == "time_log", to_hours("duration")),
        "npt_events": count_if(kind == "npt"),
        "npt_hours": sum_where(kind == "npt", to_hours("duration")),
        "safety_checks": count_if(kind == "safety_check"),
        "safety_incidents": count_if(kind == "safety_incident"),
    }
    fallback_flags = {
        f"used_{tier}_fallback": (col("tier") == tier) & (col("time_logs") > 0)
        for tier in ("number", "date")
    }
    tier_totals = aggregate_by_match_tier(
        entries, tiers, "report_id", [agg.alias(name) for name, agg in measures.items()]
    )
    totals = tier_totals.groupBy("report_id").agg(
        *(F.sum(name).alias(name) for name in measures),
        *(bool_or(flag).alias(name) for name, flag in fallback_flags.items()),
    )
    return reports.join(totals, "report_id", "left").select(
        "report_id",
        "job_id",
        "report_date",
        *(or_zero(name).alias(name) for name in measures),
        *(is_true(name).alias(name) for name in fallback_flags),
    )


@model(
    drilling_costs, drilling_time, JOBS, npt_and_safety_events, key=["eid"], shared=True
)
def drilling_summary(
    costs: DataFrame, logs: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate cost, drilling job hours and NPT share per golden well. Facts are summed before any join.

    NPT includes all job categories, so it can exceed drilling hours; the share is then capped at 1 and flagged.
    """
    job_hours = logs.groupBy("eid", "job_id").agg(
        F.sum("hours").alias("drilling_hours")
    )
    fact_dfs = [
        costs.select(
            "eid", col("job_id").alias("costed_job"), col("cost").alias("drilling_cost")
        ),
        keep_matching(
            job_hours, jobs.where(col("category") == "Drilling"), {"job_id": "idrec"}
        ),
        events.where("is_countable_npt").select("eid", col("hours").alias("npt_hours")),
    ]
    sum_cols = ["drilling_cost", "drilling_hours", "npt_hours"]
    totals = (
        union_all(fact_dfs)
        .where(all_not_null("eid"))
        .groupBy("eid")
        .agg(
            count_distinct("costed_job").alias("job_count"),
            *(or_zero(F.sum(name)).alias(name) for name in sum_cols),
        )
    )
    hours = col("drilling_hours")
    npt = col("npt_hours")
    return totals.select(
        "*",
        when(
            F.abs(hours) > HOURS_TOLERANCE, least(try_divide(npt, hours), lit(1.0))
        ).alias("npt_share"),
        (npt - hours > HOURS_TOLERANCE).alias("is_npt_anomaly"),
    )
