"""Standard drilling engineering reports, mostly built from predefined metric requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.functions.dates import day_of, in_reporting_window
from pumpjack.functions.ratios import safe_divide
from pumpjack.functions.units import UNIT_SIZES, to_minutes_per_foot
from pumpjack.marts.drilling.jobs import drilling_jobs
from pumpjack.marts.drilling.metrics import MetricRequest
from pumpjack.plans.model import model

cost_time_metrics = MetricRequest(
    [
        "jobs",
        "drilled_ft",
        "total_cost",
        "vendor_count",
        "cost_per_day",
        "cost_per_ft",
        "npt_share",
        "phases_on_plan",
    ],
    by=["job_category", "rig_name"],
    known_jobs_only=True,
).as_model(
    "cost_time_metrics",
    "Rigs and kinds of job compared on cost, schedule and lost time.",
)

completion_safety_metrics = MetricRequest(
    [
        "over_budget_rate",
        "stages",
        "proppant_tons",
        "cost_per_stage",
        "safety_events",
        "incident_rate",
        "lost_time_rate",
    ],
    by=["job_category", "start_year"],
    known_jobs_only=True,
).as_model(
    "completion_safety_metrics",
    "Budget overruns, stimulation and incidents by kind of job and year.",
)

drilling_spend_by_well = MetricRequest(
    ["total_cost", "cost_lines", "vendor_count"],
    by=["eid", "well_name", "spend_category"],
).as_model("drilling_spend_by_well", "What the money spent on each well went to.")

rig_time_by_activity = MetricRequest(
    ["time_logs", "logged_hours", "productive_hours", "npt_share"],
    by=["job_category", "activity"],
).as_model(
    "rig_time_by_activity", "Where rig hours go, and in which activities they are lost."
)

event_losses_by_category = MetricRequest(
    [
        "npt_events",
        "countable_npt_hours",
        "npt_cost",
        "safety_checks",
        "incidents",
        "lost_time_hours",
        "incident_cost",
    ],
    by=["event_category", "year"],
).as_model(
    "event_losses_by_category",
    "What each kind of problem and incident costs, year by year.",
)

stimulation_by_type = MetricRequest(
    [
        "treatments",
        "stages_per_treatment",
        "proppant_per_stage",
        "proppant_per_ft",
        "cost_per_stage",
    ],
    by=["stimulation_type", "year"],
).as_model(
    "stimulation_by_type",
    "How the design and cost of each type of treatment move over the years.",
)

STATE_REVIEW = MetricRequest(
    [
        "jobs",
        "total_cost",
        "cost_per_ft",
        "npt_share",
        "npt_cost",
        "proppant_tons",
        "incident_rate",
    ],
    by=["state", "job_category"],
    where={"job_category": ["Drilling", "Completion", "Workover"]},
)

JOB_TOTAL_METRICS = [
    "total_budget",
    "total_cost",
    "logged_hours",
    "countable_npt_hours",
]

job_totals = MetricRequest(JOB_TOTAL_METRICS, by=["job_id"]).as_model("job_totals")


@model(drilling_jobs, job_totals, key=["job_id"])
def recent_jobs(jobs: DataFrame, totals: DataFrame, *, as_of: date) -> DataFrame:
    """Return jobs that started in the reporting window, with budget, cost, hours and minutes per foot drilled."""
    metres_per_day = safe_divide(col("drilled_ft") * UNIT_SIZES["ft"], "duration_days")
    return (
        jobs.where(in_reporting_window(day_of("started_at"), as_of))
        .join(totals, "job_id", "left")
        .select(
            "job_id",
            "eid",
            "category",
            "rig_name",
            day_of("started_at").alias("start_date"),
            day_of("ended_at").alias("end_date"),
            "duration_days",
            *JOB_TOTAL_METRICS,
            to_minutes_per_foot(metres_per_day).alias("minutes_per_ft"),
        )
    )
