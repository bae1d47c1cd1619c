"""Catalog of drilling, completion and safety metrics and the dimensions they support."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, try_divide

from pumpjack.functions.nulls import or_zero
from pumpjack.functions.units import POUNDS_PER_SHORT_TON
from pumpjack.marts.drilling.activity import (
    COST_LINES,
    active_time_logs,
    job_events,
    report_days,
)
from pumpjack.marts.drilling.completions import pumped_treatments
from pumpjack.marts.drilling.jobs import job_profiles, plan_items
from pumpjack.marts.drilling.wellbores import wellbores
from pumpjack.operators.joins import lookup
from pumpjack.plans.model import Model, model


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table and its measures. All expressions are Spark SQL over the table's columns.

    Attributes:
        counts: Predicates whose matching rows are counted. Counts are 0 for an empty group.
        sums: Expressions to sum. Sums and means are null for an empty group.
        means: Expressions to average.
        distinct: Expressions whose distinct values are counted.
        dimensions: Dimensions specific to this fact.
        has_job: Whether rows reference a job. If false, they reference only a well.
    """

    rows: Model
    counts: Mapping[str, str]
    sums: Mapping[str, str] = field(default_factory=dict)
    means: Mapping[str, str] = field(default_factory=dict)
    distinct: Mapping[str, str] = field(default_factory=dict)
    dimensions: Mapping[str, str] = field(default_factory=dict)
    has_job: bool = True

    @property
    def totals(self) -> list[str]:
        """The names of all measures defined on this fact."""
        return [*self.counts, *self.sums, *self.means, *self.distinct]

    def subtotals(
        self,
        df: DataFrame,
        measures: Sequence[str],
        join_keys: Sequence[str],
        dimension_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Pre-aggregate measures by join key and dimension. Distinct-count values are kept as grouping keys."""
        agg_exprs = {
            name: f"count_if({sql})"
            for name, sql in self.counts.items()
            if name in measures
        }
        agg_exprs |= {
            name: f"sum({sql})"
            for name, sql in {**self.sums, **self.means}.items()
            if name in measures
        }
        agg_exprs |= {
            f"{name}_rows": f"count({sql})"
            for name, sql in self.means.items()
            if name in measures
        }
        group_cols = {
            name: expr(sql) for name, sql in self.distinct.items() if name in measures
        } | dict(dimension_cols)
        grouped = df.groupBy(
            *join_keys, *(column.alias(name) for name, column in group_cols.items())
        )
        return grouped.agg(
            count("*").alias("rows"),
            *(expr(sql).alias(name) for name, sql in agg_exprs.items()),
        )

    def total(self, name: str) -> Column:
        """Return the expression that merges a measure's partial aggregates into its final value."""
        if name in self.distinct:
            return count_distinct(name)
        if name in self.means:
            return try_divide(F.sum(name), F.sum(f"{name}_rows"))
        return or_zero(F.sum(name)) if name in self.counts else F.sum(name)


@model(COST_LINES, report_days, key=["idrec"])
def job_costs(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Enrich cost lines with their report's job and date, which are null if no report matches."""
    return lookup(
        lines.drop("job_id"),
        reports,
        {"parent_id": "report_id"},
        ["job_id", "report_date"],
    )


def _period_dimensions(date_expr: str) -> dict[str, str]:
    return {"month": f"trunc({date_expr}, 'month')", "year": f"year({date_expr})"}


JOB_DIMENSIONS = {
    "job_id": "job_id",
    "job_category": "category",
    "rig_name": "rig_name",
    "is_active": "is_active",
    "start_year": "year(started_at)",
    "start_month": "trunc(cast(started_at as date), 'month')",
}
WELL_DIMENSIONS = {
    name: name for name in ["eid", "well_name", "state", "county", "is_operated"]
}

FACTS = [
    Fact(
        job_profiles,
        counts={"jobs": "true", "active_jobs": "is_active"},
        sums={"drilled_ft": "drilled_ft"},
        means={"mean_job_days": "duration_days"},
    ),
    Fact(
        plan_items,
        counts={"phases": "kind = 'phase'", "budgets": "kind = 'budget'"},
        sums={
            "total_budget": "if(kind = 'budget', planned, null)",
            "estimated_budget": "if(kind = 'budget' and overrun is not null, planned, null)",
            "budget_overrun": "if(kind = 'budget', overrun, null)",
        },
        means={
            "phases_on_plan": "if(kind = 'phase', int(overrun <= 0), null)",
            "mean_phase_overrun_days": "if(kind = 'phase', overrun, null)",
            "over_budget_rate": "if(kind = 'budget', int(overrun > 0), null)",
        },
        dimensions={"plan_item": "label"},
    ),
    Fact(
        job_costs,
        counts={"cost_lines": "true"},
        sums={"total_cost": "cost"},
        distinct={"vendor_count": "name", "cost_days": "report_date"},
        dimensions={
            "spend_category": "category",
            "vendor_name": "name",
            **_period_dimensions("report_date"),
        },
    ),
    Fact(
        active_time_logs,
        counts={"time_logs": "true"},
        sums={
            "logged_hours": "hours",
            "problem_hours": "problem_hours",
            "productive_hours": "hours - coalesce(problem_hours, 0)",
            "drill_hours": "if(activity = 'Drill', hours, null)",
            "rig_days": "hours / 24",
        },
        dimensions={"activity": "activity", **_period_dimensions("date(started_at)")},
    ),
    Fact(
        job_events,
        counts={
            "npt_events": "event_type = 'npt'",
            "countable_npt_events": "is_countable_npt",
            "safety_events": "event_type != 'npt'",
            "safety_checks": "event_type = 'check'",
            "incidents": "event_type = 'incident'",
            "lost_time_incidents": "event_type = 'incident' and hours > 0",
        },
        sums={
            "npt_hours": "if(event_type = 'npt', hours, null)",
            "countable_npt_hours": "if(is_countable_npt, hours, null)",
            "npt_cost": "if(event_type = 'npt', cost, null)",
            "lost_time_hours": "if(event_type = 'incident', hours, null)",
            "incident_cost": "if(event_type = 'incident', cost, null)",
        },
        means={
            "mean_npt_hours": "if(event_type = 'npt', hours, null)",
            "mean_npt_cost": "if(event_type = 'npt', cost, null)",
        },
        dimensions={
            "event_type": "event_type",
            "event_category": "category",
            **_period_dimensions("event_date"),
        },
    ),
    Fact(
        pumped_treatments,
        counts={"treatments": "true"},
        sums={
            "stages": "stages",
            "proppant_lb": "proppant_lb",
            "proppant_tons": f"proppant_lb / {POUNDS_PER_SHORT_TON}",
            "fluid_bbl": "fluid_bbl",
            "stimulation_cost": "cost",
        },
        means={
            "stages_per_treatment": "stages",
            "proppant_per_stage": "try_divide(proppant_lb, stages)",
            "proppant_per_ft": "try_divide(proppant_lb, treated_ft)",
            "cost_per_stage": "try_divide(cost, stages)",
        },
        dimensions={
            "stimulation_type": "stimulation_type",
            **_period_dimensions("start_date"),
        },
    ),
    Fact(
        wellbores,
        counts={"wellbores": "true"},
        means={"mean_wellbore_depth_ft": "depth_ft"},
        dimensions={"profile": "profile"},
        has_job=False,
    ),
]

# Ratio metrics as (numerator, denominator). The two measures may come from different facts.
RATIOS = {
    "cost_per_ft": ("total_cost", "drilled_ft"),
    "cost_per_day": ("total_cost", "cost_days"),
    "budget_overrun_share": ("budget_overrun", "estimated_budget"),
    "ft_per_drill_hour": ("drilled_ft", "drill_hours"),
    "npt_share": ("problem_hours", "logged_hours"),
    "incident_rate": ("incidents", "safety_events"),
    "lost_time_rate": ("lost_time_incidents", "safety_events"),
}
