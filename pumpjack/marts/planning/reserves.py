"""Planning wells and runs, and the planning data filtered to approved reserve scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from pumpjack.functions.identifiers import to_api_10, county_without_state
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.functions.rules import classify
from pumpjack.marts.planning.economics import (
    ONE_LINERS,
    economics_monthly,
    run_months,
    run_results,
)
from pumpjack.marts.planning.forecasts import FORECASTS, forecast_parameters
from pumpjack.marts.wells.sources import PLANNING_WELLS
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.plans.model import model
from pumpjack.sources.tables import PLANNING_DOCS

LONG_LATERAL_FT = 10_000
MEDIUM_LATERAL_FT = 5_000

DOCUMENT_COUNTS = {
    "forecasts": "forecast",
    "series": "series",
    "one_liners": "one_liner",
}


def _filter_approved_runs(runs: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    return runs.where(col("run_name").isin(list(scenarios)))


@model(PLANNING_WELLS, key=["well_id"])
def planning_wells(wells: DataFrame) -> DataFrame:
    """Return the planning system's company and project-only wells, with total depth and lateral class."""
    vertical = col("vertical_ft")
    lateral = col("lateral_ft")
    lateral_rules = [
        (lateral >= LONG_LATERAL_FT, "Long Lateral"),
        (lateral >= MEDIUM_LATERAL_FT, "Medium Lateral"),
        (lateral > 0, "Short Lateral"),
    ]
    return wells.select(
        col("record_id").alias("well_id"),
        col("record_type").alias("well_scope"),
        "eid",
        "well_name",
        to_api_10("api_14").alias("api_10"),
        "state",
        county_without_state("county").alias("county"),
        coalesce(
            when((vertical > 0) & (lateral > 0), vertical + lateral), "measured_ft"
        ).alias("total_depth_ft"),
        classify(lateral_rules, "Vertical").alias("well_class"),
    )


@model(PLANNING_DOCS.staged(*DOCUMENT_COUNTS.values()), key=["project_id", "run_id"])
def planning_runs(
    documents: DataFrame, *, approved_scenarios: Sequence[str]
) -> DataFrame:
    """Build the catalogue of each project's forecast sets and scenarios, using the latest non-null run name."""
    runs = (
        documents.where(all_not_null("run_id"))
        .groupBy("project_id", "run_id")
        .agg(
            max_by(
                "run_name", when(all_not_null("run_name"), struct("run_at", "doc_id"))
            ).alias("run_name"),
            F.max("run_at").alias("last_run_at"),
            count_distinct("well_id").alias("wells"),
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in DOCUMENT_COUNTS.items()
            ),
        )
    )
    return runs.withColumn(
        "is_approved", is_true(col("run_name").isin(list(approved_scenarios)))
    )


@model(ONE_LINERS, run_months, PLANNING_WELLS, key=["well_id", "project_id"])
def reserves_wells(
    runs: DataFrame,
    months: DataFrame,
    wells: DataFrame,
    *,
    approved_scenarios: Sequence[str],
) -> DataFrame:
    """Return each project's wells that have monthly economics under an approved scenario."""
    month_counts = months.groupBy("parent_id").agg(count("*").alias("months"))
    approved_wells = (
        lookup(
            _filter_approved_runs(runs, approved_scenarios),
            month_counts,
            {"doc_id": "parent_id"},
            required=True,
        )
        .groupBy("well_id", "project_id")
        .agg(count_distinct("run_id").alias("runs"), F.sum("months").alias("months"))
    )
    return lookup(
        approved_wells, planning_wells(wells), "well_id", required=True
    ).select(
        "well_id",
        "project_id",
        "well_name",
        "runs",
        "months",
        "total_depth_ft",
        "well_class",
    )


@model(run_months, run_results, key=["doc_id"])
def reserves_economics(
    months: DataFrame, runs: DataFrame, *, approved_scenarios: Sequence[str]
) -> DataFrame:
    """Compute monthly economics for the approved scenarios."""
    return economics_monthly(months, _filter_approved_runs(runs, approved_scenarios))


@model(FORECASTS, forecast_parameters, ONE_LINERS, key=["doc_id"])
def reserves_forecasts(
    forecasts: DataFrame,
    parameters: DataFrame,
    runs: DataFrame,
    *,
    approved_scenarios: Sequence[str],
) -> DataFrame:
    """Return the forecasts and their parameters for every project with an approved scenario."""
    approved_projects = (
        _filter_approved_runs(runs, approved_scenarios).select("project_id").distinct()
    )
    in_scope = keep_matching(forecasts, approved_projects, "project_id")
    headers = in_scope.select(
        "doc_id",
        "well_id",
        "project_id",
        "run_id",
        "run_name",
        "run_at",
        "phase",
        "status",
    )
    return headers.join(parameters, "doc_id")
