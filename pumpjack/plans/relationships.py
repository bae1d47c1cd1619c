"""Referential integrity tests for well, job and wellbore keys in the stored production and drilling marts."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.nulls import all_not_null
from pumpjack.marts.drilling import activity, completions, jobs, wellbores
from pumpjack.marts.performance.scorecard import well_scorecard
from pumpjack.marts.production import downtime, readings, volumes
from pumpjack.marts.wells.golden import golden_wells
from pumpjack.operators.checks import ERROR, WARN
from pumpjack.operators.joins import keep_matching, lookup
from pumpjack.operators.reshape import union_all, union_tagged
from pumpjack.plans.build import Build
from pumpjack.plans.model import Model, model
from pumpjack.plans.staging import get_required_change_feeds
from pumpjack.plans.warehouse import Warehouse
from pumpjack.settings import DEFAULT_AS_OF, Settings


class Relationship(NamedTuple):
    """A foreign key from the `children` tables to the rows of `parent` that satisfy the SQL predicate `among`."""

    parent: Model
    among: str
    children: list[Model]


JOB_FACTS = [
    activity.drilling_costs,
    activity.drilling_time,
    activity.npt_and_safety_events,
    completions.stimulations,
]
WELLBORE_TABLES = [wellbores.wellbore_zones, wellbores.survey_stations]
WELL_FACTS = [
    volumes.production_daily,
    volumes.production_monthly,
    downtime.downtime_events,
    readings.meter_readings,
    readings.distribution_daily,
    readings.production_targets,
    readings.tank_inventory,
    readings.lift_readings,
    readings.completion_measurements,
    jobs.drilling_jobs,
    *JOB_FACTS,
    completions.well_equipment,
    *WELLBORE_TABLES,
    well_scorecard,
]
RELATIONSHIPS = {
    "eid": Relationship(golden_wells, "true", WELL_FACTS),
    "job_id": Relationship(
        jobs.drilling_jobs,
        "true",
        [jobs.job_plan_variance, *JOB_FACTS, activity.daily_drilling],
    ),
    "wellbore_id": Relationship(
        wellbores.wellbore_zones, "kind = 'wellbore'", WELLBORE_TABLES
    ),
}
# Violations of these foreign keys are errors; all others are warnings.
ERROR_SEVERITY_COLUMNS = [
    (jobs.drilling_jobs, "eid"),
    (wellbores.wellbore_zones, "eid"),
    (well_scorecard, "eid"),
]

TESTED_COLUMNS = [
    (child, column)
    for column, relationship in RELATIONSHIPS.items()
    for child in relationship.children
]
MARTS = list(dict.fromkeys([golden_wells, *(child for child, _ in TESTED_COLUMNS)]))
REFERENCE_COLUMNS = ["table_name", "column_name", "value"]


@model(*MARTS)
def mart_references(*tables: DataFrame) -> DataFrame:
    """Return every tested foreign key value, with its row's primary key and contents as JSON."""
    dfs_by_mart = dict(zip(MARTS, tables))
    return union_all(
        dfs_by_mart[child].select(
            lit(child.name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("value"),
            to_json(struct(*child.key)).alias("row_key"),
            to_json(struct("*")).alias("row"),
        )
        for child, column in TESTED_COLUMNS
    )


@model(
    mart_references,
    *(relationship.parent for relationship in RELATIONSHIPS.values()),
    key=REFERENCE_COLUMNS,
    shared=True,
)
def referenced_values(references: DataFrame, *parents: DataFrame) -> DataFrame:
    """Count rows per table and foreign key value, and flag orphans. Values are aggregated before any join."""
    parent_keys = {
        column: parent_df.where(relationship.among).select(col(column).alias("value"))
        for (column, relationship), parent_df in zip(RELATIONSHIPS.items(), parents)
    }
    value_counts_df = references.groupBy(*REFERENCE_COLUMNS).count()
    joined_df = lookup(
        value_counts_df,
        union_tagged(parent_keys, "column_name"),
        ["column_name", "value"],
        {"parent": "value"},
    )
    return joined_df.withColumn(
        "is_orphan", all_not_null("value") & ~all_not_null("parent")
    ).drop("parent")


@model(mart_references, referenced_values, key=["table_name", "column_name", "row_key"])
def relationship_failures(references: DataFrame, values: DataFrame) -> DataFrame:
    """Return the rows with orphaned foreign keys, for inspection."""
    return keep_matching(references, values.where("is_orphan"), REFERENCE_COLUMNS)


@model(referenced_values, key=["table_name", "column_name"])
def relationship_results(values: DataFrame) -> DataFrame:
    """Return one test result per foreign key, including those of empty tables."""
    counts = {
        "null_rows": sum_where(~all_not_null("value"), "count"),
        "checked_rows": sum_where(all_not_null("value"), "count"),
        "orphan_rows": sum_where(col("is_orphan"), "count"),
        "orphan_keys": count_if("is_orphan"),
    }
    counts_df = values.groupBy("table_name", "column_name").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    test_definitions = [
        (
            child.name,
            column,
            RELATIONSHIPS[column].parent.name,
            ERROR if (child, column) in ERROR_SEVERITY_COLUMNS else WARN,
        )
        for child, column in TESTED_COLUMNS
    ]
    tests_df = values.sparkSession.createDataFrame(
        test_definitions, ["table_name", "column_name", "parent_table", "severity"]
    )
    return (
        lookup(tests_df, counts_df, ["table_name", "column_name"])
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            "parent_table",
            *counts,
            "severity",
            when(col("orphan_rows") == 0, "pass")
            .otherwise(col("severity"))
            .alias("status"),
        )
    )


def mart_relationship_tests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Test the stored marts, building only those that are missing, and store the results and the failing rows."""
    tables = [table for mart in MARTS for table in mart.stored_parts]
    warehouse = Warehouse(
        spark,
        source_dir,
        output_dir,
        Settings(as_of=as_of),
        get_required_change_feeds(tables),
    )
    Build(
        warehouse,
        [*tables, relationship_failures, relationship_results],
        only_if_missing=tables,
    ).run()
    return warehouse.frame(relationship_results)
