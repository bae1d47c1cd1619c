"""Entry points that build a complete mart from the raw tables.

Each job writes its tables under `output_dir`: incremental tables are merged and the rest are overwritten.
A table that fails its tests is not published and blocks its downstream tables. Each job returns one row per
table with its row count and duplicate key count, both computed from the stored files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from pumpjack.functions.nulls import or_zero
from pumpjack.marts.production.readings import completion_measurements
from pumpjack.marts.subledger.references import share_references
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.audit import get_key_check_result
from pumpjack.plans.build import Build
from pumpjack.plans.catalog import JOBS
from pumpjack.plans.model import Model
from pumpjack.plans.staging import get_required_change_feeds
from pumpjack.plans.warehouse import Warehouse
from pumpjack.settings import DEFAULT_AS_OF, Settings

# The control total column that accountants use to reconcile each partner mart with its source.
CONTROL_COLUMNS = {
    "partner_billing": "amount",
    "revenue_distribution": "amount",
    "owner_statements": "net",
    "payable_activity": "remaining",
}


def build_mart(
    job: str,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    as_of: date,
    summary_marts: Sequence[Model] | None = None,
    extra_aggregates: Callable[[Model, DataFrame], list[Column]] = lambda mart, df: [],
) -> DataFrame:
    """Materialize only the given job's tables. Dependencies from other jobs are computed on the fly.

    Returns a summary of `summary_marts` (the job's tables by default), including any `extra_aggregates`.
    """
    warehouse = Warehouse(
        spark,
        source_dir,
        output_dir,
        Settings(as_of=as_of),
        get_required_change_feeds(JOBS[job]),
    )
    outcomes = Build(warehouse, JOBS[job]).run()

    def summarize(mart: Model) -> DataFrame:
        df = warehouse.frame(mart)
        duplicate_count = sum(
            get_key_check_result(outcomes[table.name].checks).failures
            for table in mart.stored_parts
        )
        counts = count("*").alias("row_count"), lit(duplicate_count).cast(
            "bigint"
        ).alias("duplicate_keys")
        return df.agg(*counts, *extra_aggregates(mart, df))

    return union_tagged(
        {mart.name: summarize(mart) for mart in summary_marts or JOBS[job]},
        "table_name",
    )


def well_master_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the well spine, golden records, classifications, conflicts and data quality summary."""
    return build_mart("well_master", spark, source_dir, output_dir, as_of)


def finance_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the account, party, ledger, operating statement, receivables and check register tables."""
    return build_mart("finance", spark, source_dir, output_dir, as_of)


def planning_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the forecast, economics and reserve scenario well tables."""
    return build_mart("planning", spark, source_dir, output_dir, as_of)


def production_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the tables used by the engineering reports, from well headers to the price curve."""
    return build_mart("production", spark, source_dir, output_dir, as_of)


def field_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the asset and fact tables for the second production system."""
    return build_mart("field", spark, source_dir, output_dir, as_of)


def drilling_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the drilling star schema, linked to the golden well records."""
    return build_mart("drilling", spark, source_dir, output_dir, as_of)


def well_facts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the production facts linked to golden wells, reporting distinct wells and unresolved rows per table."""

    def build_coverage_aggregates(mart: Model, df: DataFrame) -> list[Column]:
        counts = [
            count_distinct("eid").alias("wells"),
            count_if(isnull("eid")).alias("unresolved_rows"),
        ]
        return counts if "eid" in df.columns else []

    standalone_tables = [
        table
        for table in JOBS["well_facts"]
        if table not in completion_measurements.stored_parts
    ]
    return build_mart(
        "well_facts",
        spark,
        source_dir,
        output_dir,
        as_of,
        [*standalone_tables, completion_measurements],
        build_coverage_aggregates,
    )


def subledger_marts_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Warn about orphans, then build ownership, partner billing, revenue and payables and report control totals."""

    def build_control_total(mart: Model, df: DataFrame) -> list[Column]:
        total = (
            or_zero(F.sum(CONTROL_COLUMNS[mart.name]))
            if mart.name in CONTROL_COLUMNS
            else lit(None)
        )
        return [total.cast("decimal(38,2)").alias("control_total")]

    marts = [table for table in JOBS["partners"] if table is not share_references]
    return build_mart(
        "partners", spark, source_dir, output_dir, as_of, marts, build_control_total
    )
