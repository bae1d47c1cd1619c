"""Release check that incremental loads produce the same result as a full refresh."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.drilling.activity import drilling_costs
from pumpjack.marts.ledger.statement import operating_statement_lines
from pumpjack.marts.production.readings import meter_readings
from pumpjack.marts.production.volumes import production_daily
from pumpjack.marts.subledger.partners import revenue_distribution
from pumpjack.operators.checks import differing_rows
from pumpjack.operators.reshape import outer_join_summaries, count_rows_by_table
from pumpjack.plans.build import Build
from pumpjack.plans.incremental import LoadOptions
from pumpjack.plans.model import Model
from pumpjack.plans.warehouse import Warehouse
from pumpjack.storage.layout import Layout
from pumpjack.storage.scratch import new_folder

VALIDATED_TABLES = (
    operating_statement_lines,
    production_daily,
    meter_readings,
    revenue_distribution,
    drilling_costs,
)
CUTOFFS = (date(2024, 1, 1), date(2025, 1, 1))
# Full refresh and diff tables need no sorting, because they are only read in full and never merged into.
UNSORTED = Layout(read_whole=True)


def _build_diff_model(full_model: Model, incremental_model: Model) -> Model:
    def compare(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
        return differing_rows(expected_df, actual_df, incremental_model.key)

    return Model(
        f"differences/{incremental_model.name}",
        compare,
        [full_model, incremental_model],
        key=incremental_model.key,
        layout=UNSORTED,
    )


def refresh_validation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tables: Sequence[Model] = VALIDATED_TABLES,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Build each table both as a full refresh and incrementally, and count the rows that differ.

    The last load is replayed to check idempotency. Both builds and the differing rows are kept for inspection
    in a new directory under `output_dir`, so live tables are never modified.
    """
    warehouse = Warehouse(
        spark, source_dir, new_folder(spark, "validation", under=output_dir)
    )
    full_models = {
        table: replace(
            table, name=f"full/{table.name}", layout=UNSORTED, incremental=None
        )
        for table in tables
    }
    diff_models = {
        table: _build_diff_model(full_models[table], table) for table in tables
    }
    loads = [
        *(LoadOptions(until=cutoff) for cutoff in cutoffs),
        LoadOptions(),
        LoadOptions(since=cutoffs[-1]),
    ]
    Build(
        warehouse, [*tables, *full_models.values(), *diff_models.values()], loads
    ).run()

    count_dfs = [
        count_rows_by_table(
            {table.name: warehouse.frame(full_models[table]) for table in tables},
            "full_rows",
        ),
        count_rows_by_table(
            {table.name: warehouse.frame(table) for table in tables}, "incremental_rows"
        ),
        count_rows_by_table(
            {table.name: warehouse.frame(diff_models[table]) for table in tables},
            "differing_rows",
        ),
    ]
    return outer_join_summaries(count_dfs, ["table_name"])
