"""Helpers for running a single model, used by the mart entry points.

Keyword arguments override `Settings`. Without an `output_dir`, tables are written to a new directory under
`spark.checkpoint.dir`, which is removed when the application ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pumpjack.functions.dates import month_start_before
from pumpjack.plans.audit import run_data_tests
from pumpjack.plans.build import Build
from pumpjack.plans.incremental import LoadOptions
from pumpjack.plans.model import Model
from pumpjack.plans.staging import get_required_change_feeds, staged_table
from pumpjack.plans.warehouse import Warehouse
from pumpjack.settings import Settings
from pumpjack.sources.feed import Feed
from pumpjack.storage.history import diff_versions


def evaluate(
    spark: SparkSession, source_dir: str, view: Model, **settings: Any
) -> DataFrame:
    """Return a model as a lazy DataFrame over the raw tables."""
    return Warehouse(spark, source_dir, settings=Settings(**settings)).frame(view)


def evaluate_with_tests(
    spark: SparkSession, source_dir: str, view: Model, **settings: Any
) -> DataFrame:
    """Run a model's data tests and, if they pass, return it as a lazy DataFrame over the raw tables."""
    warehouse = Warehouse(spark, source_dir, settings=Settings(**settings))
    run_data_tests(warehouse, view, warehouse.frame(view))
    return warehouse.frame(view)


def store(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    tables: Sequence[Model],
    staged_feeds: Sequence[Feed] = (),
    **settings: Any,
) -> Warehouse:
    """Stage any `staged_feeds`, then write, test and publish the tables, and return a warehouse that reads them."""
    warehouse = Warehouse(
        spark, source_dir, output_dir, Settings(**settings), staged_feeds
    )
    Build(warehouse, tables).run()
    return warehouse


def publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    table: Model,
    *related_tables: Model,
    **settings: Any,
) -> DataFrame:
    """Materialize `table` and any related tables, and return the published rows of `table`."""
    return store(
        spark, source_dir, output_dir, [table, *related_tables], **settings
    ).frame(table)


def run_incremental_loads(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    table: Model,
    with_parents: bool = False,
    cutoffs: Sequence[date] | None = None,
    **settings: Any,
) -> DataFrame:
    """Bring an incremental table up to date in a series of loads, and return its published rows.

    Every load except the last ends before one of the `cutoffs`. By default, older history is one load and each
    of the two months before the as-of date is another, so a long backfill is safely published before recent
    data is processed. Loads that have already been applied are skipped.
    `with_parents` also loads the facts' parent records from the same feed incrementally.

    The record kinds that the table needs from that feed are kept in the feed's staged table. A backfill reads
    the raw history and also builds the staged table for subsequent loads.
    """
    staged_feeds = [
        records
        for records in get_required_change_feeds([table])
        if records.feed == table.incremental.facts.feed
    ]
    warehouse = Warehouse(spark, source_dir, output_dir, Settings(**settings))
    if warehouse.table(table).current():
        warehouse = Warehouse(
            spark, source_dir, output_dir, warehouse.settings, staged_feeds
        )
    if cutoffs is None:
        last_month = month_start_before(warehouse.settings.as_of)
        cutoffs = [month_start_before(last_month), last_month]
    loads = [*(LoadOptions(cutoff, with_parents) for cutoff in cutoffs), LoadOptions()]
    Build(warehouse, [table, *map(staged_table, staged_feeds)], loads).run()
    return warehouse.frame(table)


def load_and_diff_since(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    tables: Sequence[Model],
    day: date,
    **settings: Any,
) -> dict[Model, DataFrame]:
    """Load incremental tables up to `day` (exclusive), then fully, and return the `diff_rows` of the two versions.

    A table that is already loaded past `day` must have an earlier load that ended on that cutoff.
    """
    warehouse = Warehouse(spark, source_dir, output_dir, Settings(**settings))
    outcomes = Build(warehouse, tables, [LoadOptions(until=day), LoadOptions()]).run()

    def get_changes(model: Model) -> DataFrame:
        table, (old_version, new_version) = (
            warehouse.table(model),
            outcomes[model.name].versions,
        )
        if old_version.notes["loaded_until"] > day.isoformat():
            old_version = next(
                (
                    version
                    for version in table.history()
                    if version.notes["loaded_until"] == day.isoformat()
                ),
                None,
            )
        if old_version is None:
            raise ValueError(
                f"{model.name} is past {day}, and none of its loads ended there"
            )
        return diff_versions(table, old_version, new_version)

    return {model: get_changes(model) for model in tables}
