"""Change data feed for consumers of incremental tables: the rows that a load inserted, updated and deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from pumpjack.functions.dates import month_start_before
from pumpjack.marts.planning.series import daily_forecast
from pumpjack.marts.production.volumes import production_daily
from pumpjack.marts.subledger.partners import revenue_distribution
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.lookups import LOSSLESS_JSON_OPTIONS
from pumpjack.plans.model import Model
from pumpjack.plans.run import load_and_diff_since
from pumpjack.settings import Settings
from pumpjack.storage.history import CHANGE_COLUMNS

# Tables that are replicated to downstream systems.
CHANGE_TRACKED_TABLES = (daily_forecast, production_daily, revenue_distribution)


def table_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tables: Sequence[Model] = CHANGE_TRACKED_TABLES,
    since: date | None = None,
    **settings: Any,
) -> DataFrame:
    """Update tables and return the rows changed by data synced on or after `since` (default: start of last month).

    The `key`, `before` and `after` columns are serialized as JSON so that all tables share one change feed schema.
    """
    since = since or month_start_before(Settings(**settings).as_of)
    json_columns = {
        name: to_json(name, LOSSLESS_JSON_OPTIONS)
        for name in ("key", "before", "after")
    }
    changes_by_table = load_and_diff_since(
        spark, source_dir, output_dir, tables, since, **settings
    )
    change_feed_df = union_tagged(
        {
            table.name: df.withColumns(json_columns)
            for table, df in changes_by_table.items()
        },
        "table_name",
    )
    return change_feed_df.select("table_name", "key", *CHANGE_COLUMNS)
