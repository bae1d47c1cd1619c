"""Month-end completion counts by status."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, explode, lead

from pumpjack.functions.dates import (
    date_literal,
    month_start_before,
    month_of,
    month_range,
)
from pumpjack.functions.nulls import all_not_null
from pumpjack.marts.production.readings import STATUS_ENTRIES
from pumpjack.operators.matching import apply_aliases
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import model
from pumpjack.sources.seeds import read_seed
from pumpjack.storage.scratch import Scratch

DEFAULT_ALIAS_FILE = Path(__file__).with_name("status_aliases.csv")
ALIAS_SCHEMA = "alias string, status string"
STATUS_COLUMNS = ["status", "is_mapped"]


@model(STATUS_ENTRIES, key=["status_month", "status"])
def monthly_status_counts(
    entries: DataFrame, *, as_of: date, status_alias_file: str | None
) -> DataFrame:
    """Count completions by standardized status and month, through the month before the as-of date.

    Each completion contributes a +1 delta in the month it enters a status and a -1 delta in the month it leaves.
    Only the running totals are exploded across months, which avoids generating a row per completion per month.
    """
    spark = entries.sparkSession
    last_month = date_literal(month_start_before(as_of))
    aliases = read_seed(
        spark,
        status_alias_file or Scratch(spark).share(DEFAULT_ALIAS_FILE),
        ALIAS_SCHEMA,
    )
    aliases = aliases.union(aliases.select("status", "status"))

    month = col("status_month")
    filtered = entries.withColumn("status_month", month_of("dttm")).where(
        all_not_null("idrecparent") & (month <= last_month)
    )
    intervals = get_first_per_key(
        filtered, ["idrecparent", "status_month"], "dttm desc, idrec desc"
    )
    intervals = intervals.withColumn(
        "left_in", lead(month).over(Window.partitionBy("idrecparent").orderBy(month))
    )
    deltas = intervals.selectExpr(
        "entry_type", "stack(2, status_month, 1, left_in, -1) as (status_month, step)"
    )
    net_deltas = (
        deltas.where(all_not_null("status_month"))
        .groupBy("entry_type", month)
        .agg(F.sum("step").alias("step"))
    )

    mapped = apply_aliases(
        net_deltas, "entry_type", aliases, standard="status", into="label"
    )
    mapped = mapped.withColumns(
        {"status": coalesce("label", "entry_type"), "is_mapped": all_not_null("label")}
    )
    status_window = Window.partitionBy(*STATUS_COLUMNS).orderBy(month)
    end_month = coalesce(add_months(lead(month).over(status_window), -1), last_month)
    return (
        mapped.groupBy(*STATUS_COLUMNS, month)
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"completions": F.sum("step").over(status_window), "until": end_month}
        )
        .where("completions > 0")
        .select(
            explode(month_range(month, "until")).alias("status_month"),
            *STATUS_COLUMNS,
            "completions",
        )
    )
