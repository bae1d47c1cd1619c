"""Time series operators over each key's history.

A window sends all rows for a key to a single task. To limit skew, these operators either expect one row
per key and day, which bounds the partition size, or split each key's rows into smaller groups first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    min_by,
    month,
    quarter,
    row_number,
    sequence,
    spark_partition_id,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from pumpjack.functions.dates import date_literal, day_of
from pumpjack.functions.nulls import ColumnOrName, is_true, or_zero, all_not_null
from pumpjack.operators.joins import lookup
from pumpjack.storage.scratch import Scratch


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build a date dimension from `start` (inclusive) to `end` (exclusive). Fiscal periods match calendar periods."""
    offsets_df = spark.range((end - start).days)
    calendar_date = date_add(date_literal(start), col("id").cast("int"))
    return offsets_df.select(
        calendar_date.alias("calendar_date"),
        year(calendar_date).alias("fiscal_year"),
        quarter(calendar_date).alias("fiscal_quarter"),
        month(calendar_date).alias("fiscal_month"),
        dayofyear(calendar_date).alias("day_of_year"),
        *(
            trunc(calendar_date, period).alias(f"{period}_start")
            for period in ("month", "quarter", "year")
        ),
        (weekday(calendar_date) < 5).alias("is_weekday"),
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, pad_days: int = 0
) -> DataFrame:
    """Fill date gaps in series with one row per key and day, through `pad_days` after each key's last date.

    Added rows have null values and `is_filled` set. Each row generates the gap that follows it, so no join is needed.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gaps_df = daily_df.withColumn(
        "_gap", coalesce(datediff(next_date, date_col) - 1, lit(pad_days))
    )
    is_filled = col("_offset") > 0
    return gaps_df.withColumn("_offset", explode(sequence(lit(0), "_gap"))).select(
        *keys,
        date_add(date_col, "_offset").alias(date_col),
        *(
            when(~is_filled, col(name)).alias(name)
            for name in daily_df.columns
            if name not in {*keys, date_col}
        ),
        is_filled.alias("is_filled"),
    )


def trailing_sum(
    value_col: str,
    keys: Sequence[str],
    date_col: str,
    window_size: int,
    frame: str = "days",
) -> Column:
    """Sum the previous `window_size` calendar `days` or `rows` of a series with one row per key and day.

    Returns 0 if the frame falls entirely within a gap, and null on a key's first day, which has no history.
    """
    window = Window.partitionBy(*keys).orderBy(unix_date(date_col))
    trailing_window = {"days": window.rangeBetween, "rows": window.rowsBetween}[frame](
        -window_size, -1
    )
    return when(
        row_number().over(window) > 1, or_zero(F.sum(value_col).over(trailing_window))
    )


def forward_fill(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls with each column's last non-null value. Omit `keys` only for small, manually maintained sheets."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in columns}
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], date_col: str, id_col: str, continues: Column
) -> DataFrame:
    """Add `run_id`, the ID of the first record in each run of consecutive days (gaps and islands).

    Ordered by date and ID, a record extends the previous record's run if it satisfies `continues` and that
    record is exactly one day earlier. Only a day's first record can therefore extend a run, and only its
    last record's run can be extended, so runs are computed on one row per key and day.
    """
    daily_df = (
        df.where(all_not_null(date_col))
        .groupBy(*keys, date_col)
        .agg(
            F.min(id_col).alias("_first"),
            F.max(id_col).alias("_last"),
            min_by(continues, id_col).alias("_continues"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    daily_df = daily_df.withColumn(
        "_joins",
        is_true(
            col("_continues") & (datediff(date_col, lag(date_col).over(window)) == 1)
        ),
    )
    new_run_id = when(~col("_joins") | (col("_first") != col("_last")), col("_last"))
    active_run_id = last(new_run_id, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_ids_df = (
        daily_df.withColumn("run_id", active_run_id)
        .where("_joins")
        .select(col("_first").alias(id_col), "run_id")
    )
    return df.join(run_ids_df, id_col, "left").withColumn(
        "run_id", coalesce("run_id", id_col)
    )


def add_validity_intervals(
    changes_df: DataFrame, keys: Sequence[str], at: str, tiebreak: str
) -> DataFrame:
    """Add `valid_from`, `valid_to` (the day before the next change) and `recency` (1 for the latest change).

    The changes are range-partitioned evenly, and windows run within each partition. Results for a key that
    spans several partitions are combined using one summary row per partition.
    """
    partitioned_df = changes_df.repartitionByRange(*keys, at, tiebreak).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries come from sampling, so materialize the result to give both branches the same partition IDs.
    partitioned_df = Scratch(changes_df.sparkSession).keep(partitioned_df)

    later_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_size"), F.min(at).alias("_start"))
        .withColumns(
            {
                "_later": F.sum("_size").over(later_ranges_window),
                "_next": F.min("_start").over(later_ranges_window),
            }
        )
        .where(all_not_null("_later"))
    )
    recency_window = Window.partitionBy(*keys, "_range").orderBy(
        desc(at), desc(tiebreak)
    )
    ranked_df = partitioned_df.withColumns(
        {
            "_rank": row_number().over(recency_window),
            "_after": lag(at).over(recency_window),
        }
    )
    return lookup(
        ranked_df,
        boundaries_df,
        [*keys, "_range"],
        ["_later", "_next"],
        nulls_match=True,
    ).select(
        *changes_df.columns,
        day_of(at).alias("valid_from"),
        date_sub(day_of(coalesce("_after", "_next")), 1).alias("valid_to"),
        (col("_rank") + or_zero("_later")).alias("recency"),
    )
