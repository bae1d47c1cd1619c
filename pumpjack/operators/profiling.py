"""Column profiling and anomaly detection on daily metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    grouping,
    hour,
    lag,
    minute,
    second,
    stddev_samp,
    try_divide,
    when,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import day_of, seconds_between
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_top_n_per_key
from pumpjack.operators.reshape import explode_labelled_rows


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and its min and max as strings, in one scan."""
    grouping_flags = [(grouping(name) == 0).alias(f"_by_{name}") for name in columns]
    value_counts_df = df.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_rows"), *grouping_flags
    )
    column_stats = {
        name: {
            "row_count": sum_where(col(f"_by_{name}"), "_rows"),
            "null_count": sum_where(col(f"_by_{name}") & col(name).isNull(), "_rows"),
            "distinct_count": count(name),
            "min_value": F.min(name).cast("string"),
            "max_value": F.max(name).cast("string"),
        }
        for name in columns
    }
    return value_counts_df.select(explode_labelled_rows("column_name", column_stats))


def add_share_of_total(
    subset_df: DataFrame, counts_df: DataFrame, group_col: str, count_col: str
) -> DataFrame:
    """Add `share_pct` to a subset of `counts_df`: each row's count as a percentage of its full group's total."""
    totals_df = counts_df.groupBy(group_col).agg(F.sum(count_col).alias("_total"))
    return (
        lookup(subset_df, totals_df, group_col)
        .withColumn("share_pct", 100.0 * col(count_col) / col("_total"))
        .drop("_total")
    )


def get_top_values(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Return each column's `n` most frequent values as (column_name, value, row_count, value_rank, share_pct).

    Null counts as a value. Ties are broken by the value's string order, with nulls last.
    """
    values = {name: {"value": col(name).cast("string")} for name in columns}
    unpivoted_df = df.select(explode_labelled_rows("column_name", values))
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    top_values_df = get_top_n_per_key(
        counts_df, ["column_name"], "row_count desc, value nulls last", n, "value_rank"
    )
    return add_share_of_total(top_values_df, counts_df, "column_name", "row_count")


def get_longest_daily_gap(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return (day, value) with the longest gap in seconds for each day with at least two distinct timestamps.

    Gaps are computed within each second and then between seconds, so a day that contains a bulk load
    is distributed across many tasks.
    """
    timestamps_df = (
        df.select(timestamp_col).distinct().withColumn("day", day_of(timestamp_col))
    )
    timestamps_df = timestamps_df.withColumn(
        "second",
        hour(timestamp_col) * 3600 + minute(timestamp_col) * 60 + second(timestamp_col),
    )
    prev_timestamp = lag(timestamp_col).over(
        Window.partitionBy("day", "second").orderBy(timestamp_col)
    )
    per_second_df = (
        timestamps_df.withColumn(
            "pause", seconds_between(prev_timestamp, timestamp_col)
        )
        .groupBy("day", "second")
        .agg(
            F.min(timestamp_col).alias("earliest"),
            F.max(timestamp_col).alias("latest"),
            F.max("pause").alias("inside"),
        )
    )
    preceding_gap = seconds_between(
        lag("latest").over(Window.partitionBy("day").orderBy("second")), "earliest"
    )
    gaps_df = per_second_df.withColumn("pause", greatest("inside", preceding_gap))
    return (
        gaps_df.groupBy("day")
        .agg(F.max("pause").alias("value"))
        .where(all_not_null("value"))
    )


def flag_anomalies(
    daily_df: DataFrame,
    date_col: str,
    threshold: Column | float,
    series: Sequence[str] = (),
) -> DataFrame:
    """Add the `z_score` of `value` against all earlier days, and `is_anomaly` where its magnitude exceeds `threshold`.

    Expects one row per series and day, so the window size is bounded by the number of days. The score
    is null until the earlier values have non-zero variance.
    """
    history_window = (
        Window.partitionBy(*series)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    z_score = try_divide(
        col("value") - avg("value").over(history_window),
        stddev_samp("value").over(history_window),
    )
    has_variance = F.min("value").over(history_window) < F.max("value").over(
        history_window
    )
    scored_df = daily_df.withColumn("z_score", when(has_variance, F.round(z_score, 4)))
    return scored_df.withColumn("is_anomaly", is_true(F.abs("z_score") > threshold))
