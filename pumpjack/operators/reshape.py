"""Union and unpivot operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, explode, first, inline, lit, struct

from pumpjack.functions.nulls import ColumnOrName, all_not_null, to_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source label in `tag_col`."""
    return union_all(
        df.select(lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def union_distinct_keys(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct keys across all DataFrames, excluding keys with any null column."""
    return union_all(dfs).dropna().distinct()


def count_rows_by_table(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the `table_name` and row count of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    table_names_df = spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    tagged_rows_df = union_tagged(
        {name: df.selectExpr("1 as _row") for name, df in tables.items()}, "table_name"
    )
    return (
        union_all([tagged_rows_df, table_names_df])
        .groupBy("table_name")
        .agg(count("_row").alias(count_col))
    )


def outer_join_summaries(
    summaries: Sequence[DataFrame],
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Combine per-key summaries, equivalent to a null-safe full outer join.

    Uses one shuffle for any number of summaries, into `num_partitions` partitions or the session default.
    """
    unioned_df = (
        union_all(summaries).repartition(num_partitions, *keys)
        if num_partitions
        else union_all(summaries)
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned_df.columns
        if name not in keys
    ]
    return (
        unioned_df.groupBy(*keys).agg(*agg_exprs) if len(summaries) > 1 else unioned_df
    )


def explode_labelled_rows(
    label_col: str, rows_by_label: Mapping[str, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator for `select` that emits one row per label -> {column: value} entry, in one scan."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *(to_column(value).alias(column) for column, value in values.items()),
        )
        for label, values in rows_by_label.items()
    ]
    return inline(array(*structs))


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot metric columns into (id_cols, metric, category, value) rows, dropping null values."""
    metrics = {
        metric: {"category": lit(category), "value": metric}
        for category, metric_cols in categories.items()
        for metric in metric_cols
    }
    return df.select(*id_cols, explode_labelled_rows("metric", metrics)).where(
        all_not_null("value")
    )
