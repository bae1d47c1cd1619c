"""Top-N selection and deduplication per key using window functions.

Each rank is filtered immediately after it is computed. This lets Spark also apply the limit on the map side,
so each task shuffles only a few rows per group, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pumpjack.functions.aggregates import max_where
from pumpjack.functions.nulls import all_not_null


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key in the SQL sort order `order_by`, numbered from 1 in `rank_col`."""
    row_number = expr(
        f"row_number() over (partition by {', '.join(keys)} order by {order_by})"
    )
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def get_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate to the first row per key; null keys form their own group. End `order_by` with a tie-breaker.

    In Spark SQL, `desc` sorts nulls last, so a row with a null date never outranks a dated one.
    """
    return get_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_first_with_ties(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return all rows per key that rank first in an SQL sort order. Tied rows are shuffled to a single task."""
    rank = expr(f"rank() over (partition by {', '.join(keys)} order by {order_by})")
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def get_rows_at_latest_date(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return all rows at each key's latest date. Aggregate first, as tied rows are shuffled to a single task."""
    return get_first_with_ties(
        df.where(all_not_null(date_col)), keys, f"{date_col} desc"
    )


def get_latest_and_prior(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `latest_<column>` from its first row and `prior_<column>` from its second."""
    rank_by_prefix = {"latest": 1, "prior": 2}
    agg_exprs = [
        max_where(col("_rank") == rank, name).alias(f"{prefix}_{name}")
        for prefix, rank in rank_by_prefix.items()
        for name in columns
    ]
    return (
        get_top_n_per_key(df, keys, order_by, len(rank_by_prefix), "_rank")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
