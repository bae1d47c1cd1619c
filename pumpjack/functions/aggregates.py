"""Aggregate expressions. All support map-side partial aggregation, so hot keys do not cause skew."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    max_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from pumpjack.functions.nulls import ColumnOrName, or_zero, to_column


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum the value over rows matching the condition, returning 0 if there are no values to sum."""
    return or_zero(F.sum(when(condition, to_column(value))))


def max_where(condition: Column, value: ColumnOrName) -> Column:
    """Return the maximum value among rows matching the condition."""
    return F.max(when(condition, to_column(value)))


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return sum(value * weight) / sum(weight). Weights of null values still count in the denominator."""
    return try_divide(F.sum(to_column(value) * to_column(weight)), F.sum(weight))


def time_of_max(value: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Return the timestamp of the maximum value, breaking ties by the latest timestamp."""
    return max_by(timestamp, struct(value, timestamp))


def join_distinct_sorted(label: ColumnOrName) -> Column:
    """Return the distinct non-null labels, sorted and comma-separated. Intended for low-cardinality columns."""
    return array_join(sort_array(collect_set(label)), ", ")
