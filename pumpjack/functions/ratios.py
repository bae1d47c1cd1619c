"""Safe division helpers that return null when the result would be undefined or meaningless."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from pumpjack.functions.nulls import ColumnOrName, to_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null unless the denominator is positive."""
    return when(to_column(denominator) > 0, try_divide(numerator, denominator))


def positive_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null unless both are positive."""
    return when(to_column(numerator) > 0, safe_divide(numerator, denominator))


def percent_change(value: Column, baseline: Column) -> Column:
    """Return the percent change from the baseline to two decimal places, or null if the baseline is zero."""
    return F.round(try_divide(value - baseline, baseline) * 100, 2)
