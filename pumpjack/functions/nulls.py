"""Null handling for predicates, sums and strings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, trim

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    # `F.expr` needs a sixth as many JVM calls as `F.col`, which also records its call site.
    return expr(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition as a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def all_not_null(*column_names: str) -> Column:
    """Check whether all the named columns are non-null."""
    return expr(" and ".join(f"{name} is not null" for name in column_names))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(*values: ColumnOrName) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, values))


def clean_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and convert blank strings to null."""
    return nullif(trim(text), lit(""))
