"""Data quality checks that return their results as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.nulls import is_true, or_zero, all_not_null
from pumpjack.operators.changes import sum_signed_counts
from pumpjack.operators.reshape import explode_labelled_rows, union_tagged

ERROR = "error"
WARN = "warn"
UNIQUE_KEY = "unique_key"


@dataclass(frozen=True)
class Rule:
    """A row-level check. `fails` builds the failure condition; rows where it evaluates to null pass."""

    name: str
    fails: Callable[[], Column]
    severity: str = ERROR


def not_null(column: str, severity: str = ERROR) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"{column}_not_null", lambda: col(column).isNull(), severity)


def accepted_values(column: str, values: Sequence[Any], severity: str = ERROR) -> Rule:
    """Require the column's non-null values to be in `values`."""
    return Rule(f"{column}_accepted", lambda: ~col(column).isin(*values), severity)


def in_range(
    column: str, low: Any = None, high: Any = None, severity: str = ERROR
) -> Rule:
    """Require the column's non-null values to be within the inclusive bounds, either of which may be omitted."""
    return Rule(
        f"{column}_in_range",
        lambda: (col(column) < lit(low)) | (col(column) > lit(high)),
        severity,
    )


def max_length(column: str, max_chars: int, severity: str = ERROR) -> Rule:
    """Require the column's values to be at most `max_chars` characters long."""
    return Rule(f"{column}_length", lambda: length(column) > max_chars, severity)


def expression(name: str, sql: str, severity: str = ERROR) -> Rule:
    """Require the SQL condition to be true or null."""
    return Rule(name, lambda: ~expr(sql), severity)


def check_rows(df: DataFrame, rules: Sequence[Rule], id_column: str) -> DataFrame:
    """Run all rules in one scan and return (rule, severity, checked_rows, failing_rows, first_failing_id, passed)."""
    metrics = {
        rule.name: {
            "severity": lit(rule.severity),
            "checked_rows": F.count("*"),
            "failing_rows": count_if(rule.fails()),
            "first_failing_id": F.min(when(rule.fails(), col(id_column))),
        }
        for rule in rules
    }
    return df.select(explode_labelled_rows("rule", metrics)).withColumn(
        "passed", col("failing_rows") == 0
    )


def check_table(
    df: DataFrame, key: Sequence[str], rules: Sequence[Rule] = (), sign: str = "1"
) -> DataFrame:
    """Check key uniqueness and all rules in one scan and return (rule, severity, checked_rows, failures).

    For `unique_key`, `failures` is the number of duplicated key values. If `sign` evaluates to 1 for incoming rows
    and -1 for all existing rows with the same keys, the result is the delta to the table's check results.
    """
    failure_counts = [
        sum_where(rule.fails(), expr(sign)).alias(f"_fails_{index}")
        for index, rule in enumerate(rules)
    ]
    row_counts = count_if(expr(f"{sign} > 0")).alias("_entering"), count_if(
        expr(f"{sign} < 0")
    ).alias("_leaving")
    failures = {
        UNIQUE_KEY: (ERROR, expr("count_if(_entering > 1) - count_if(_leaving > 1)"))
    }
    failures |= {
        rule.name: (rule.severity, or_zero(F.sum(f"_fails_{index}")))
        for index, rule in enumerate(rules)
    }
    checked_rows = or_zero(expr("sum(_entering - _leaving)"))
    metrics = {
        name: {
            "severity": lit(severity),
            "checked_rows": checked_rows,
            "failures": count,
        }
        for name, (severity, count) in failures.items()
    }
    return (
        df.groupBy(*key)
        .agg(*row_counts, *failure_counts)
        .select(explode_labelled_rows("rule", metrics))
    )


def duplicate_keys(df: DataFrame, key: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return the key values that occur more than once, with `record_count` and any extra aggregates."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("record_count"), *extra_aggs)
        .where(col("record_count") > 1)
    )


def check_references(
    child_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check foreign keys in one scan and return (reference, checked_rows, orphan_rows, orphan_keys, passed).

    `parents` maps each foreign key column to a single-column DataFrame of its distinct valid values.
    References are aggregated by value before the join.
    """
    return check_reference_counts(count_references(child_df, list(parents)), parents)


def count_references(
    child_df: DataFrame, columns: Sequence[str], sign: str = "1"
) -> DataFrame:
    """Count rows per non-null value of each column as (reference, value, n). Rows with a negative `sign` subtract."""
    values = {
        column: {"value": col(column).cast("string"), "n": expr(sign)}
        for column in columns
    }
    return sum_signed_counts(
        child_df.select(explode_labelled_rows("reference", values)).where(
            all_not_null("value")
        )
    )


def check_reference_counts(
    counts: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the `check_references` result from the output of `count_references`."""
    parent_keys = {
        column: keys.select(
            keys[0].cast("string").alias("value"), lit(True).alias("found")
        )
        for column, keys in parents.items()
    }
    counts_to_check = counts.where(col("reference").isin(*parents))
    joined = counts_to_check.join(
        union_tagged(parent_keys, "reference"), ["reference", "value"], "left"
    )

    def build_metrics(column: str) -> dict[str, Column]:
        is_checked = col("reference") == column
        is_orphan = is_checked & col("found").isNull()
        return {
            "checked_rows": sum_where(is_checked, "n"),
            "orphan_rows": sum_where(is_orphan, "n"),
            "orphan_keys": count_if(is_orphan),
        }

    results = joined.select(
        explode_labelled_rows(
            "reference", {column: build_metrics(column) for column in parents}
        )
    )
    return results.withColumn("passed", col("orphan_rows") == 0)


def differing_rows(
    expected: DataFrame, actual: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Return the keys whose rows differ, with the `expected` and `actual` rows as structs (null if missing).

    The comparison is null-safe, and doubles are compared using the relative `tolerance`.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"expected.`{name}`"), col(f"actual.`{name}`")

    def field_matches(field: StructField) -> Column:
        expected_col, actual_col = get_column_pair(field.name)
        if not isinstance(field.dataType, DoubleType):
            return expected_col.eqNullSafe(actual_col)
        is_close = F.abs(expected_col - actual_col) <= tolerance * greatest(
            F.abs(expected_col), F.abs(actual_col)
        )
        return expected_col.eqNullSafe(actual_col) | is_true(is_close)

    def add_exists_flag(df: DataFrame, side: str) -> DataFrame:
        return df.select(*expected.columns, lit(True).alias("_exists")).alias(side)

    def build_row_struct(side: str) -> Column:
        row = struct(*(f"{side}.`{name}`" for name in expected.columns))
        return when(col(f"{side}._exists"), row).alias(side)

    rows_match = all_not_null("expected._exists", "actual._exists")
    for field in expected.schema:
        rows_match &= field_matches(field)
    # Join on individual columns: Spark can sort those by prefix, whereas a struct key needs full row comparisons.
    join_conditions = [
        expected_col.eqNullSafe(actual_col)
        for expected_col, actual_col in map(get_column_pair, key)
    ]
    mismatches = (
        add_exists_flag(expected, "expected")
        .join(add_exists_flag(actual, "actual"), join_conditions, "full")
        .where(~rows_match)
    )
    return mismatches.select(
        *(coalesce(*get_column_pair(name)).alias(name) for name in key),
        build_row_struct("expected"),
        build_row_struct("actual"),
    )
