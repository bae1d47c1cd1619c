"""Row-level cleaning transformations for DataFrames. Each operator is a single projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pumpjack.functions.dates import month_of
from pumpjack.functions.masks import Mask
from pumpjack.functions.nulls import is_true
from pumpjack.functions.units import to_unit

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


def trim_strings(df: DataFrame, verbatim: Callable[[str], bool]) -> DataFrame:
    """Trim all strings, including those nested in structs and arrays, and convert blanks to null.

    Fields whose name satisfies `verbatim` are left unchanged.
    """

    def needs_trim(name: str, data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return any(needs_trim(field.name, field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return needs_trim(name, data_type.elementType)
        return isinstance(data_type, StringType) and not verbatim(name)

    def build_trim_expr(expr: str, name: str, data_type: DataType) -> str:
        if not needs_trim(name, data_type):
            return expr
        if isinstance(data_type, ArrayType):
            return f"transform({expr}, element -> {build_trim_expr('element', name, data_type.elementType)})"
        if isinstance(data_type, StructType):
            fields = ", ".join(
                build_trim_expr(f"{expr}.`{f.name}`", f.name, f.dataType)
                + f" as `{f.name}`"
                for f in data_type
            )
            return f"if({expr} is null, null, struct({fields}))"
        return f"if(trim({expr}) = '', null, trim({expr}))"

    return df.selectExpr(
        *(
            build_trim_expr(f"`{f.name}`", f.name, f.dataType) + f" as `{f.name}`"
            for f in df.schema
        )
    )


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select and cast the declared columns, given as name -> (source column, type).

    Values that cannot be cast become null, fractional values are rounded for integral types,
    and null booleans become false.
    """

    def cast_column(source: str, data_type: str) -> Column:
        value = col(source)
        if data_type in INTEGRAL_TYPES:
            value = value.try_cast("decimal(20,0)")
        return (
            is_true(value.try_cast(data_type))
            if data_type == "boolean"
            else value.try_cast(data_type)
        )

    return df.select(
        *(cast_column(*spec).alias(name) for name, spec in columns.items())
    )


def clean_nulls(
    df: DataFrame,
    defaults: Mapping[str, Any],
    sentinels: Mapping[str, Sequence[Any]] | None = None,
) -> DataFrame:
    """Replace each column's sentinel values with null, then fill nulls with the column's default."""
    cleaned = {
        name: when(~col(name).isin(*values), col(name))
        for name, values in (sentinels or {}).items()
    }
    filled = {
        name: coalesce(cleaned.get(name, name), lit(default))
        for name, default in defaults.items()
    }
    return df.withColumns(cleaned | filled)


def convert_units(
    df: DataFrame, conversions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add columns converted to oilfield units, given as name -> (metric column, unit)."""
    return df.withColumns(
        {name: to_unit(*conversion) for name, conversion in conversions.items()}
    )


def add_month_columns(df: DataFrame, *prefixes: str) -> DataFrame:
    """Add a `<prefix>_month` column for each `<prefix>_date` column."""
    return df.withColumns(
        {f"{prefix}_month": month_of(f"{prefix}_date") for prefix in prefixes}
    )


def add_changed_at(df: DataFrame, *sync_time_cols: str) -> DataFrame:
    """Add `changed_at`, the latest non-null sync timestamp across a row and its joined parents."""
    return df.withColumn("changed_at", greatest(*sync_time_cols))


def mask_columns(df: DataFrame, policies: Mapping[str, Mask]) -> DataFrame:
    """Apply each masking policy to its column. Raises an error if a column does not exist."""
    return df.withColumns({name: mask(col(name)) for name, mask in policies.items()})


def apply_report_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select columns and rename them to report labels, given as column -> label. Labels may contain spaces."""
    return df.select(*(col(name).alias(label) for name, label in labels.items()))
