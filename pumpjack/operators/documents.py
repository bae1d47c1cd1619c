"""Parse JSON documents once into VARIANT values, then read them with any declared schema.

Malformed or unexpected document content never fails a job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode_outer,
    expr,
    inline_outer,
    posexplode,
    regexp_extract,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from pumpjack.functions.dates import parse_iso_date
from pumpjack.functions.nulls import ColumnOrName, clean_text, all_not_null

# A plain cast would also accept `NaN`, `Infinity` and `30d`.
NUMERIC_PATTERN = r"^ *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *\z"

SERIES_SCHEMA = "array<struct<phase string, series array<struct<startDate string, volumes array<string>>>>>"


def parse_variant(text: str) -> Column:
    """Parse a JSON string column into a VARIANT, returning null for malformed documents.

    Duplicate keys in an object count as malformed, unless `spark.sql.variant.allowDuplicateKeys` is set.
    """
    # The parser ignores anything after the first value. To reject trailing content, wrap the text in an array with
    # its own hash, which it cannot contain. The hash is the second element only if the text is exactly one document.
    wrapped_expr = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    unwrapped_expr = f"if(try_variant_get(pair, '$[1]', 'long') = xxhash64({text}), try_variant_get(pair, '$[0]'), null)"
    return expr(f"transform(array({wrapped_expr}), pair -> {unwrapped_expr})[0]")


def parse_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Replace a JSON column with values of the given schema. Accepts VARIANT (as in staged feeds) or strings.

    A malformed document becomes null. In a well-formed one, a value that does not match its declared
    type becomes null without affecting the other values.
    """
    document = (
        col(column)
        if isinstance(df.schema[column].dataType, VariantType)
        else parse_variant(column)
    )
    # Use a generator so the value is evaluated once; a projection would be inlined into every downstream filter.
    return df.withColumn(
        column, explode_outer(array(try_variant_get(document, "$", schema)))
    )


def json_number(text: ColumnOrName) -> Column:
    """Cast a `string` field holding a finite JSON number or numeric string to double; anything else is null."""
    number = regexp_extract(text, NUMERIC_PATTERN, 0).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def explode_series(df: DataFrame, column: str, id_cols: Sequence[str]) -> DataFrame:
    """Flatten JSON phases, their series and their daily volumes to (id_cols, phase, start_date, volume_date, volume).

    Each volume's date is derived from its array position, so dropping a null volume does not shift later dates.
    """
    phases_df = parse_json(df, column, SERIES_SCHEMA).select(
        *id_cols, inline_outer(column)
    )
    series_df = phases_df.select(
        *id_cols, clean_text("phase").alias("phase"), inline_outer("series")
    )
    dated_df = series_df.withColumn("start_date", parse_iso_date("startDate")).where(
        all_not_null("start_date")
    )
    daily_df = dated_df.select(
        *id_cols,
        "phase",
        "start_date",
        posexplode("volumes").alias("position", "volume"),
    )
    return (
        daily_df.withColumn("volume", json_number("volume"))
        .where(all_not_null("volume"))
        .select(
            *id_cols,
            "phase",
            "start_date",
            date_add("start_date", "position").alias("volume_date"),
            "volume",
        )
    )
