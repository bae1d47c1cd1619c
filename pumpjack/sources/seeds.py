"""Seeds: small, manually maintained lookup tables stored as CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spreadsheet-style CSV dialect, with leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed CSV. The job fails if the header or any value does not match the declared schema."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def write_seed(df: DataFrame, path: str) -> None:
    """Write a seed to a new path in the format that `read_seed` expects."""
    df.write.csv(path, **CSV_OPTIONS)
