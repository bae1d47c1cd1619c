"""Predict spend categories for cost lines that were left uncoded at the rig site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    floor,
    left,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
)

from pumpjack.functions.rules import classify
from pumpjack.marts.drilling.activity import COST_LINES
from pumpjack.operators.naive_bayes import fit_weights, predict
from pumpjack.plans.model import model
from pumpjack.storage.scratch import Scratch

# Deterministic 3/16 holdout: a coded line goes to the test set if the MD5 of its id starts with one of these digits.
HOLDOUT_DIGITS = ("0", "1", "2")


def _extract_features() -> Column:
    """Build the feature array from the remark's tokens, the full vendor name and the cost's log2 bucket."""
    tokens = regexp_extract_all(
        lower(coalesce("remark", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    vendor = concat(lit("vendor:"), lower("name"))
    cost_bucket = concat(lit("cost:"), floor(log2(F.abs("cost") + 1)))
    return array_union(tokens, array_compact(array(vendor, cost_bucket)))


@model(COST_LINES, key=["idrec"])
def spend_category_model(lines: DataFrame) -> DataFrame:
    """Return each cost line with its split (train, test or uncoded), predicted category and prediction probability."""
    split_rules = [
        (col("category").isNull(), "uncoded"),
        (left(md5("idrec"), lit(1)).isin(*HOLDOUT_DIGITS), "test"),
    ]
    scratch = Scratch(lines.sparkSession)
    examples = scratch.keep(
        lines.select(
            "idrec",
            "category",
            classify(split_rules, "train").alias("role"),
            _extract_features().alias("features"),
        )
    )
    weights = fit_weights(
        examples.where(col("role") == "train"), "features", "category", scratch
    )
    return (
        predict(examples, "features", weights)
        .drop("features")
        .withColumnRenamed("label", "predicted_category")
    )
