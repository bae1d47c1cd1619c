"""Multinomial naive Bayes implemented with aggregations and joins.

The model is a DataFrame, so neither the vocabulary nor the label set has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    md5,
    sort_array,
    to_json,
    try_divide,
    unhex,
    when,
)

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.nulls import or_zero
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.storage.scratch import Scratch

# Added to every row. It holds each label's prior and the smoothing term for features never seen with
# that label, so the weights table only needs to store the observed (feature, label) pairs.
BIAS_FEATURE = ""


def fit_weights(
    training_df: DataFrame, features_col: str, label_col: str, scratch: Scratch
) -> DataFrame:
    """Fit log-likelihood weights (feature, label, weight, per_feature) on labelled rows, with add-one smoothing."""
    occurrences_df = training_df.select(
        explode(array_append(features_col, BIAS_FEATURE)).alias("feature"),
        col(label_col).alias("label"),
    )
    counts_df = scratch.keep(occurrences_df.groupBy("feature", "label").count())
    vocabulary_size = counts_df.select("feature").distinct().count()

    is_bias = col("feature") == BIAS_FEATURE
    priors_df = counts_df.groupBy("label").agg(
        lit(BIAS_FEATURE).alias("feature"),
        log(sum_where(is_bias, "count")).alias("weight"),
        (-log(sum_where(~is_bias, "count") + vocabulary_size)).alias("per_feature"),
    )
    likelihoods_df = counts_df.where(~is_bias).select(
        "label",
        "feature",
        log1p("count").alias("weight"),
        lit(0.0).alias("per_feature"),
    )
    return priors_df.unionByName(likelihoods_df)


def predict(df: DataFrame, features_col: str, weights_df: DataFrame) -> DataFrame:
    """Add each row's most probable `label` and its `confidence`; null and 0 if the model has no labels.

    Scoring produces one row per feature and label, so each distinct feature set is scored only once.
    """
    df = df.withColumn("_case", unhex(md5(to_json(sort_array(features_col)))))
    occurrences_df = get_first_per_key(
        df.select("_case", features_col), ["_case"], "_case"
    ).select(
        "_case",
        array_size(features_col).alias("feature_count"),
        explode(array_append(features_col, BIAS_FEATURE)).alias("seen"),
    )
    # Null-safe equality lets AQE split partitions skewed by common features; see `pumpjack.operators.joins`.
    joined_df = occurrences_df.join(
        weights_df, col("seen").eqNullSafe(col("feature")), "left"
    )
    # Round the score so that ties between labels do not depend on floating-point summation order.
    score = (
        floor(
            F.sum(col("weight") + col("feature_count") * col("per_feature")) * 1e9 + 0.5
        )
        / 1e9
    )
    scores_df = joined_df.groupBy("_case", "label").agg(score.alias("score"))
    score_gap = F.max("score").over(Window.partitionBy("_case")) - col("score")
    predictions_df = (
        scores_df.withColumn("gap", score_gap)
        .groupBy("_case")
        .agg(
            F.min(when(col("gap") == 0, col("label"))).alias("label"),
            or_zero(try_divide(lit(1.0), F.sum(exp(-col("gap"))))).alias("confidence"),
        )
    )
    return lookup(df, predictions_df, "_case").drop("_case")
