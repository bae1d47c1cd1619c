"""Record matching and entity resolution for data without a single reliable join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    when,
)

from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import classify
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_tagged


class MatchTier(NamedTuple):
    """A rule for matching events to parents: the event condition, the join keys and the candidate parents."""

    applies: Column
    on: Sequence[str]
    parents: DataFrame


def first_non_null_label(
    columns: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the label of the first non-null column, given a mapping of label to column."""
    return classify(
        ((isnotnull(column), label) for label, column in columns.items()), default
    )


def resolve_polymorphic(
    df: DataFrame,
    prefix: str,
    foreign_keys: Mapping[str, str],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Resolve a polymorphic reference stored as one foreign key column per target type.

    `foreign_keys` maps each type to its key column, in order of precedence, and `tables` holds each type's
    (id, code, name). Adds `<prefix>_type` for the first non-null key, and `<prefix>_code` and
    `<prefix>_name` from the first lookup that returns a value.
    """
    fields = ("code", "name")
    input_cols = df.columns
    for label, key in foreign_keys.items():
        df = lookup(
            df,
            tables[label],
            {key: "id"},
            {f"_{key}_{field}": field for field in fields},
        )
    resolved_cols = [
        coalesce(*(f"_{key}_{field}" for key in foreign_keys.values())).alias(
            f"{prefix}_{field}"
        )
        for field in fields
    ]
    return df.select(
        *input_cols,
        first_non_null_label(foreign_keys).alias(f"{prefix}_type"),
        *resolved_cols,
    )


def resolve_entity(
    df: DataFrame,
    master_df: DataFrame,
    entity: str,
    routes: Mapping[str, str],
    prefer: str,
) -> DataFrame:
    """Add the master table's `entity` column using the first join key that matches, plus `matched_by`.

    `routes` maps a label to a string join key present on both sides. Master rows are deduplicated per key
    using the SQL sort order `prefer` to avoid fan-out. Unmatched rows are kept, with `matched_by` set to `none`.
    """
    join_keys = {
        route: concat(lit(f"{route}:"), column) for route, column in routes.items()
    }
    # Build one index for all join keys, so Spark computes the master table once and reuses the exchange.
    entries_df = master_df.withColumn(
        "_route", explode(array(*join_keys.values()))
    ).where(all_not_null("_route"))
    index_df = get_first_per_key(entries_df, ["_route"], prefer)
    input_cols = df.columns
    match_cols = {route: f"_by_{route}" for route in routes}
    for route, key in join_keys.items():
        df = lookup(
            df.withColumn("_route", key),
            index_df,
            "_route",
            {match_cols[route]: entity},
        )
    return df.select(
        *input_cols,
        coalesce(*match_cols.values()).alias(entity),
        first_non_null_label(match_cols, "none").alias("matched_by"),
    )


def apply_aliases(
    df: DataFrame, column: str, aliases_df: DataFrame, standard: str, into: str
) -> DataFrame:
    """Add the standardized value of a free-text column as `into`, matching `aliases_df.alias` case-insensitively.

    An alias that maps to several values resolves to the smallest one.
    """
    deduped_aliases_df = aliases_df.groupBy(lower("alias").alias("_alias")).agg(
        F.min(standard).alias(into)
    )
    return lookup(
        df.withColumn("_alias", lower(column)), deduped_aliases_df, "_alias"
    ).drop("_alias")


def aggregate_by_match_tier(
    events_df: DataFrame,
    tiers: Mapping[str, MatchTier],
    parent_id: str,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate events by matched parent, returning (`parent_id`, tier, measures).

    Each event uses the first applicable tier and does not fall back to a later tier if there is no match.
    Events are aggregated before the join, so parents that share a join key produce only one row each.
    """
    key_columns = list(
        dict.fromkeys(name for tier in tiers.values() for name in tier.on)
    )
    tier_keys = [
        when(
            col("tier").isin(
                [label for label, tier in tiers.items() if name in tier.on]
            ),
            col(name),
        ).alias(name)
        for name in key_columns
    ]
    tiered_df = events_df.withColumn(
        "tier", classify((tier.applies, label) for label, tier in tiers.items())
    )
    totals_df = tiered_df.groupBy("tier", *tier_keys).agg(*measures)
    parents_by_tier = {
        label: tier.parents.where(all_not_null(*tier.on)).select(
            col(parent_id).alias("_parent"), *tier.on
        )
        for label, tier in tiers.items()
    }
    matched_df = lookup(
        union_tagged(parents_by_tier, "tier"),
        totals_df,
        ["tier", *key_columns],
        required=True,
        nulls_match=True,
    )
    return matched_df.drop(*key_columns).withColumnRenamed("_parent", parent_id)
