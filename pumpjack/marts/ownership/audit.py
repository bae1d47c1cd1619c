"""Audit revenue payments against the effective ownership deck."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import classify
from pumpjack.marts.ownership.decks import (
    PRIMARY_SET,
    REVISIONS,
    deck_headers,
    interests,
)
from pumpjack.marts.subledger.partners import REVENUE_LINES
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import union_all
from pumpjack.operators.sequences import forward_fill
from pumpjack.plans.model import model

# Interests are stored to eight decimal places.
INTEREST_TOLERANCE = 0.000000005
SALE_KEYS = ["well_id", "product", "entry_date"]


def assign_effective_decks(sales: DataFrame, decks: DataFrame) -> DataFrame:
    """Add the effective `deck_id` to distinct (well, product, date) rows.

    Uses the product's latest deck as of the sale date, falling back to the well's general (null product) deck.
    The as-of join is implemented as a union and forward fill, which avoids joining each sale to every deck of
    its well. Each well's timeline has at most two rows per product and day.
    """
    revenue_decks = decks.where(
        (col("deck_type") == "revenue")
        & (col("set_code") == PRIMARY_SET)
        & all_not_null("well_id", "effective_date")
    )
    deck_starts = revenue_decks.groupBy(
        "well_id", "product", col("effective_date").alias("entry_date")
    ).agg(F.max("deck_id").alias("product_deck"))
    timeline = union_all(
        [
            deck_starts.withColumn("is_sale", lit(False)),
            sales.withColumn("is_sale", lit(True)),
        ]
    )
    timeline = timeline.withColumn(
        "general_deck", when(col("product").isNull(), col("product_deck"))
    )
    timeline = forward_fill(
        timeline, ["entry_date", "is_sale"], ["general_deck"], keys=["well_id"]
    )
    timeline = forward_fill(
        timeline,
        ["entry_date", "is_sale"],
        ["product_deck"],
        keys=["well_id", "product"],
    )
    return timeline.where("is_sale").select(
        *SALE_KEYS, coalesce("product_deck", "general_deck").alias("deck_id")
    )


@model(REVENUE_LINES, deck_headers, REVISIONS, interests, key=["line_id"])
def revenue_interest_audit(
    lines: DataFrame, decks: DataFrame, revisions: DataFrame, held: DataFrame
) -> DataFrame:
    """Compare each revenue line's interest with the owner's interest on the latest revision of the effective deck."""
    latest_revisions = get_first_per_key(
        revisions, ["parent_id"], "revision_number desc, node_id desc"
    )
    sales = assign_effective_decks(
        lines.where(all_not_null("well_id", "entry_date"))
        .select(*SALE_KEYS)
        .distinct(),
        decks,
    )
    sales = lookup(
        sales, latest_revisions, {"deck_id": "parent_id"}, {"revision_id": "node_id"}
    )
    deck_interests = (
        held.where(~col("is_memo"))
        .groupBy("revision_id", col("owner_id").alias("party_id"))
        .agg(F.sum("decimal_interest").alias("deck_interest"))
    )
    enriched_lines = lookup(
        lookup(lines, sales, SALE_KEYS, nulls_match=True),
        deck_interests,
        ["revision_id", "party_id"],
    )
    finding_rules = [
        (col("deck_id").isNull(), "no_deck"),
        (col("deck_interest").isNull(), "not_on_deck"),
        (
            F.abs(col("decimal_interest") - col("deck_interest")) < INTEREST_TOLERANCE,
            "ok",
        ),
    ]
    return enriched_lines.select(
        "line_id",
        "deck_id",
        "decimal_interest",
        "deck_interest",
        classify(finding_rules, "differs").alias("finding"),
    )
