"""Ownership changes between consecutive decks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, row_number

from pumpjack.functions.nulls import or_zero, all_not_null
from pumpjack.functions.rules import classify
from pumpjack.marts.ownership.decks import interests, revision_headers
from pumpjack.operators.joins import lookup
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import model
from pumpjack.storage.layout import Layout

DECK_KEYS = ["set_id", "effective_date"]
HOLDING_KEYS = ["owner_id", "company_id", "interest_type"]
# Interests are stored to nine decimal places, so smaller differences are rounding error from summation.
INTEREST_TOLERANCE = 0.0000000005


@model(revision_headers, key=DECK_KEYS, shared=True)
def governing_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of the latest deck per set and effective date, with the set's next effective date."""
    latest_revisions = get_first_per_key(
        revisions.where(all_not_null(*DECK_KEYS)),
        DECK_KEYS,
        "deck_id desc, revision_number desc, revision_id desc",
    )
    set_window = Window.partitionBy("set_id").orderBy("effective_date")
    return latest_revisions.select(
        *DECK_KEYS,
        "revision_id",
        "well_id",
        "deck_type",
        "product",
        lead("effective_date").over(set_window).alias("next_date"),
        (row_number().over(set_window) == 1).alias("is_first"),
    )


@model(interests, key=["revision_id", *HOLDING_KEYS])
def holdings(participants: DataFrame) -> DataFrame:
    """Sum interests by revision, owner, company and interest type, excluding memo entries."""
    grouped = participants.where("not is_memo").groupBy("revision_id", *HOLDING_KEYS)
    return grouped.agg(F.sum(or_zero("decimal_interest")).alias("interest"))


@model(
    holdings,
    governing_revisions,
    key=[*DECK_KEYS, *HOLDING_KEYS],
    layout=Layout(cluster_by=["well_id", *DECK_KEYS]),
)
def ownership_changes(held: DataFrame, decks: DataFrame) -> DataFrame:
    """Return each set's opening holdings and those added, removed, increased or decreased on later decks.

    To avoid a self-join, each holding is exploded into two rows: the new interest on its own deck and the prior
    interest on the next deck.
    """
    null_interest = lit(None).cast("double")
    columns_by_deck = {
        "own": {
            "effective_date": "effective_date",
            "prior_interest": null_interest,
            "new_interest": "interest",
        },
        "next": {
            "effective_date": "next_date",
            "prior_interest": "interest",
            "new_interest": null_interest,
        },
    }
    interest_pairs = (
        lookup(held, decks, "revision_id", [*DECK_KEYS, "next_date"], required=True)
        .select("set_id", *HOLDING_KEYS, explode_labelled_rows("deck", columns_by_deck))
        .where(all_not_null("effective_date"))
        .groupBy(*DECK_KEYS, *HOLDING_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("prior_interest", "new_interest")))
    )
    prior = col("prior_interest")
    new = col("new_interest")
    changed_holdings = interest_pairs.where(
        prior.isNull() | new.isNull() | (F.abs(new - prior) > INTEREST_TOLERANCE)
    )

    deck_totals = held.groupBy("revision_id").agg(F.sum("interest").alias("deck_total"))
    change_type_rules = [
        (col("is_first"), "opening"),
        (prior.isNull(), "joined"),
        (new.isNull(), "left"),
    ]
    return lookup(
        changed_holdings, lookup(decks, deck_totals, "revision_id"), DECK_KEYS
    ).select(
        *DECK_KEYS,
        *HOLDING_KEYS,
        "well_id",
        "deck_type",
        "product",
        prior,
        new,
        classify([*change_type_rules, (new > prior, "increased")], "decreased").alias(
            "change_type"
        ),
        or_zero("deck_total").alias("deck_total"),
    )
