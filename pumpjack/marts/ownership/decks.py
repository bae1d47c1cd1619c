"""Deck hierarchy: a set contains effective-dated decks, a deck contains revisions, and a revision lists participants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.functions.dates import is_in_effect, normalize_sentinel_date
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.marts.ledger.sources import OWNERS
from pumpjack.marts.subledger.references import share_references
from pumpjack.marts.wells.golden import accounting_eids
from pumpjack.operators.checks import WARN, in_range, not_null
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.operators.ranking import get_first_per_key
from pumpjack.plans.model import model
from pumpjack.sources.tables import DECK_RECORDS
from pumpjack.storage.layout import Layout

DECK_SETS = DECK_RECORDS.staged("set")
DECKS = DECK_RECORDS.staged("deck")
REVISIONS = DECK_RECORDS.staged("revision")
PARTICIPANTS = DECK_RECORDS.staged("participant")

# Code of the deck set used for a well's billing and payments; other sets are working copies.
PRIMARY_SET = "1"


@model(DECKS, DECK_SETS, key=["deck_id"], shared=True)
def deck_headers(decks: DataFrame, sets: DataFrame) -> DataFrame:
    """Enrich each deck with the well, deck type and product of its set."""
    sets = sets.select(
        "node_id",
        col("node_id").alias("set_id"),
        "deck_type",
        "well_id",
        "product",
        col("code").alias("set_code"),
    )
    decks = decks.select(col("node_id").alias("deck_id"), "parent_id", "effective_date")
    return lookup(decks, sets, {"parent_id": "node_id"}).drop("parent_id")


@model(REVISIONS, deck_headers, key=["revision_id"], shared=True)
def revision_headers(revisions: DataFrame, decks: DataFrame) -> DataFrame:
    """Denormalize deck and set columns onto each revision, so the large participants table needs only one join."""
    revisions = revisions.select(
        col("node_id").alias("revision_id"),
        col("parent_id").alias("deck_id"),
        "revision_number",
        "revision_state",
        "close_date",
        "is_imported",
    )
    return lookup(revisions, decks, "deck_id")


@model(PARTICIPANTS, key=["participant_id"])
def interests(participants: DataFrame) -> DataFrame:
    """Return each participant's interest and validity period, with sentinel dates normalized."""
    return participants.select(
        col("node_id").alias("participant_id"),
        col("parent_id").alias("revision_id"),
        "owner_id",
        "company_id",
        "interest_type",
        "decimal_interest",
        is_true("is_memo").alias("is_memo"),
        normalize_sentinel_date("effective_date").alias("valid_from"),
        normalize_sentinel_date("close_date").alias("valid_to"),
    )


@model(
    interests,
    revision_headers,
    accounting_eids,
    OWNERS,
    key=["participant_id"],
    checks=[not_null("set_id", WARN), in_range("decimal_interest", 0, 1, WARN)],
    layout=Layout(cluster_by=["eid", "owner_id", "deck_type"]),
    after=[share_references],
)
def interest_history(
    held: DataFrame, revisions: DataFrame, wells: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return every participant of every revision. If a parent is missing, its columns and its ancestors' are null."""
    return chain_lookups(
        held,
        LookupStep(lookup(revisions, wells, "well_id"), "revision_id"),
        LookupStep(owners, {"owner_id": "master_id"}, {"owner_name": "name"}),
    ).select(
        "participant_id",
        "set_id",
        "deck_type",
        "well_id",
        "eid",
        "product",
        "effective_date",
        "revision_number",
        "owner_id",
        "owner_name",
        "company_id",
        "interest_type",
        "decimal_interest",
        "is_memo",
    )


@model(interest_history, key=["well_id", "owner_id", "deck_type", "interest_type"])
def well_owners(history: DataFrame) -> DataFrame:
    """Return each owner's latest interest in each well. Former owners are included with their last known interest."""
    owner_interests = history.where(
        all_not_null("owner_id", "well_id") & ~col("is_memo")
    )
    key_columns = ["well_id", "owner_id", "deck_type", "interest_type"]
    latest_first = "effective_date desc, revision_number desc, participant_id desc"
    return get_first_per_key(owner_interests, key_columns, latest_first).select(
        *key_columns,
        "participant_id",
        "effective_date",
        "revision_number",
        "decimal_interest",
    )


@model(interests, key=["participant_id"])
def interests_in_force(held: DataFrame, *, as_of: date) -> DataFrame:
    """Return the interests whose validity period includes the as-of date."""
    return held.where(is_in_effect("valid_from", "valid_to", as_of)).drop(
        "interest_type", "is_memo"
    )
