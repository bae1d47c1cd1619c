"""Warning-level referential integrity checks on ownership shares, run before the partner marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpjack.marts.ledger.sources import OWNERS
from pumpjack.marts.wells.sources import ACCOUNTING_WELLS
from pumpjack.operators.checks import WARN, check_references, expression
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.model import model
from pumpjack.sources.tables import DECK_RECORDS, SUBLEDGER_LINES


@model(
    SUBLEDGER_LINES.staged("billing", "revenue"),
    DECK_RECORDS.staged(),
    OWNERS,
    ACCOUNTING_WELLS,
    key=["kind", "reference"],
    checks=[expression("references_exist", "passed", WARN)],
)
def share_references(
    lines: DataFrame, decks: DataFrame, owners: DataFrame, wells: DataFrame
) -> DataFrame:
    """Count the billing, revenue and deck rows that reference a missing owner, well or parent."""
    owner_ids = owners.select("master_id")
    well_ids = wells.select("record_id")

    def get_node_ids(kind: str) -> DataFrame:
        return decks.where(decks["kind"] == kind).select("node_id")

    checks_by_kind = {
        "billing": (lines, {"party_id": owner_ids, "well_id": well_ids}),
        "revenue": (lines, {"party_id": owner_ids, "well_id": well_ids}),
        "participant": (
            decks,
            {"owner_id": owner_ids, "parent_id": get_node_ids("revision")},
        ),
        "revision": (decks, {"parent_id": get_node_ids("deck")}),
        "deck": (decks, {"parent_id": get_node_ids("set")}),
        "set": (decks, {"well_id": well_ids}),
    }
    results = {
        kind: check_references(df.where(df["kind"] == kind), keys)
        for kind, (df, keys) in checks_by_kind.items()
    }
    return union_tagged(results, "kind")
