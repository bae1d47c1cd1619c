"""Materialize each change feed's live records as a table, so that jobs stage only new data, and only once."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame

from pumpjack.plans.model import Incremental, Model, Node, inputs_of, lineage
from pumpjack.sources.feed import Feed, Staged
from pumpjack.sources.tables import ALLOCATIONS, LEDGER_LINES
from pumpjack.storage.layout import Layout

# Other feeds are partitioned by kind: they hold several record kinds, and each consumer reads only a few.
LAYOUTS = {
    LEDGER_LINES: Layout(
        period_of="journal_date",
        cluster_by=["company_id", "account_id", "journal_date"],
    ),
    ALLOCATIONS: Layout(
        period_of="dttm", grain="month", cluster_by=["idrecunit", "dttm"]
    ),
}


class RawStaged(Staged):
    """Live records with all feed columns, always staged from the raw feed even if a stored table exists."""

    def history(self, raw_df: DataFrame) -> DataFrame:
        return self.of_kinds(raw_df)


def _passthrough(records: DataFrame) -> DataFrame:
    return records


@cache
def staged_table(records: Staged) -> Model:
    """Return the staging model for a feed's live records, configured to load the record kinds in `records`.

    All runs share the same table. Progress is tracked per kind, and each kind catches up in the next run that needs it.
    """
    feed = records.feed
    source = RawStaged(records.feed, records.kinds)
    return Model(
        f"staged/{feed.name}",
        _passthrough,
        [source],
        key=[feed.id],
        purpose=f"The live records of {feed.name} with all their columns.",
        layout=LAYOUTS.get(feed, Layout(partition_by="kind", cluster_by=[feed.id])),
        incremental=Incremental(source),
    )


def get_required_change_feeds(tables: Iterable[Model]) -> list[Staged]:
    """Return, for each change feed, the records needed to build or test the given tables."""

    def get_dependencies(node: Node) -> list[Node]:
        return [
            *inputs_of(node),
            *(
                key.parent
                for key in (node.references() if isinstance(node, Model) else ())
            ),
        ]

    kinds_by_feed: dict[Feed, list[tuple[str, ...]]] = {}
    for node in lineage(tables, get_dependencies):
        if isinstance(node, Staged) and node.feed.marker:
            kinds_by_feed.setdefault(node.feed, []).append(node.kinds)
    return [feed.covering(kinds) for feed, kinds in kinds_by_feed.items()]
