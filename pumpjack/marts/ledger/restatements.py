"""Restatements of closed months caused by late postings, corrections and deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from pumpjack.functions.aggregates import sum_where
from pumpjack.functions.dates import date_literal
from pumpjack.functions.nulls import is_true, or_zero
from pumpjack.marts.ledger.sources import LEDGER_TOTAL_TYPE

RESTATEMENT_KEYS = ["company_code", "main_account", "sub_account", "journal_month"]


def compute_restatements(changes: DataFrame, closed_on: date) -> DataFrame:
    """Aggregate the changes to posted lines since the close by company, account and month.

    `changes` holds `ledger_details` rows as `before` and `after` structs. Only months before the month of `closed_on`
    are included. A line whose key changes counts as removed from the old key and added to the new one. Updates that
    affect no closed monthly total are ignored.
    """

    def build_closed_entry(struct_name: str) -> Column:
        line = col(struct_name)
        is_closed = is_true(
            line["is_posted"]
            & (line["journal_month"] < date_literal(closed_on.replace(day=1)))
        )
        key = struct(*(line[name].alias(name) for name in RESTATEMENT_KEYS))
        return when(
            is_closed, struct(key.alias("figure"), line["net_value"].alias("value"))
        )

    def build_delta(key: Column, old_value: Column, new_value: Column) -> Column:
        return struct(
            key.alias("figure"), old_value.alias("was"), new_value.alias("now")
        )

    old_entry = build_closed_entry("before")
    new_entry = build_closed_entry("after")
    is_same_key = old_entry["figure"].eqNullSafe(new_entry["figure"])
    old_key_delta = build_delta(
        old_entry["figure"], old_entry["value"], when(is_same_key, new_entry["value"])
    )
    new_key_delta = build_delta(
        new_entry["figure"], lit(None), when(~is_same_key, new_entry["value"])
    )
    old_value, new_value = col("was"), col("now")
    deltas = changes.select(inline(array(old_key_delta, new_key_delta))).where(
        ~old_value.eqNullSafe(new_value)
    )

    change_types = {
        "added": old_value.isNull(),
        "removed": new_value.isNull(),
        "revalued": is_true(old_value != new_value),
    }
    difference = or_zero(new_value) - or_zero(old_value)
    return (
        deltas.select("figure.*", "was", "now")
        .groupBy(*RESTATEMENT_KEYS)
        .agg(
            *(
                count_if(condition).alias(f"{name}_lines")
                for name, condition in change_types.items()
            ),
            *(
                sum_where(condition, difference)
                .cast(LEDGER_TOTAL_TYPE)
                .alias(f"{name}_change")
                for name, condition in change_types.items()
            ),
            F.sum(difference).cast(LEDGER_TOTAL_TYPE).alias("net_change"),
        )
    )
