"""Decimal type and cast helper for subledger totals."""

from __future__ import annotations

from pyspark.sql import Column

from pumpjack.functions.nulls import ColumnOrName, or_zero

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with 0."""
    return or_zero(amount).cast(MONEY_TYPE)
