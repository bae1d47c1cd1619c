"""Helpers for name-value attributes stored in an array column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, struct, transform, when

from pumpjack.functions.nulls import ColumnOrName


def latest_attribute(attributes: ColumnOrName, name: str) -> Column:
    """Return the latest value of the named attribute from an array of (name, value, set_at) structs.

    Entries with a null `set_at` rank lowest, and ties are broken by the highest array index.
    """

    def build_sort_key(entry: Column, position: Column) -> Column:
        sort_key = struct(
            entry["set_at"].alias("set_at"),
            position.alias("position"),
            entry["value"].alias("value"),
        )
        return when(entry["name"] == name, sort_key)

    return array_max(transform(attributes, build_sort_key))["value"]
