"""Header records for a unit's child entities, enriched with unit and well IDs.

Header tables are much smaller than reading tables, so the hierarchy is joined here and readings need only one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpjack.marts.wells.golden import resolved_units
from pumpjack.operators.joins import lookup
from pumpjack.plans.model import model
from pumpjack.sources.tables import UNIT_ENTRIES


def _join_to_unit(headers: DataFrame, units: DataFrame, prefix: str) -> DataFrame:
    renamed = headers.select(
        col("idrec").alias(f"{prefix}_id"),
        col("name").alias(f"{prefix}_name"),
        col("idrecparent").alias("unit_id"),
    )
    return lookup(renamed, units, "unit_id", ["eid"])


def _join_to_completion(
    headers: DataFrame, parents: DataFrame, prefix: str
) -> DataFrame:
    renamed = headers.select(
        col("idrec").alias(f"{prefix}_id"),
        col("entry_type").alias(f"{prefix}_type"),
        col("idrecparent").alias("completion_id"),
    )
    return lookup(renamed, parents, "completion_id", ["unit_id", "eid"])


@model(
    UNIT_ENTRIES.staged("completion"),
    resolved_units,
    key=["completion_id"],
    shared=True,
)
def completions(headers: DataFrame, units: DataFrame) -> DataFrame:
    """Return completions (producing intervals) with their unit and well IDs."""
    return _join_to_unit(headers, units, "completion")


@model(UNIT_ENTRIES.staged("meter"), resolved_units, key=["meter_id"], shared=True)
def meters(headers: DataFrame, units: DataFrame) -> DataFrame:
    """Return liquid and gas meters with their unit and well IDs."""
    return _join_to_unit(headers, units, "meter")


@model(UNIT_ENTRIES.staged("tank"), resolved_units, key=["tank_id"])
def tanks(headers: DataFrame, units: DataFrame) -> DataFrame:
    """Return stock tanks with their unit and well IDs."""
    return _join_to_unit(headers, units, "tank")


@model(UNIT_ENTRIES.staged("lift"), completions, key=["lift_id"])
def lifts(headers: DataFrame, parents: DataFrame) -> DataFrame:
    """Return artificial lift installations with their completion, unit and well IDs."""
    return _join_to_completion(headers, parents, "lift")


@model(UNIT_ENTRIES.staged("target"), completions, key=["target_id"])
def targets(headers: DataFrame, parents: DataFrame) -> DataFrame:
    """Return production plans, such as budgets, with their completion, unit and well IDs."""
    return _join_to_completion(headers, parents, "target")
