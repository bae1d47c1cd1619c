"""Models for wellbores, zones, directional surveys and well status history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from pumpjack.functions.dates import day_of
from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.functions.rules import classify_by_keywords, contains_any
from pumpjack.functions.units import to_unit
from pumpjack.marts.wells.golden import drilling_eids
from pumpjack.marts.wells.sources import DRILLING_WELLS
from pumpjack.operators.joins import LookupStep, lookup, chain_lookups
from pumpjack.operators.ranking import get_first_per_key, get_latest_and_prior
from pumpjack.operators.reshape import union_tagged
from pumpjack.operators.sequences import add_validity_intervals
from pumpjack.plans.model import model
from pumpjack.sources.tables import DRILLING_RECORDS

STATUS_CHANGES = DRILLING_RECORDS.staged("status")

PROFILES = ["Horizontal", "Directional", "Vertical"]


@model(DRILLING_RECORDS.staged("wellbore"), key=["wellbore_id"], shared=True)
def wellbores(records: DataFrame) -> DataFrame:
    """Return each wellbore with its depth in feet and a profile classified from its free-text category."""
    return records.select(
        col("idrec").alias("wellbore_id"),
        "well_id",
        "name",
        "started_at",
        classify_by_keywords(
            "category", {profile: [profile] for profile in PROFILES}, col("category")
        ).alias("profile"),
        to_unit("depth_m", "ft").alias("depth_ft"),
    )


@model(wellbores, DRILLING_RECORDS.staged("zone"), drilling_eids, key=["idrec"])
def wellbore_zones(holes: DataFrame, zones: DataFrame, wells: DataFrame) -> DataFrame:
    """Union wellbores and their zones. A zone is abandoned if it has an end date or its status contains "abandon"."""
    zones = zones.select(
        "idrec",
        "well_id",
        "name",
        col("parent_id").alias("wellbore_id"),
        (all_not_null("ended_at") | contains_any("status", "abandon")).alias(
            "is_abandoned"
        ),
    )
    dfs_by_kind = {
        "wellbore": holes.withColumn("idrec", col("wellbore_id")),
        "zone": lookup(zones, holes, "wellbore_id", ["profile", "depth_ft"]),
    }
    return lookup(union_tagged(dfs_by_kind, "kind"), wells, "well_id").select(
        "idrec",
        "kind",
        "name",
        "eid",
        "wellbore_id",
        "profile",
        "depth_ft",
        is_true("is_abandoned").alias("is_abandoned"),
    )


@model(
    DRILLING_RECORDS.staged("station"),
    DRILLING_RECORDS.staged("survey"),
    wellbores,
    drilling_eids,
    key=["idrec"],
)
def survey_stations(
    stations: DataFrame, surveys: DataFrame, holes: DataFrame, wells: DataFrame
) -> DataFrame:
    """Return directional survey stations, flagging the deepest station in each survey."""
    deepest_stations = get_first_per_key(
        stations, ["parent_id"], "depth_m desc, idrec desc"
    )
    surveys = lookup(
        surveys, holes, {"parent_id": "wellbore_id"}, {"wellbore_name": "name"}
    )
    survey_columns = {
        "wellbore_id": "parent_id",
        "wellbore_name": "wellbore_name",
        "surveyed_at": "started_at",
    }
    return chain_lookups(
        stations.join(
            deepest_stations.select("idrec", lit(True).alias("is_deepest")),
            "idrec",
            "left",
        ),
        LookupStep(surveys, {"parent_id": "idrec"}, survey_columns),
        LookupStep(wells, "well_id"),
    ).select(
        "idrec",
        col("parent_id").alias("survey_id"),
        "wellbore_id",
        "wellbore_name",
        "eid",
        day_of(coalesce("started_at", "surveyed_at")).alias("survey_date"),
        to_unit("depth_m", "ft").alias("depth_ft"),
        is_true("is_deepest").alias("is_deepest"),
    )


@model(STATUS_CHANGES, key=["idrec"])
def well_status_intervals(changes: DataFrame) -> DataFrame:
    """Return the validity interval of each well status, ending the day before the next change."""
    valid_changes = changes.where(all_not_null("well_id", "started_at")).select(
        "idrec", "well_id", "status", "started_at"
    )
    return add_validity_intervals(
        valid_changes, ["well_id"], at="started_at", tiebreak="idrec"
    ).select(
        "idrec",
        "well_id",
        "status",
        "valid_from",
        "valid_to",
        col("recency").cast("int").alias("status_rank"),
        (col("recency") == 1).alias("is_current"),
    )


@model(DRILLING_WELLS, wellbores, STATUS_CHANGES, key=["well_id"])
def canonical_wells(
    headers: DataFrame, holes: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each drilling well with its latest wellbore and its current and prior status."""
    latest_wellbores = get_first_per_key(
        holes, ["well_id"], "started_at desc, wellbore_id desc"
    ).select("well_id", "wellbore_id", col("depth_ft").alias("wellbore_depth_ft"))
    statuses = get_latest_and_prior(
        changes.withColumnRenamed("started_at", "status_at"),
        ["well_id"],
        "status_at desc, idrec desc",
        ["status", "status_at"],
    )
    return (
        headers.select(col("record_id").alias("well_id"), "well_name")
        .join(latest_wellbores, "well_id", "left")
        .join(statuses, "well_id", "left")
    )
