"""Data stewardship models for the well master: classification, conflicts and coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    try_divide,
    upper,
    when,
)

from pumpjack.functions.nulls import is_true, all_not_null
from pumpjack.functions.rules import classify, decode, contains_any, weighted_score
from pumpjack.marts.wells.candidates import internal_candidates, source_count
from pumpjack.marts.wells.golden import (
    golden_wells,
    merged_wells,
    get_normalized_field,
    get_field_source,
)
from pumpjack.marts.wells.sources import INTERNAL_SYSTEMS
from pumpjack.operators.checks import in_range
from pumpjack.operators.reshape import explode_labelled_rows
from pumpjack.plans.model import model

# States that map to a single basin.
STATE_BASINS = {
    "MS": "Mississippi",
    "LA": "Louisiana",
    "PA": "Appalachian Basin",
    "AR": "Arkansas",
}

HORIZONTAL_MIN_LATERAL_FT = 3000
HORIZONTAL_MIN_STAGES = 10
# Matches name suffixes such as 12H, 3MXH or 4H-A1, and the long- and short-lateral markers.
HORIZONTAL_NAME_PATTERN = r"[0-9]+[MW]?X?H(-[A-Z0-9]+)?\z|H-LL|H-SL"

# Weights, out of 100, for the completeness score (field is populated) and reliance score (field is third-party).
FIELD_COMPLETENESS_WEIGHTS = {
    "well_code": 25,
    "api_10": 10,
    "well_name": 10,
    "is_operated": 10,
    "latitude": 10,
    "spud_date": 10,
    "state": 5,
    "county": 5,
}
COMPLETENESS_WEIGHTS = {
    "true": 5,
    **{
        f"{field} is not null": weight
        for field, weight in FIELD_COMPLETENESS_WEIGHTS.items()
    },
    "accounting.status is not null or production.status is not null": 10,
}
FIELD_RELIANCE_WEIGHTS = {
    "latitude": 20,
    "api_10": 15,
    "well_name": 15,
    "spud_date": 15,
    "lateral_ft": 15,
}
THIRD_PARTY_RELIANCE_WEIGHTS = {
    **{
        f"{field}_source = 'third_party'": weight
        for field, weight in FIELD_RELIANCE_WEIGHTS.items()
    },
    "third_party.stages is not null and planning_id is null": 20,
}

CONFLICT_DESCRIPTIONS = {
    "name_conflict": "Well name mismatch",
    "api_conflict": "API number mismatch",
    "operated_conflict": "Operated status mismatch",
    "location_conflict": "State/County mismatch",
}
# Place name spellings often differ between systems, so a location conflict alone does not need steward review.
SERIOUS_CONFLICTS = ["name_conflict", "api_conflict", "operated_conflict"]


@model(
    merged_wells,
    key=["eid"],
    checks=[in_range("completeness", 0, 100), in_range("reliance", 0, 100)],
    after=[golden_wells],
)
def well_classes(
    wells: DataFrame, *, county_basins: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Classify each well by basin and type, and score its completeness and reliance on third-party data."""
    county_basin_rules = [
        ((col("state") == state) & (upper("county") == county.upper()), basin)
        for state, counties in county_basins.items()
        for county, basin in counties.items()
    ]
    is_horizontal = (col("lateral_ft") >= HORIZONTAL_MIN_LATERAL_FT) | (
        col("third_party.stages") >= HORIZONTAL_MIN_STAGES
    )
    well_type_rules = [
        (contains_any("well_name", "swd", "disposal"), "SWD"),
        (contains_any("well_name", "inj") | (col("status") == "INJECTING"), "Injector"),
        (is_horizontal, "Horizontal"),
        (contains_any("well_name", "unit"), "Unit Well"),
        (upper("well_name").rlike(HORIZONTAL_NAME_PATTERN), "Horizontal"),
        (all_not_null("accounting_id"), "Vertical/Conventional"),
    ]
    return wells.withColumns(
        {f"{field}_source": get_field_source(field) for field in FIELD_RELIANCE_WEIGHTS}
    ).select(
        "eid",
        classify(county_basin_rules, decode("state", STATE_BASINS, "Other")).alias(
            "basin"
        ),
        classify(well_type_rules, "Other").alias("well_type"),
        weighted_score(COMPLETENESS_WEIGHTS).alias("completeness"),
        weighted_score(THIRD_PARTY_RELIANCE_WEIGHTS).alias("reliance"),
    )


def _add_conflict_flags(wells: DataFrame) -> DataFrame:
    def differs(field: str) -> Column:
        return is_true(
            get_normalized_field("planning", field)
            != get_normalized_field("accounting", field)
        )

    def differs_ignoring_case(field: str) -> Column:
        return is_true(
            upper(get_normalized_field("planning", field))
            != upper(get_normalized_field("accounting", field))
        )

    flagged = wells.withColumns(
        {
            "name_conflict": differs_ignoring_case("well_name"),
            "api_conflict": differs("api_10"),
            "operated_conflict": differs("is_operated"),
            "location_conflict": differs_ignoring_case("state")
            | differs_ignoring_case("county"),
        }
    )
    return flagged.withColumn("any_conflict", greatest(*SERIOUS_CONFLICTS))


@model(internal_candidates, key=["eid"], after=[golden_wells])
def well_conflicts(wells: DataFrame) -> DataFrame:
    """Return wells whose non-null name, API number or operated status differs between planning and accounting."""
    descriptions = [
        when(col(flag), text) for flag, text in CONFLICT_DESCRIPTIONS.items()
    ]
    return (
        _add_conflict_flags(wells)
        .where("any_conflict")
        .select(
            "eid",
            *CONFLICT_DESCRIPTIONS,
            when(col("api_conflict") | col("operated_conflict"), "HIGH")
            .otherwise("MEDIUM")
            .alias("priority"),
            concat_ws("; ", *descriptions).alias("description"),
        )
    )


@model(merged_wells, key=["metric"], after=[golden_wells, well_conflicts])
def well_master_quality(wells: DataFrame) -> DataFrame:
    """Compute source system coverage, conflict rates and field fill rates in a single pass."""
    conditions = {
        "total": lit(True),
        **{f"in_{system}": all_not_null(system) for system in INTERNAL_SYSTEMS},
        **{
            f"sources_{count}": source_count() == count
            for count in range(1, len(INTERNAL_SYSTEMS) + 1)
        },
        **{flag: col(flag) for flag in ["any_conflict", *SERIOUS_CONFLICTS]},
        **{f"has_{field}": all_not_null(field) for field in FIELD_COMPLETENESS_WEIGHTS},
    }
    counts = {
        metric: {"wells": count_if(condition), "total": F.count("*")}
        for metric, condition in conditions.items()
    }
    share_pct = try_divide(
        col("wells").cast("decimal(16,0)") * 100, col("total").cast("decimal(16,0)")
    )
    return (
        _add_conflict_flags(wells)
        .select(explode_labelled_rows("metric", counts))
        .select("metric", "wells", share_pct.cast("decimal(5,2)").alias("share_pct"))
    )
