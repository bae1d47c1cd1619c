"""Golden well records and the crosswalks that map each source system's IDs to an eid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, initcap, least, lit, upper, when

from pumpjack.functions.identifiers import EID_LENGTH, api_14_of, county_without_state
from pumpjack.functions.nulls import all_not_null, to_column
from pumpjack.functions.rules import classify, contains_any
from pumpjack.functions.vocabulary import (
    TermOverrides,
    standard_configuration,
    standard_lift_method,
    standard_state,
    standard_status,
)
from pumpjack.marts.production.allocations import first_production
from pumpjack.marts.wells.candidates import (
    internal_candidates,
    third_party_candidates,
    well_spine,
    get_preferred_record_ids,
)
from pumpjack.marts.wells.sources import ACCOUNTING_WELLS, DRILLING_WELLS, UNITS
from pumpjack.operators.checks import WARN, expression, not_null
from pumpjack.operators.joins import lookup
from pumpjack.operators.matching import first_non_null_label, resolve_entity
from pumpjack.plans.model import ForeignKey, model
from pumpjack.storage.layout import Layout

RECORD_IDS = {
    "accounting_id": "accounting",
    "planning_id": "planning",
    "drilling_id": "drilling",
    "unit_id": "production",
    "third_party_id": "third_party",
}

# Survivorship rules: the source systems for each field, highest priority first.
SOURCE_PRIORITIES = {
    "well_name": ["production", "drilling", "accounting", "planning", "third_party"],
    "api_10": ["planning", "accounting", "drilling", "production", "third_party"],
    "api_14": ["planning", "accounting", "drilling", "production", "third_party"],
    "well_code": ["accounting", "drilling", "production"],
    "state": ["accounting", "planning", "drilling", "production", "third_party"],
    "county": ["accounting", "planning", "drilling", "production", "third_party"],
    "status": ["production", "accounting", "third_party", "planning"],
    "is_operated": ["production", "drilling", "planning"],
    "operator_name": ["drilling", "production", "third_party"],
    "latitude": ["drilling", "production", "planning", "third_party"],
    "longitude": ["drilling", "production", "planning", "third_party"],
    "lateral_ft": ["planning", "third_party"],
    "spud_date": ["drilling", "third_party"],
    "configuration": ["drilling", "third_party"],
    "lift_method": ["production", "third_party"],
    "measured_ft": ["planning", "third_party"],
    "vertical_ft": ["planning", "third_party"],
}
# Maps each lineage column to the field whose source system it records.
SOURCE_COLUMNS = {
    "name_source": "well_name",
    "api_source": "api_10",
    "status_source": "status",
    "coordinates_source": "latitude",
    "spud_source": "spud_date",
    "lateral_source": "lateral_ft",
}


def get_normalized_field(system: str, field: str) -> Column:
    """Return a system's value for a field, with source-specific normalization applied."""
    if field == "api_14" and system not in ("planning", "third_party"):
        return api_14_of(f"{system}.api_10")
    value = to_column(f"{system}.{field}")
    if (system, field) == ("planning", "county"):
        return county_without_state(value)
    if (system, field) == ("production", "county"):
        return when(upper(value) != "USA", value)
    return value


def get_field_source(field: str) -> Column:
    """Return the name of the highest-priority system with a non-null value for the field."""
    return first_non_null_label(
        {
            system: get_normalized_field(system, field)
            for system in SOURCE_PRIORITIES[field]
        }
    )


@model(internal_candidates, third_party_candidates, key=["eid"], shared=True)
def merged_wells(
    wells: DataFrame,
    third_party: DataFrame,
    *,
    own_operator: str,
    own_terms: TermOverrides,
) -> DataFrame:
    """Derive the golden fields that depend only on well records, keeping the candidate structs alongside them."""
    coalesced = {
        field: coalesce(*(get_normalized_field(system, field) for system in systems))
        for field, systems in SOURCE_PRIORITIES.items()
    }
    derived = {
        "name_source": get_field_source("well_name"),
        "state": standard_state(coalesced["state"]),
        "county": initcap(coalesced["county"]),
        "status": coalesce(
            standard_status(coalesced["status"], own_terms), lit("UNKNOWN")
        ),
        # The accounting flag is the least reliable, so inference from the operator name takes precedence over it.
        "is_operated": coalesce(
            coalesced["is_operated"],
            contains_any(coalesced["operator_name"], own_operator),
            "accounting.is_operated",
        ),
        "first_production_date": least(
            "drilling.first_production_date", "third_party.first_production_date"
        ),
    }
    source_ids = {
        name: to_column(f"{system}.record_id") for name, system in RECORD_IDS.items()
    }
    return lookup(wells, third_party, "match_api_10").withColumns(
        source_ids | coalesced | derived
    )


@model(
    merged_wells,
    first_production,
    key=["eid"],
    checks=[
        not_null("eid"),
        not_null("status"),
        expression("eid_is_whole", f"length(eid) = {EID_LENGTH}", WARN),
    ],
    layout=Layout(
        cluster_by=["eid"], point_lookups=["eid", "api_10", "api_14", "well_code"]
    ),
    after=[well_spine],
)
def golden_wells(wells: DataFrame, first_days: DataFrame) -> DataFrame:
    """Return one golden record per well. First production is the earliest date reported or derived from volumes."""
    return lookup(wells, first_days, "unit_id", ["first_producing_date"]).select(
        "eid",
        *RECORD_IDS,
        "well_name",
        "name_source",
        "api_10",
        "api_14",
        "well_code",
        "state",
        "county",
        "status",
        "is_operated",
        "latitude",
        "longitude",
        "lateral_ft",
        "spud_date",
        least("first_production_date", "first_producing_date").alias(
            "first_production_date"
        ),
    )


# Referential integrity checks for fact tables. They only warn, because a fact without a well is still worth keeping.
WELL_EXISTS = ForeignKey("eid", golden_wells, if_stored=True)
WELL_CHECKS = [not_null("eid", WARN), WELL_EXISTS]


@model(merged_wells, first_production, key=["eid"], after=[golden_wells])
def golden_well_lineage(
    wells: DataFrame, first_days: DataFrame, *, own_terms: TermOverrides
) -> DataFrame:
    """Return each well's configuration, lift method, operator and depths, plus the source of its golden fields."""
    first_dates = {"production": col("first_producing_date")}
    first_dates |= {
        system: get_normalized_field(system, "first_production_date")
        for system in ("drilling", "third_party")
    }
    earliest_source = classify(
        (date == least(*first_dates.values()), system)
        for system, date in first_dates.items()
    )
    inferred_source = when(all_not_null("operator_name"), "inferred_from_operator")
    return lookup(wells, first_days, "unit_id", ["first_producing_date"]).select(
        "eid",
        standard_configuration("configuration", own_terms).alias("configuration"),
        standard_lift_method("lift_method", own_terms).alias("lift_method"),
        "operator_name",
        "measured_ft",
        "vertical_ft",
        *(
            get_field_source(field).alias(name)
            for name, field in SOURCE_COLUMNS.items()
        ),
        coalesce(get_field_source("is_operated"), inferred_source).alias(
            "operated_source"
        ),
        earliest_source.alias("first_production_source"),
    )


@model(ACCOUNTING_WELLS, key=["well_id"], shared=True, after=[golden_wells])
def accounting_eids(wells: DataFrame) -> DataFrame:
    """Map each accounting record used in a golden record to its eid."""
    return get_preferred_record_ids(wells, "accounting", "well_id")


@model(DRILLING_WELLS, key=["well_id"], shared=True, after=[golden_wells])
def drilling_eids(wells: DataFrame) -> DataFrame:
    """Map each drilling record used in a golden record to its eid."""
    return get_preferred_record_ids(wells, "drilling", "well_id")


@model(UNITS, key=["unit_id"], shared=True, after=[golden_wells])
def unit_eids(units: DataFrame) -> DataFrame:
    """Map each unit used in a golden record to its eid."""
    return get_preferred_record_ids(units, "production", "unit_id")


@model(UNITS, merged_wells, key=["unit_id"], shared=True, after=[golden_wells])
def resolved_units(units: DataFrame, wells: DataFrame) -> DataFrame:
    """Resolve each unit to a well by unit ID, falling back to API number and preferring operated wells."""
    resolved = resolve_entity(
        units.select(col("record_id").alias("unit_id"), "record_type", "api_10"),
        wells,
        entity="eid",
        routes={"unit": "unit_id", "api": "api_10"},
        prefer="is_operated is true desc, eid",
    )
    return resolved.select("unit_id", "record_type", "eid", "matched_by")


@model(resolved_units, key=["unit_id"])
def unit_well_resolution(units: DataFrame) -> DataFrame:
    """Return each unit's well and match method, flagging unresolved units."""
    return units.select(
        "unit_id", "eid", "matched_by", col("eid").isNull().alias("is_eid_unresolved")
    )
