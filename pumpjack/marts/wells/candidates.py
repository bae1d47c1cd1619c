"""Filter source records to well candidates and select each system's preferred record per well."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, expr, when

from pumpjack.functions.identifiers import EID_LENGTH
from pumpjack.functions.nulls import all_not_null
from pumpjack.functions.rules import weighted_score, quality_score
from pumpjack.marts.benchmarks.peers import WELL_PENALTIES
from pumpjack.marts.wells.sources import (
    ALL_RECORDS,
    INTERNAL_RECORDS,
    INTERNAL_SYSTEMS,
    THIRD_PARTY_WELLS,
)
from pumpjack.plans.model import model


class System(NamedTuple):
    """Matching and deduplication rules for one source system, as Spark SQL expressions.

    Attributes:
        is_well: Predicate that selects the records describing a well.
        match_key: Expression that identifies the well.
        preference: Sort expressions that rank records with the same match key; the highest is selected.
        fields: Fields the selected record can supply to the golden record, in addition to `COMMON_FIELDS`.
    """

    is_well: str
    match_key: str
    preference: str
    fields: str


# Inverting each hex digit reverses the sort order; the trailing 'G' sorts a prefix after codes that start with it.
INVERTED_WELL_CODE_SQL = (
    "translate(hex(well_code), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
)

COMMON_FIELDS = "record_id, well_name, state, county, status"
SYSTEMS = {
    "accounting": System(
        is_well="record_type = 'W' and not startswith(well_code, 'ULG')",
        match_key=f"right(well_code, {EID_LENGTH})",
        preference=f"is_operated is true, {INVERTED_WELL_CODE_SQL}, record_id",
        fields="api_10, well_code, is_operated",
    ),
    "planning": System(
        is_well="record_type = 'company' and eid is not null",
        match_key="eid",
        preference="api_14 is not null, well_name is not null, record_id",
        fields="api_10, api_14, is_operated, latitude, longitude, lateral_ft, measured_ft, vertical_ft",
    ),
    "drilling": System(
        is_well=f"length(eid) = {EID_LENGTH}",
        match_key="eid",
        preference="spud_date is not null, api_10 is not null, record_id",
        fields="api_10, well_code, is_operated, operator_name, latitude, longitude, spud_date, first_production_date,"
        " configuration",
    ),
    "production": System(
        is_well="sub_type ilike '%well%' and status != 'INACTIVE' and eid is not null",
        match_key="eid",
        preference="record_id",
        fields="api_10, well_code, is_operated, operator_name, latitude, longitude, lift_method",
    ),
    "third_party": System(
        is_well="api_14 is not null and quality_score >= 50",
        match_key="left(api_14, 10)",
        preference="quality_score, completion_date, record_id",
        fields="match_key as api_10, api_14, operator_name, latitude, longitude, lateral_ft, stages, spud_date,"
        " first_production_date, configuration, lift_method, measured_ft, vertical_ft",
    ),
}


def _get_candidate_records(records: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Filter to the given systems' well records and add a `match_key` column."""
    if "third_party" in systems:
        records = records.withColumn("quality_score", quality_score(WELL_PENALTIES))
    is_well = " or ".join(
        f"(kind = '{system}' and {SYSTEMS[system].is_well})" for system in systems
    )
    when_clauses = " ".join(
        f"when '{system}' then {SYSTEMS[system].match_key}" for system in systems
    )
    return records.where(is_well).withColumn(
        "match_key", expr(f"case kind {when_clauses} end")
    )


def _preferred_value_sql(system: str, value_sql: str) -> str:
    """Build a SQL aggregate for a value of the preferred record. Unlike a window rank, it combines map-side."""
    return f"max_by({value_sql}, struct({SYSTEMS[system].preference})) filter (where kind = '{system}')"


def _preferred_record_struct(system: str) -> Column:
    return expr(
        _preferred_value_sql(
            system, f"struct({COMMON_FIELDS}, {SYSTEMS[system].fields})"
        )
        + f" as {system}"
    )


@model(ALL_RECORDS, key=["kind", "match_key"])
def well_candidates(records: DataFrame) -> DataFrame:
    """Return the preferred record ID and the candidate count for each system and well."""
    record_id = coalesce(
        *(expr(_preferred_value_sql(system, "record_id")) for system in SYSTEMS)
    )
    return (
        _get_candidate_records(records, list(SYSTEMS))
        .groupBy("kind", "match_key")
        .agg(record_id.alias("record_id"), count("*").alias("contenders"))
    )


@model(INTERNAL_RECORDS, key=["eid"], shared=True)
def internal_candidates(records: DataFrame) -> DataFrame:
    """Return each internal system's preferred record as a struct per well, using one aggregation and no joins."""
    return (
        _get_candidate_records(records, INTERNAL_SYSTEMS)
        .groupBy(col("match_key").alias("eid"))
        .agg(
            F.max("api_10").alias("match_api_10"),
            *map(_preferred_record_struct, INTERNAL_SYSTEMS),
        )
    )


@model(THIRD_PARTY_WELLS, key=["match_api_10"])
def third_party_candidates(records: DataFrame) -> DataFrame:
    """Return the preferred third-party record for each API-10 as a struct."""
    return (
        _get_candidate_records(records, ["third_party"])
        .groupBy(col("match_key").alias("match_api_10"))
        .agg(_preferred_record_struct("third_party"))
    )


def get_preferred_record_ids(
    records: DataFrame, system: str, id_column: str
) -> DataFrame:
    """Return (eid, `id_column`), mapping each golden record to its source record in one internal system."""
    grouped_by_eid = _get_candidate_records(records, [system]).groupBy(
        col("match_key").alias("eid")
    )
    return grouped_by_eid.agg(
        expr(_preferred_value_sql(system, "record_id")).alias(id_column)
    )


def source_count() -> Column:
    """Count the internal systems that have a non-null candidate struct for a well."""
    return weighted_score({f"{system} is not null": 1 for system in INTERNAL_SYSTEMS})


@model(internal_candidates, key=["eid"])
def well_spine(wells: DataFrame) -> DataFrame:
    """Return every well found in an internal system, with the systems that contain it."""
    source_names = [
        when(all_not_null(system), system) for system in sorted(INTERNAL_SYSTEMS)
    ]
    return wells.select(
        "eid",
        *(all_not_null(system).alias(f"in_{system}") for system in INTERNAL_SYSTEMS),
        source_count().alias("source_count"),
        concat_ws(", ", *source_names).alias("sources"),
        "match_api_10",
    )
