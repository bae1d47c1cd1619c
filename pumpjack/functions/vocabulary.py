"""Standardize manually entered states, well statuses, hole configurations and lift methods."""

from __future__ import annotations

import json
from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    translate,
    trim,
    try_element_at,
    upper,
)

from pumpjack.functions.nulls import ColumnOrName
from pumpjack.functions.rules import decode, map_code_to_group

# Company-specific overrides, as vocabulary -> raw value -> standard term. They take precedence over the synonyms below.
TermOverrides = Mapping[str, Mapping[str, str]]
NO_OVERRIDES: TermOverrides = MappingProxyType({})

# The 50 US states and their postal codes.
STATE_CODES = {
    "ALABAMA": "AL",
    "ALASKA": "AK",
    "ARIZONA": "AZ",
    "ARKANSAS": "AR",
    "CALIFORNIA": "CA",
    "COLORADO": "CO",
    "CONNECTICUT": "CT",
    "DELAWARE": "DE",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
    "HAWAII": "HI",
    "IDAHO": "ID",
    "ILLINOIS": "IL",
    "INDIANA": "IN",
    "IOWA": "IA",
    "KANSAS": "KS",
    "KENTUCKY": "KY",
    "LOUISIANA": "LA",
    "MAINE": "ME",
    "MARYLAND": "MD",
    "MASSACHUSETTS": "MA",
    "MICHIGAN": "MI",
    "MINNESOTA": "MN",
    "MISSISSIPPI": "MS",
    "MISSOURI": "MO",
    "MONTANA": "MT",
    "NEBRASKA": "NE",
    "NEVADA": "NV",
    "NEW HAMPSHIRE": "NH",
    "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM",
    "NEW YORK": "NY",
    "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND",
    "OHIO": "OH",
    "OKLAHOMA": "OK",
    "OREGON": "OR",
    "PENNSYLVANIA": "PA",
    "RHODE ISLAND": "RI",
    "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN",
    "TEXAS": "TX",
    "UTAH": "UT",
    "VERMONT": "VT",
    "VIRGINIA": "VA",
    "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV",
    "WISCONSIN": "WI",
    "WYOMING": "WY",
}

# Each standard term mapped to the synonyms used by source systems.
STATUS_SYNONYMS = {
    "PRODUCING": [
        "PRODUCER",
        "ACTIVE",
        "ACT",
        "COMPLETING",
        "ESP",
        "ESP - OWNED",
        "FLOWING",
        "FLOWING - CASING",
        "FLOWING - TUBING",
        "GAS LIFT",
    ],
    "SHUT_IN": [
        "SHUT-IN",
        "SI",
        "INA",
        "SUSPENDED",
        "INACTIVE",
        "INACTIVE COMPLETED",
        "INACTIVE INJECTOR",
        "INACTIVE PRODUCER",
    ],
    "INJECTING": ["INJECTOR", "INJ"],
    "TEMP_ABANDONED": ["TA", "T&A"],
    "PLUGGED_ABANDONED": [
        "P & A",
        "ABANDONED",
        "PLUGGED & ABANDONED",
        "PLUGGED AND ABANDONED",
    ],
}
CONFIGURATION_SYNONYMS = {
    "HORIZONTAL": [
        "MULTI-LATERAL",
        "MULTIPLE LATERALS",
        "HORIZONTAL RE-ENTRY",
        "PILOT & LATERAL",
        "PILOT & HORIZONTAL",
        "PILOT HOLE AND LATERAL",
    ],
    "DIRECTIONAL": ["DEVIATED", "DR"],
    "UNKNOWN": ["UNDETERMINED", "SOUTH"],
}
LIFT_METHOD_SYNONYMS = {
    "ROD_PUMP": ["ROD PUMP", "PUMPING"],
    "GAS_LIFT": ["GAS LIFT"],
    "JET_PUMP": ["JET PUMP"],
    "PLUNGER_GAS_LIFT": ["PLUNGER ASSISTED GAS LIFT"],
    "PLUNGER_LIFT": ["PLUNGER LIFT - CONV"],
    "NON_OPERATED": ["NON-OP"],
    None: ["SHUT IN", "TEMP ABANDONED", "PLUGGED & ABANDONED", "UNKNOWN"],
}


def standard_state(state: ColumnOrName) -> Column:
    """Map a state name to its postal code. Unmapped values are only trimmed and upper-cased."""
    text = upper(trim(state))
    state_codes = from_json(lit(json.dumps(STATE_CODES)), "map<string,string>")
    return coalesce(try_element_at(state_codes, text), text)


def standard_status(
    status: ColumnOrName, own_terms: TermOverrides = NO_OVERRIDES
) -> Column:
    """Standardize a well status. Unmapped values are upper-cased, with spaces replaced by underscores."""
    text = upper(trim(status))
    return _standardize_term(
        text, own_terms.get("status"), STATUS_SYNONYMS, translate(text, " ", "_")
    )


def standard_configuration(
    configuration: ColumnOrName, own_terms: TermOverrides = NO_OVERRIDES
) -> Column:
    """Standardize a hole configuration. Null becomes UNKNOWN."""
    text = upper(trim(configuration))
    return _standardize_term(
        text,
        own_terms.get("configuration"),
        CONFIGURATION_SYNONYMS,
        coalesce(text, lit("UNKNOWN")),
    )


def standard_lift_method(
    method: ColumnOrName, own_terms: TermOverrides = NO_OVERRIDES
) -> Column:
    """Standardize a lift method. A well status entered in this field by mistake becomes null."""
    text = upper(trim(method))
    return _standardize_term(
        text, own_terms.get("lift_method"), LIFT_METHOD_SYNONYMS, text
    )


def _standardize_term(
    text: Column,
    overrides: Mapping[str, str] | None,
    synonyms: Mapping,
    default: Column,
) -> Column:
    normalized_overrides = {
        raw_value.upper(): term for raw_value, term in (overrides or {}).items()
    }
    return decode(
        text, normalized_overrides, map_code_to_group(text, synonyms, default)
    )
