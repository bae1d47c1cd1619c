"""Helpers for parsing and building well, company and account identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    right,
    split_part,
    trim,
    when,
)

from pumpjack.functions.nulls import ColumnOrName, to_column

EID_LENGTH = 6
COMPANY_CODE_LENGTH = 3


def extract_eid_suffix(well_code: ColumnOrName) -> Column:
    """Extract the EID suffix of a cost centre code. Codes shorter than an EID are returned unchanged."""
    return right(well_code, lit(EID_LENGTH))


def eid_of(well_code: ColumnOrName) -> Column:
    """Extract the EID from a cost centre code, returning null if the code is too short."""
    return when(length(well_code) >= EID_LENGTH, extract_eid_suffix(well_code))


def extract_company_code(well_code: ColumnOrName) -> Column:
    """Extract the company code prefix of a cost centre code."""
    return left(well_code, lit(COMPANY_CODE_LENGTH))


def to_api_10(api_14: ColumnOrName) -> Column:
    """Convert an API-14 well number to API-10 by dropping the sidetrack and event digits."""
    return left(api_14, lit(10))


def api_14_of(api_10: ColumnOrName) -> Column:
    """Return the API-14 of the original wellbore, or null unless the API-10 has exactly ten characters."""
    return when(length(api_10) == 10, concat(api_10, lit("0000")))


def account_part(account: ColumnOrName, position: int) -> Column:
    """Extract the main (1) or sub (2) account from a code such as `701 / 1`, returning null if it has no slash."""
    part = trim(split_part(account, lit("/"), lit(position)))
    return when(to_column(account).contains("/"), part)


def county_without_state(county: ColumnOrName) -> Column:
    """Strip a trailing state code such as ` (TX)` from a county name."""
    return regexp_replace(county, r" *\([A-Z]{2}\)\z", "")


def leading_number(text: ColumnOrName) -> Column:
    """Parse the leading number from free text such as `5.5 in`."""
    return regexp_extract(text, r"^[0-9.]+", 0).try_cast("double")


def surrogate_key(*parts: ColumnOrName, namespace: str | None = None) -> Column:
    """Build an MD5 surrogate key from ids, codes or dates. A namespace prevents collisions across source systems."""
    string_parts = [
        coalesce(to_column(part).cast("string"), lit("\x00")) for part in parts
    ]
    prefix = [lit(namespace)] if namespace else []
    return md5(concat_ws("\x1f", *prefix, *string_parts))
