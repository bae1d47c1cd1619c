"""Masking policies for PII. All are deterministic and preserve nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    substring_index,
    trunc,
)

Mask = Callable[[Column], Column]


def mask_name(name: Column) -> Column:
    """Mask all but the first character, also hiding the original length."""
    return concat(left(name, lit(1)), lit("***"))


def mask_email(email: Column) -> Column:
    """Mask all but the first character of the local part, preserving the domain."""
    return concat(
        mask_name(substring_index(email, "@", 1)), regexp_extract(email, r"@[^@]*\z", 0)
    )


def mask_tax_id(tax_id: Column) -> Column:
    """Mask all but the last four digits."""
    return concat(lit("***-**-"), right(regexp_replace(tax_id, r"\D", ""), lit(4)))


def mask_date(day: Column) -> Column:
    """Truncate the date to the start of its year."""
    return trunc(day, "year")


MASKS: dict[str, Mask] = {
    "name": mask_name,
    "email": mask_email,
    "tax_id": mask_tax_id,
    "date": mask_date,
}
