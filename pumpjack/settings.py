"""Company-specific and run-specific configuration."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pumpjack.storage.layout import BUCKET_BYTES

DEFAULT_AS_OF = date(2025, 7, 1)
DEFAULT_ACQUISITION_DATE = date(2023, 1, 1)
DEFAULT_SCENARIOS = ("Mid Year Reserves", "Year End Reserves")
DEFAULT_CONTACT_MASKS = {
    "first_name": "name",
    "last_name": "name",
    "email": "email",
    "tax_id": "tax_id",
    "birth_date": "date",
}


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. A model receives a setting by declaring a keyword-only parameter of the same name.

    Attributes:
        as_of: Reference date used everywhere in place of the current date, so that runs are reproducible.
        own_operator: Text that identifies an operator name as the company's own.
        local_time_zone: Time zone in which posting times are reported to accountants.
        own_terms: Additional aliases for `status`, `configuration` or `lift_method`, mapped to their standard terms.
        own_categories: Additional operating statement report headers, mapped to their categories.
        county_basins: Basins that cover only part of a state, as state -> county -> basin.
        unreported_companies: Codes of companies whose ledger values are excluded from engineering reports.
        approved_scenarios: Planning runs that count as corporate reserves.
        reserves_case: The planning run whose daily forecast is published.
        company_alias_file: CSV of manually maintained company aliases. By default they are derived from company names.
        status_alias_file: CSV of completion status aliases. Defaults to the packaged list.
        acquisition_date: Jobs that started before this date were inherited with the acquired wells.
        legacy_job_categories: Job categories that only the previous operator used.
        contact_masks: The masking policy for each PII column of the shared contact list.
        lookback_hours: How far behind its high-water mark an incremental load starts reading, to pick up
            late-arriving rows that become visible some time after their arrival timestamp.
        compact_after_loads: A build compacts a table once this many loads have written changes to it.
        bucket_bytes: Target size of an incremental table's hash buckets, unless the table declares more buckets.
    """

    as_of: date = DEFAULT_AS_OF
    own_operator: str = "OSTREVANE"
    local_time_zone: str = "America/Chicago"
    own_terms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    own_categories: Mapping[str, str] = field(default_factory=dict)
    county_basins: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "TX": {"Ashvane": "Permian Basin", "Brimlock": "Permian Basin"}
        }
    )
    unreported_companies: Sequence[str] = ("705", "801", "900")
    approved_scenarios: Sequence[str] = DEFAULT_SCENARIOS
    reserves_case: str = "Mid Year Reserves"
    company_alias_file: str | None = None
    status_alias_file: str | None = None
    acquisition_date: date = DEFAULT_ACQUISITION_DATE
    legacy_job_categories: Sequence[str] = ()
    contact_masks: Mapping[str, str] = field(default_factory=DEFAULT_CONTACT_MASKS.copy)
    lookback_hours: float = 0
    compact_after_loads: int = 14
    bucket_bytes: int = BUCKET_BYTES

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file, using defaults for omitted keys."""
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))
