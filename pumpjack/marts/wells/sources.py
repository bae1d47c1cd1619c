"""Staged well records for each source system."""

from pumpjack.sources.tables import WELL_RECORDS

INTERNAL_SYSTEMS = ("accounting", "planning", "drilling", "production")

ALL_RECORDS = WELL_RECORDS.staged()
INTERNAL_RECORDS = WELL_RECORDS.staged(*INTERNAL_SYSTEMS)
ACCOUNTING_WELLS = WELL_RECORDS.staged("accounting")
PLANNING_WELLS = WELL_RECORDS.staged("planning")
DRILLING_WELLS = WELL_RECORDS.staged("drilling")
UNITS = WELL_RECORDS.staged("production")
THIRD_PARTY_WELLS = WELL_RECORDS.staged("third_party")
