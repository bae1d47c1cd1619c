"""Staged sources for ledger lines and accounting master data."""

from pumpjack.sources.tables import LEDGER_LINES, LEDGER_MASTERS

LEDGER = LEDGER_LINES.staged()

ACCOUNTS = LEDGER_MASTERS.staged("account")
AFES = LEDGER_MASTERS.staged("afe")
COMPANIES = LEDGER_MASTERS.staged("company")
OWNERS = LEDGER_MASTERS.staged("owner")
PURCHASERS = LEDGER_MASTERS.staged("purchaser")
VENDORS = LEDGER_MASTERS.staged("vendor")
PARTIES = LEDGER_MASTERS.staged("company", "owner", "vendor", "purchaser")

# Data type of aggregated ledger amounts.
LEDGER_TOTAL_TYPE = "decimal(38,4)"
