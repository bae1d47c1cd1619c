"""The general ledger, its chart of accounts and the lease operating statement."""
