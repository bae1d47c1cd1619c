"""The well master: one golden record per well, merged from five source systems."""
