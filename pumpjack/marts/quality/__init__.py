"""Data quality monitors for the raw feeds."""
