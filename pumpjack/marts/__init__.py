"""Data marts containing the business logic, one package per domain.

In each package, models are plain DataFrame transformations, `queries.py` runs them against a source
directory, and `sql/` holds equivalent DuckDB queries that the tests use as a reference.
"""
