"""Parquet tables and scratch data on any file system shared across the cluster."""
