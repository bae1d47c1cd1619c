"""Volumes, downtime and readings from the main production system."""
