"""Forecasts and economic runs from the planning system."""
