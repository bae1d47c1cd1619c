"""Data marts for an oil and gas producer, built on Spark from replicated source systems."""
