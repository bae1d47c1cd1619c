"""Structured Streaming jobs that ingest files from a feed's landing directory."""
