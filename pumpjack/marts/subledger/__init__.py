"""Subledger models for receivables, payables, joint interest billing and revenue distribution."""
