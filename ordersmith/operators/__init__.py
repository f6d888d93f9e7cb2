"""Reusable table operators: gates, dense sequences, keep-first, normalisation, keyed upsert."""
