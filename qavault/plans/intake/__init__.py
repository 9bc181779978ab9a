"""Validation and ingestion of raw CSV records stored as text, one row per record."""
