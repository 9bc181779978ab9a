"""Batch metrics, with one output table per entity type."""
