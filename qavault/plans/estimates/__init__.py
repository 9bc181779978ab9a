"""Approximate aggregates that use mergeable sketches to avoid shuffling every user id or delay."""
