"""Maintenance jobs for an existing vault: diff, repair and partial reload."""
