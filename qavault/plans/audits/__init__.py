"""Data quality audits: pre-load checks on the exports and post-load checks on the vault."""
