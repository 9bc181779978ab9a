"""Vault access for analysts and reporting tools: ad hoc SQL and a relational database copy."""
