"""Trends and relationships in tag usage, response times and user activity."""
