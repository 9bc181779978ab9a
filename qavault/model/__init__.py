"""Data model: the export schemas and the hubs, links and satellites they populate."""
