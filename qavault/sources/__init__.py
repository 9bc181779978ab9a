"""Data sources and sinks: CSV and Parquet exports, the warehouse, and JDBC databases."""
