"""Batch jobs, with one package per workload.

In each package, ``queries`` runs the jobs on a directory of the site's Parquet tables, and
``queries_sql`` provides equivalent DuckDB queries where the result can be expressed in SQL.
"""
