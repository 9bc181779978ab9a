"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import hashlib
from pathlib import Path

import duckdb
import pytest


def sha256(text: object) -> bytes:
    return hashlib.sha256(str(text).encode()).digest()


def sort_rows(rows) -> list[tuple]:
    """Return rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(df) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows(df, expected) -> None:
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a small tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"


def duckdb_result(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return duckdb_result(data_dir, statement)[1]


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    columns, rows = duckdb_result(data_dir, statement)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)
