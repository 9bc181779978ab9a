"""Checks for relational integrity constraints that Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from qavault.model.exports import Field
from qavault.operators.skew import join_parent
from qavault.runtime import materialize


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return count_rows_per_key(df, keys).filter(col("row_count") > 1)


def find_duplicate_wide_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`find_duplicate_keys`, but optimized for wide keys with few duplicates.

    Shuffles only 8-byte hashes first, then compares the full keys that share a hash.
    Reads ``df`` twice.
    """
    hashed_df = df.select(*keys, xxhash64(*keys).alias("key_digest"))
    duplicate_hashes = materialize(
        find_duplicate_keys(hashed_df, ["key_digest"]).select("key_digest")
    )
    return find_duplicate_keys(
        join_parent(hashed_df, duplicate_hashes, "key_digest", "left_semi"), keys
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_ids: DataFrame, *group_cols: str
) -> DataFrame:
    """Return non-null ``foreign_key`` values missing from the single-column ``parent_ids``.

    Includes a ``row_count`` for each combination of key and ``group_cols``.
    Aggregating before the join avoids repeated lookups of frequently referenced keys.
    """
    counts = count_rows_per_key(
        df.filter(col(foreign_key).isNotNull()), [*group_cols, foreign_key]
    )
    return counts.join(parent_ids.toDF(foreign_key), foreign_key, "left_anti")


def column_violation_predicates(columns: Sequence[Field]) -> dict[tuple[str, str], str]:
    """Map each declared (rule, column name) to a SQL predicate that matches its violations."""
    predicates = {}
    for column in columns:
        if not column.nullable:
            predicates["not_null", column.name] = f"`{column.name}` IS NULL"
        if column.max_length is not None:
            predicates["max_length", column.name] = (
                f"length(`{column.name}`) > {column.max_length}"
            )
    return predicates
