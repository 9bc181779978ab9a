"""Helpers for hash keys and for the site's foreign keys, where 0 means "no reference"."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, sha2, unhex, when

from qavault.functions.columns import ColumnOrName, as_column


def hash_key(first_part: ColumnOrName, *other_parts: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 of the parts as strings joined by ``_``; null if any is null.

    There is no entity prefix or salt, so user 7 and post 7 have the same key.
    """
    key_text = as_column(first_part).cast("string")
    for part in other_parts:
        key_text = concat(key_text, lit("_"), as_column(part).cast("string"))
    return unhex(sha2(key_text, 256))


def register_hash_function(spark: SparkSession) -> None:
    """Register ``sha256(text)``, the SQL equivalent of :func:`hash_key`, in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sha256(key_text STRING) RETURNS BINARY "
        "RETURN unhex(sha2(key_text, 256))"
    )


def as_hex(key: ColumnOrName) -> Column:
    """Format a hash key as lowercase hex, for readability and tools that cannot display binary."""
    return lower(F.hex(key))


def null_if_zero(foreign_key: ColumnOrName) -> Column:
    """Return ``foreign_key``, replacing the "no reference" sentinel 0 with null."""
    foreign_key = as_column(foreign_key)
    return when(foreign_key != 0, foreign_key)
