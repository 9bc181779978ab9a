"""Merge-on-read upserts, whose write cost depends only on the size of the change set.

Change records are table rows with an :data:`EFFECT_COLUMN`. They replace or delete all earlier
rows with the same key; a null effect marks a plain append.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    isnotnull,
    isnull,
    lit,
    split,
)

from qavault.operators.relational import union_by_name

EFFECT_COLUMN = "_effect"
_REPLACE, _REMOVE = "replace", "remove"
_NUMBER = "_change_number"
_DECISIVE = "_decisive_change"


def upsert_to_changes(
    df: DataFrame, keys: Sequence[str], deletes: DataFrame | None
) -> DataFrame:
    """Convert an upsert to change records. Upserts take precedence over deletes of the same key."""
    upserts = df.withColumn(EFFECT_COLUMN, lit(_REPLACE))
    if deletes is None:
        return upserts
    delete_keys = deletes.select(
        *(col(key).cast(df.schema[key].dataType) for key in keys)
    )
    return union_by_name(upserts, delete_keys.withColumn(EFFECT_COLUMN, lit(_REMOVE)))


def with_sequence_number(scan: DataFrame, change_dirs: Sequence[str]) -> DataFrame:
    """Add a sequence number: the position of each row's source directory in ``change_dirs``."""
    source_dir = element_at(split("_metadata.file_path", "/"), -2)
    ordered_dirs = split(lit("/".join(change_dirs)), "/")
    return scan.withColumn(_NUMBER, array_position(ordered_dirs, source_dir))


def get_effective_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop superseded changes. Expects the output of :func:`with_sequence_number`."""
    latest = (
        _filter_superseding_changes(changes)
        .groupBy(*keys)
        .agg(F.max(_NUMBER).alias(_DECISIVE))
    )
    is_effective = isnull(_DECISIVE) | (col(_NUMBER) >= col(_DECISIVE))
    return (
        changes.join(latest, list(keys), "left")
        .filter(is_effective)
        .drop(_NUMBER, _DECISIVE)
    )


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``changes``, as returned by :func:`with_sequence_number`, into ``base``."""
    unchanged = base.join(
        _filter_superseding_changes(changes).select(*keys), list(keys), "left_anti"
    )
    added = get_effective_changes(changes, keys).filter(
        ~col(EFFECT_COLUMN).eqNullSafe(_REMOVE)
    )
    return union_by_name(unchanged, added).select(base.columns)


def _filter_superseding_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(isnotnull(EFFECT_COLUMN))
