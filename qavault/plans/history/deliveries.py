"""Helpers for versioning rows and splitting updates into delivery batches.

A version is a full row with an ``exported_at`` timestamp and an ``update_id``. Rows from the full
export use the export date and a null ``update_id``. Ties on ``exported_at`` are broken by the
highest ``update_id``, with any update taking precedence over the export.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from qavault.functions.dates import moment
from qavault.model.exports import Export
from qavault.operators.relational import latest_per_key, union_by_name
from qavault.sources.tables import SiteTables

UPDATES_SOURCE = "updates"
VERSION_ORDER = ("exported_at", "update_id")


def export_to_versions(export_df: DataFrame, export_date: datetime) -> DataFrame:
    """Add the version columns ``exported_at`` and ``update_id`` to a full export."""
    null_update_id = lit(None).cast("bigint")
    return export_df.withColumns(
        {"exported_at": moment(export_date), "update_id": null_update_id}
    )


def read_all_versions(
    tables: SiteTables, export: Export, export_date: datetime
) -> DataFrame:
    """Return the union of a full export and all its updates, without deduplicating."""
    return union_by_name(
        export_to_versions(tables.export(export), export_date), tables.updates(export)
    )


def deduplicate_versions(versions: DataFrame, *value_cols: Column) -> DataFrame:
    """Return ``id``, ``exported_at`` and ``value_cols`` of the latest update per id and date."""
    projected = versions.select("id", *VERSION_ORDER, *value_cols)
    return latest_per_key(projected, ["id", "exported_at"], ["update_id"]).drop(
        "update_id"
    )


def get_newer_versions(
    versions: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest version per key by ``order_by``, if it is newer than ``existing``.

    The ``replaced`` struct holds the existing row that would be superseded, or null for a new key.
    """
    keys = list(keys)
    non_key_cols = [name for name in existing.columns if name not in keys]
    matched = existing.join(versions.select(keys).distinct(), keys, "left_semi").select(
        *keys, struct(*non_key_cols).alias("replaced")
    )
    is_newer = struct(*order_by) > struct(*(f"replaced.{name}" for name in order_by))
    candidates = latest_per_key(versions, keys, order_by).join(matched, keys, "left")
    return candidates.filter(isnull("replaced") | is_newer)


def build_delivery_filters(
    column: str, num_deliveries: int, *backlogs: DataFrame
) -> list[Column]:
    """Build range filters on ``column`` that split ``backlogs`` into consecutive deliveries.

    Each delivery is committed separately, so a failed catch-up keeps its progress.
    """
    values = union_by_name(*(backlog.select(column) for backlog in backlogs))
    min_value, max_value = values.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    to_literal = moment if isinstance(min_value, datetime) else lit
    starts = [
        to_literal(min_value + (max_value - min_value) * i // num_deliveries)
        for i in range(num_deliveries)
    ]
    value = col(column)
    bounded_filters = [
        (value >= start) & (value < end) for start, end in pairwise(starts)
    ]
    return [*bounded_filters, value >= starts[-1]]
