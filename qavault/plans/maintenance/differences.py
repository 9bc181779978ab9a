"""Report what a full refresh would insert, update and delete, without modifying the vault."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, sha2, struct, when

from qavault.model.exports import TEXT
from qavault.model.site import FEEDS
from qavault.model.vault import Feed, VaultTable
from qavault.operators.cleaning import attribute_values
from qavault.operators.relational import latest_per_key, union_by_name
from qavault.operators.skew import HotKeys
from qavault.sources.tables import SiteTables


def export_differences(
    exports: SiteTables, read_table: Callable[[VaultTable], DataFrame]
) -> DataFrame:
    """Return each ``entity`` and ``business_key`` that differs between the exports and the vault.

    ``read_table`` reads a stored table. ``change`` is ``added``, ``deleted`` or ``changed``. For
    changed keys, ``changed_columns`` lists the differing attributes in alphabetical order.

    Export values are cleaned as in a load and compared with the key's latest satellite row. If the
    key has no satellite row, all attributes are reported as changed.
    """
    feeds = [feed for feed in FEEDS if feed.satellite]
    return union_by_name(
        *(_diff_feed(feed, exports.export(feed.export), read_table) for feed in feeds)
    )


def _diff_feed(
    feed: Feed, export_df: DataFrame, read_table: Callable[[VaultTable], DataFrame]
) -> DataFrame:
    attributes = attribute_values(export_df, feed.satellite.attributes, feed.export)
    incoming_df = export_df.select(col(feed.key).alias("business_key"), *attributes)
    incoming_df = incoming_df.select(
        "business_key", _attributes_struct(feed).alias("new")
    )
    joined_df = incoming_df.join(
        _read_latest_stored(feed, read_table), "business_key", "full"
    )
    diff_exprs = ", ".join(
        f"if(old IS NOT NULL AND old.`{name}` <=> new.`{name}`, NULL, '{name}')"
        for name in sorted(field.name for field in feed.satellite.attributes)
    )
    changes = joined_df.selectExpr(
        f"'{feed.hub.entity}' AS entity",
        "business_key",
        "if(new IS NULL, 'deleted', if(in_hub, 'changed', 'added')) AS change",
        f"if(in_hub AND new IS NOT NULL, concat_ws(',', {diff_exprs}), '') AS changed_columns",
    )
    return changes.filter("change != 'changed' OR changed_columns != ''")


def _read_latest_stored(
    feed: Feed, read_table: Callable[[VaultTable], DataFrame]
) -> DataFrame:
    """Return the latest stored attributes as ``old``, deduplicated by ``business_key``."""
    hash_key = feed.hub.hash_key
    satellite_df = read_table(feed.satellite)
    hub_df = read_table(feed.hub)
    order_by = ["load_date", *({"row_id"} & set(satellite_df.columns)), "old"]
    latest_df = latest_per_key(
        satellite_df.withColumn("old", _attributes_struct(feed)).select(
            hash_key, *order_by
        ),
        [hash_key],
        order_by,
    )
    hub_keys = hub_df.selectExpr(
        hash_key, f"{feed.hub.business_key} AS business_key", "true AS in_hub"
    )
    stored_df = HotKeys(hub_df, hash_key).join(
        hub_keys.filter("business_key IS NOT NULL"), latest_df, hash_key, "left"
    )
    return latest_per_key(stored_df.drop(hash_key), ["business_key"], order_by)


def _attributes_struct(feed: Feed) -> Column:
    """Build a struct of the attributes, replacing text of 64 bytes or more with its SHA-256."""

    def hash_if_long(name: str) -> Column:
        text = col(name)
        return (
            when(octet_length(text) < 64, text).otherwise(sha2(text, 256)).alias(name)
        )

    fields = feed.satellite.attributes
    return struct(
        *(
            hash_if_long(field.name) if field.type == TEXT else field.name
            for field in fields
        )
    )
