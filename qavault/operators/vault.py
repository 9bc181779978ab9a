"""Row builders for hubs, links and satellites.

``load_date`` and ``source`` are column expressions: literals in a full refresh, and columns of
the incoming batch in an incremental load.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from qavault.functions.keys import hash_key
from qavault.functions.numbers import zero_if_null
from qavault.model.vault import Feed, Hub, Link, ZeroKeyPolicy
from qavault.operators.cleaning import attribute_values, infer_fields
from qavault.operators.skew import join_parent


def build_hub_rows(
    hub: Hub, df: DataFrame, key: str, load_date: Column, source: Column
) -> DataFrame:
    """Build one hub row per input row. Duplicate keys are kept so the write can reject them."""
    business_key = col(key).cast("bigint")
    return df.select(
        hash_key(business_key).alias(hub.hash_key),
        business_key.alias(hub.business_key),
        load_date.alias("load_date"),
        source.alias("source"),
    )


def build_satellite_rows(
    feed: Feed, df: DataFrame, load_date: Column, *extra_cols: str
) -> DataFrame:
    """Build one row of the feed's satellite per input row, appending ``extra_cols`` unchanged."""
    attributes = feed.satellite.attributes
    if attributes is None:
        attributes = infer_fields(df.drop(feed.key, *extra_cols))
    return df.select(
        hash_key(col(feed.key).cast("bigint")).alias(feed.hub.hash_key),
        load_date.alias("load_date"),
        *attribute_values(df, attributes, feed.export),
        *extra_cols,
    )


def build_link_rows(
    link: Link, pairs: DataFrame, load_date: Column, source: Column, *extra_cols: Column
) -> DataFrame:
    """Build one link row per business key pair, appending ``extra_cols``."""
    link_hash_key = hash_key(link.first.column, link.second.column).alias(link.hash_key)
    return pairs.select(
        *([link_hash_key] if link.keyed else []),
        *(hash_key(end.column).alias(end.hash_key) for end in link.ends),
        load_date.alias("load_date"),
        source.alias("source"),
        *extra_cols,
    )


def find_linkable_pairs(
    feed: Feed, link: Link, df: DataFrame, read_hub: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the distinct business key pairs in ``df`` where both keys exist in their hubs.

    The joins shuffle only two integers per row; the 32-byte hash keys are computed afterwards.
    """
    foreign_ends = feed.foreign_ends(link)
    pairs = df.select(*(col(end.column).cast("bigint") for end in link.ends))
    for end in foreign_ends:
        if end.zero is ZeroKeyPolicy.FILLS_NULL:
            pairs = pairs.withColumn(end.column, zero_if_null(end.column))
        elif end.zero is ZeroKeyPolicy.NOBODY:
            pairs = pairs.filter(col(end.column) != 0)
    # Pairs that include the row's primary key are already unique, as enforced by the hub write.
    if len(foreign_ends) == len(link.ends):
        pairs = pairs.distinct()
    for end in foreign_ends:
        hub_keys = read_hub(end.hub.name).select(
            col(end.hub.business_key).alias(end.column)
        )
        pairs = join_parent(pairs, hub_keys, end.column, "left_semi")
    return pairs
