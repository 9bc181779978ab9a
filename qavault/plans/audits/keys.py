"""Key uniqueness and referential integrity audits for the exports.

The checks are derived from the vault model, so new links are audited automatically.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from qavault.functions.numbers import zero_if_null
from qavault.model.site import FEEDS, LINK_POST_POST, UPDATED_FEEDS
from qavault.model.vault import LinkEnd, Feed, Hub, Link, ZeroKeyPolicy
from qavault.operators.constraints import (
    find_orphan_keys,
    find_duplicate_keys,
    count_rows_per_key,
)
from qavault.operators.relational import labels, union_by_name, top_per_group
from qavault.runtime import materialize
from qavault.sources.tables import SiteTables

SAMPLE_SIZE = 5


def audit_unique(tables: SiteTables) -> DataFrame:
    """Find keys that would be duplicated in a ``target`` table if batches were loaded as is."""
    keys_by_target = {
        LINK_POST_POST.name: tables.post_links.select("postid", "relatedpostid").fillna(
            0
        )
    }
    for feed in UPDATED_FEEDS:
        source_df = union_by_name(
            tables.export(feed.export), tables.updates(feed.export)
        )
        keys_by_target[feed.hub.name] = source_df.select(feed.key)
    duplicate_dfs = [
        find_duplicate_keys(keys, keys.columns).select(
            lit(target).alias("target"),
            concat_ws("_", *keys.columns).alias("business_key"),
            "row_count",
        )
        for target, keys in keys_by_target.items()
    ]
    return union_by_name(*duplicate_dfs)


def audit_references(tables: SiteTables) -> DataFrame:
    """Find non-zero user and post ids missing from the parent export, per ``reference`` column."""
    references_by_hub = defaultdict(list)
    for feed, _, end in _iter_foreign_keys():
        label = lit(f"{feed.export.table}.{end.column}").alias("reference")
        references = tables.export(feed.export).select(
            label, col(end.column).alias("missing_key")
        )
        references_by_hub[end.hub].append(references.filter("missing_key != 0"))
    orphan_dfs = [
        find_orphan_keys(
            union_by_name(*references), "missing_key", _ids(tables, hub), "reference"
        )
        for hub, references in references_by_hub.items()
    ]
    return union_by_name(*orphan_dfs).select("reference", "missing_key", "row_count")


def audit_link_coverage(tables: SiteTables) -> DataFrame:
    """Count source rows with a matched, missing or orphan key for each child-to-parent link.

    ``dangling_sample`` lists the smallest orphan keys as a starting point for investigation.
    """
    link_names = []
    references_by_hub = defaultdict(list)
    for feed, link, end in _iter_foreign_keys():
        if feed.hub:
            link_names.append(link.name)
            references_by_hub[end.hub].append(
                tables.export(feed.export).select(
                    lit(link.name).alias("link_name"),
                    lit(end.zero is not ZeroKeyPolicy.NOBODY).alias("zero_links"),
                    zero_if_null(end.column).alias("key"),
                )
            )
    key_counts = union_by_name(
        *(
            count_rows_per_key(
                union_by_name(*references), ["link_name", "zero_links", "key"]
            ).join(_ids(tables, hub), col("key") == col("id"), "left")
            for hub, references in references_by_hub.items()
        )
    )
    is_linked = isnotnull("id") & (col("zero_links") | (col("key") != 0))
    # Totals and samples both reuse this summary, which collapses all linked keys into a null key.
    summary = key_counts.groupBy("link_name", when(~is_linked, col("key")).alias("key"))
    key_counts = materialize(summary.agg(F.sum("row_count").alias("row_count")))
    is_linked = isnull("key")
    has_no_key = col("key") == 0
    is_orphan = col("key") != 0

    def count_rows_where(condition):
        return zero_if_null(F.sum(when(condition, col("row_count"))))

    totals = (
        union_by_name(labels(tables.spark, "link_name", link_names), key_counts)
        .groupBy("link_name")
        .agg(
            zero_if_null(F.sum("row_count")).alias("source_rows"),
            count_rows_where(is_linked).alias("linked_rows"),
            count_rows_where(has_no_key).alias("no_key_rows"),
            count_rows_where(is_orphan).alias("dangling_rows"),
        )
    )
    sorted_keys = sort_array(collect_list("key")).cast("array<string>")
    samples = (
        top_per_group(key_counts.filter(is_orphan), ["link_name"], ["key"], SAMPLE_SIZE)
        .groupBy("link_name")
        .agg(array_join(sorted_keys, ",").alias("dangling_sample"))
    )
    return totals.join(samples, "link_name", "left").fillna("", ["dangling_sample"])


def _iter_foreign_keys() -> Iterator[tuple[Feed, Link, LinkEnd]]:
    for feed in FEEDS:
        for link in feed.links:
            for end in feed.foreign_ends(link):
                yield feed, link, end


def _ids(tables: SiteTables, hub: Hub) -> DataFrame:
    (feed,) = (feed for feed in FEEDS if feed.hub == hub)
    return tables.export(feed.export).select(col(feed.key).alias("id"))
