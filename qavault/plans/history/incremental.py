"""Insert-only hub and link loads. Existing rows are never updated, so loads are idempotent.

Apply deliveries in ``exported_at`` order: a row keeps the date of the delivery that inserted it.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from qavault.model.site import HUB_POST, LINK_POST_COMMENT
from qavault.model.vault import Hub, Link
from qavault.operators.relational import union_by_name, filter_new_rows
from qavault.operators.skew import join_parent
from qavault.operators.vault import build_hub_rows, build_link_rows
from qavault.plans.history.deliveries import UPDATES_SOURCE
from qavault.runtime import parallel_map, run_in_parallel
from qavault.sources.warehouse import Transaction

# Post-comment pairs whose post has not arrived yet. Also the record source of links resolved later.
PENDING_LINKS_TABLE = "waiting_post_comment"


def insert_new_hub_keys(
    txn: Transaction, hub: Hub, versions: DataFrame, source: str = UPDATES_SOURCE
) -> None:
    """Insert ids missing from the hub, using their earliest ``exported_at`` as the load date."""
    keys = versions.groupBy(col("id").alias(hub.business_key)).agg(
        F.min("exported_at").alias("first_seen")
    )
    if hub.name in txn:
        keys = filter_new_rows(keys, txn.read(hub.name), [hub.business_key])
    hub_rows = build_hub_rows(
        hub, keys, hub.business_key, col("first_seen"), lit(source)
    )
    txn.append(hub.name, hub_rows)


def load_hubs(
    txn: Transaction,
    delivery: Mapping[Hub, DataFrame],
    sources: Mapping[Hub, str] | None = None,
) -> None:
    """Run :func:`insert_new_hub_keys` for several hubs in parallel."""

    def load_hub(hub: Hub) -> None:
        insert_new_hub_keys(
            txn, hub, delivery[hub], sources[hub] if sources else UPDATES_SOURCE
        )

    parallel_map(txn.spark, load_hub, delivery)


def insert_new_links(txn: Transaction, link: Link, link_rows: DataFrame) -> None:
    """Insert rows missing from the link table. ``link_rows`` must already be deduplicated."""
    if link.name in txn:
        link_rows = filter_new_rows(link_rows, txn.read(link.name), link.primary_key)
    txn.append(link.name, link_rows)


def link_comments(
    txn: Transaction, comments: DataFrame, source: str = UPDATES_SOURCE
) -> None:
    """Link incoming and pending comments to posts in the hub; unmatched comments stay pending.

    A link's load date is the later of the first-seen times of the pair and its post.
    """
    txn.create(
        PENDING_LINKS_TABLE, "postid bigint, id bigint, exported_at timestamp_ntz"
    )
    pairs = (
        union_by_name(txn.read(PENDING_LINKS_TABLE), comments.filter("postid != 0"))
        .groupBy("postid", "id")
        .agg(F.min("exported_at").alias("exported_at"))
    )
    posts = txn.read(HUB_POST.name).select(HUB_POST.business_key, "load_date")
    joined = join_parent(pairs, posts.toDF("postid", "post_seen"), "postid", "left")
    pending = joined.filter("post_seen IS NULL").drop("post_seen")
    post_arrived_late = col("post_seen") > col("exported_at")
    links = build_link_rows(
        LINK_POST_COMMENT,
        joined.filter("post_seen IS NOT NULL"),
        greatest("exported_at", "post_seen"),
        when(post_arrived_late, PENDING_LINKS_TABLE).otherwise(source),
    )
    run_in_parallel(
        txn.spark,
        lambda: insert_new_links(txn, LINK_POST_COMMENT, links),
        lambda: txn.replace(PENDING_LINKS_TABLE, pending),
    )
