"""Catch-up jobs that apply the backlog of updates to stored tables.

Each job first loads the full export, unless it has already loaded it into the same tables and they
have not been truncated or replaced since. It then applies the updates in ``num_batches`` batches,
one commit each. Reapplying an update is a no-op, so the jobs are idempotent and safe to rerun.
"""

from datetime import datetime

from pyspark.sql.functions import col

from qavault.functions.dates import moment
from qavault.model.exports import POSTS, USERS
from qavault.model.site import (
    COMMENT_FEED,
    HUB_COMMENT,
    HUB_POST,
    LINK_POST_COMMENT,
    POST_FEED,
    UPDATED_FEEDS,
)
from qavault.plans.history import posts, users
from qavault.plans.history.deliveries import (
    read_all_versions,
    export_to_versions,
    build_delivery_filters,
)
from qavault.plans.history.incremental import (
    PENDING_LINKS_TABLE,
    load_hubs,
    link_comments,
)
from qavault.plans.loading.lifecycle import create_vault
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Warehouse


def catch_up_hubs(
    site: SiteTables, warehouse: Warehouse, export_date: datetime, num_batches: int
) -> None:
    """Insert new users, posts and comments into their hubs."""
    hubs = [feed.hub for feed in UPDATED_FEEDS]
    create_vault(warehouse, hubs)
    with warehouse.transaction() as txn:
        if txn.claim("hub_exports", [hub.name for hub in hubs]):
            exports = {
                feed.hub: export_to_versions(site.export(feed.export), export_date)
                for feed in UPDATED_FEEDS
            }
            load_hubs(txn, exports, {feed.hub: feed.source for feed in UPDATED_FEEDS})
    backlog = {feed.hub: site.updates(feed.export) for feed in UPDATED_FEEDS}
    for batch_filter in build_delivery_filters(
        "exported_at", num_batches, *backlog.values()
    ):
        with warehouse.transaction() as txn:
            load_hubs(
                txn,
                {hub: updates.filter(batch_filter) for hub, updates in backlog.items()},
            )


def catch_up_comment_links(
    site: SiteTables, warehouse: Warehouse, export_date: datetime, num_batches: int
) -> None:
    """Link comments to posts once both arrive. Orphan comments in the export also stay pending."""
    feeds = (POST_FEED, COMMENT_FEED)
    tables = [HUB_POST, HUB_COMMENT, LINK_POST_COMMENT]
    create_vault(warehouse, tables)
    with warehouse.transaction() as txn:
        if txn.claim(PENDING_LINKS_TABLE, [table.name for table in tables]):
            if PENDING_LINKS_TABLE in txn:
                txn.truncate(PENDING_LINKS_TABLE)
            # Versions dated at or before the export are part of the initial load.
            is_initial = col("exported_at") <= moment(export_date)
            initial_batch = {
                feed.hub: read_all_versions(site, feed.export, export_date).filter(
                    is_initial
                )
                for feed in feeds
            }
            load_hubs(txn, initial_batch, {feed.hub: feed.source for feed in feeds})
            link_comments(txn, initial_batch[HUB_COMMENT], COMMENT_FEED.source)
    backlog = {feed.hub: site.updates(feed.export) for feed in feeds}
    for batch_filter in build_delivery_filters(
        "exported_at", num_batches, *backlog.values()
    ):
        batch = {hub: updates.filter(batch_filter) for hub, updates in backlog.items()}
        with warehouse.transaction() as txn:
            load_hubs(txn, batch)
            link_comments(txn, batch[HUB_COMMENT])


def catch_up_user_history(
    site: SiteTables, warehouse: Warehouse, export_date: datetime, num_batches: int
) -> None:
    """Merge new user versions into the history table in arrival order."""
    if users.HISTORY_TABLE not in warehouse.snapshot():
        with warehouse.transaction() as txn:
            users.init_user_history(txn, site.users, export_date)
    backlog = site.updates(USERS)
    for batch_filter in build_delivery_filters("update_id", num_batches, backlog):
        with warehouse.transaction() as txn:
            users.merge_user_history(txn, backlog.filter(batch_filter))


def catch_up_posts(
    site: SiteTables, warehouse: Warehouse, export_date: datetime, num_batches: int
) -> None:
    """Upsert new post versions into the current posts table in arrival order."""
    if posts.CURRENT_TABLE not in warehouse.snapshot():
        with warehouse.transaction() as txn:
            posts.init_current_posts(txn, site.posts, export_date)
    backlog = site.updates(POSTS)
    for batch_filter in build_delivery_filters("update_id", num_batches, backlog):
        with warehouse.transaction() as txn:
            posts.upsert_posts(txn, backlog.filter(batch_filter))
