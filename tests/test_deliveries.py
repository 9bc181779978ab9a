"""Incremental loads give the same result however batches are split, ordered or replayed."""

import pytest

from qavault.model.exports import COMMENTS, EXPORT_DATE, POSTS, USERS
from qavault.model.site import HUB_COMMENT, HUB_POST
from qavault.plans.history import posts, queries, queries_sql, users
from qavault.plans.history.incremental import (
    PENDING_LINKS_TABLE,
    load_hubs,
    link_comments,
)
from qavault.sources.tables import SiteTables
from tests.support.compare import assert_matches_sql, rows_of, sha256
from tests.support.sites import table, write_site
from tests.support.small_site import LOAD_DATE

OUT_OF_ORDER_BATCH_FILTERS = [
    f"pmod(update_id, 3) = {remainder}" for remainder in (2, 0, 2, 1)
]


def test_user_history_merge_handles_out_of_order_batches(spark, odd_dir, warehouse):
    site = SiteTables(spark, odd_dir)
    with warehouse.transaction() as txn:
        users.init_user_history(txn, site.users, EXPORT_DATE)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        with warehouse.transaction() as txn:
            users.merge_user_history(txn, site.updates(USERS).filter(batch_filter))
    history_df = warehouse.read(users.HISTORY_TABLE).drop("user_hk")
    assert_matches_sql(history_df, odd_dir, queries_sql.USER_HISTORY)


def test_post_upsert_handles_out_of_order_batches(spark, odd_dir, warehouse):
    site = SiteTables(spark, odd_dir)
    with warehouse.transaction() as txn:
        posts.init_current_posts(txn, site.posts, EXPORT_DATE)
    for batch_filter in OUT_OF_ORDER_BATCH_FILTERS:
        with warehouse.transaction() as txn:
            posts.upsert_posts(txn, site.updates(POSTS).filter(batch_filter))
    columns = ("post_business_key", "load_date", "origin", *posts.CURRENT_COLUMNS)
    current_df = warehouse.read(posts.CURRENT_TABLE).select(*columns)
    assert_matches_sql(current_df, odd_dir, queries_sql.CURRENT_POSTS)


def test_comment_link_stays_pending_until_post_arrives(spark, vault_copy, tmp_path):
    june = LOAD_DATE.replace(month=6)
    july = LOAD_DATE.replace(month=7)
    site_dir = write_site(
        tmp_path / "site",
        qa_comment_updates=table(
            "id postid exported_at", (200, 20, june), (1, 10, june)
        ),
        qa_post_updates=table("id exported_at", (20, july), (10, july)),
    )
    site = SiteTables(spark, site_dir)
    initial_links = rows_of(vault_copy.read("link_post_comment"))

    def load_month(month):
        in_month = f"month(exported_at) = {month}"
        comments_df, posts_df = (
            site.updates(export).filter(in_month) for export in (COMMENTS, POSTS)
        )
        with vault_copy.transaction() as txn:
            load_hubs(txn, {HUB_POST: posts_df, HUB_COMMENT: comments_df})
            link_comments(txn, comments_df)
        vault = vault_copy.snapshot()
        return rows_of(vault.read(PENDING_LINKS_TABLE)), rows_of(
            vault.read("link_post_comment")
        )

    assert load_month(6) == load_month(6) == ([(20, 200, june)], initial_links)
    late_link = (sha256("20_200"), sha256(20), sha256(200), july, PENDING_LINKS_TABLE)
    assert load_month(7) == load_month(7) == ([], sorted([*initial_links, late_link]))
    hub_df = (
        vault_copy.read("hub_post")
        .filter("post_business_key IN (10, 20)")
        .drop("post_hk")
    )
    assert rows_of(hub_df) == [(10, LOAD_DATE, "posts.csv"), (20, july, "updates")]
