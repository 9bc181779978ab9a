"""Streaming loads of update records into the vault and into current-state tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from qavault.errors import StaleProgressError
from qavault.functions.keys import hash_key
from qavault.model.exports import USERS
from qavault.model.site import (
    COMMENT_FEED,
    HUB_COMMENT,
    HUB_USER,
    LINK_POST_COMMENT,
    SAT_COMMENT,
)
from qavault.operators.cleaning import clean_column
from qavault.operators.skew import join_parent
from qavault.operators.vault import build_link_rows, build_satellite_rows
from qavault.plans.history import posts as post_history
from qavault.plans.history.deliveries import (
    UPDATES_SOURCE,
    VERSION_ORDER,
    get_newer_versions,
)
from qavault.plans.history.incremental import insert_new_hub_keys, insert_new_links
from qavault.plans.loading.lifecycle import create_vault
from qavault.plans.loading.readback import business_keys, with_hex_keys
from qavault.runtime import run_in_parallel
from qavault.sources.warehouse import Snapshot, Transaction, Warehouse
from qavault.streaming.sink import start_stream

# Lineage for each sat_comment row: its source update and the hash key of the link it references.
COMMENT_ORIGINS_TABLE = "sat_comment_origin"
CURRENT_USERS_TABLE = "current_users"
POST_KPIS_TABLE = "post_kpis"


def load_comments(
    versions: DataFrame,
    post_ids: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of comment versions into the comment hub, satellite and link.

    The satellite keeps one row per comment and date: the one with the highest ``update_id``,
    regardless of arrival order. A comment is linked if its post is in the single-column DataFrame
    ``post_ids``.

    If these tables have been truncated or reloaded since the last start, all versions are
    reprocessed. If that happens while the stream is running, it fails and must be restarted.
    """
    key_columns = list(SAT_COMMENT.primary_key)
    job_name = "load_comments"
    table_names = [table.name for table in COMMENT_FEED.tables]
    create_vault(warehouse, COMMENT_FEED.tables)
    with warehouse.transaction() as setup_txn:
        setup_txn.create(
            COMMENT_ORIGINS_TABLE,
            "comment_hk binary, load_date timestamp_ntz, update_id bigint, post_comment_hk binary",
        )
        if setup_txn.claim(job_name, table_names):
            setup_txn.truncate(COMMENT_ORIGINS_TABLE)
    claim_id = setup_txn.claim_of(job_name, table_names)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if txn.claim_of(job_name, table_names) != claim_id:
            raise StaleProgressError(
                "the comment tables were replaced; start the stream again"
            )
        lineage_columns = ("update_id", "postid", "id")
        incoming = build_satellite_rows(
            COMMENT_FEED, batch_df, col("exported_at"), *lineage_columns
        )
        existing = txn.read(COMMENT_ORIGINS_TABLE).select(*key_columns, "update_id")
        updates = get_newer_versions(incoming, existing, key_columns, ["update_id"])
        satellite_rows = updates.select([column.name for column in SAT_COMMENT.columns])
        lineage = updates.select(
            *key_columns, "update_id", hash_key("postid", "id").alias("post_comment_hk")
        )
        link_keys = (
            batch_df.filter("postid != 0")
            .groupBy("postid", "id")
            .agg(F.min("exported_at").alias("first_seen"))
        )
        matched_keys = join_parent(
            link_keys, post_ids.toDF("postid"), "postid", "left_semi"
        )
        links = build_link_rows(
            LINK_POST_COMMENT, matched_keys, col("first_seen"), lit(UPDATES_SOURCE)
        )
        run_in_parallel(
            txn.spark,
            lambda: insert_new_hub_keys(txn, HUB_COMMENT, batch_df),
            lambda: insert_new_links(txn, LINK_POST_COMMENT, links),
            lambda: txn.upsert(SAT_COMMENT.name, satellite_rows, key_columns),
            lambda: txn.upsert(COMMENT_ORIGINS_TABLE, lineage, key_columns),
        )

    return start_stream(
        versions, warehouse, f"{job_name}-{claim_id}", process_batch, interval
    )


def read_comment_versions(vault: Snapshot) -> DataFrame:
    """Return each streamed comment version with its link hash key, which is null if unlinked."""
    link_key = LINK_POST_COMMENT.hash_key
    links = vault.read(LINK_POST_COMMENT.name).select(link_key)
    lineage = vault.read(COMMENT_ORIGINS_TABLE).withColumnRenamed(link_key, "claimed")
    versions = (
        lineage.join(links, col("claimed") == col(link_key), "left")
        .join(business_keys(vault, HUB_COMMENT), HUB_COMMENT.hash_key)
        .join(vault.read(SAT_COMMENT.name), list(SAT_COMMENT.primary_key))
    )
    columns = (
        "comment_business_key",
        "load_date",
        "comment_hk",
        link_key,
        "score",
        "text",
    )
    return with_hex_keys(versions.select(*columns))


def upsert_users(
    versions: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep each user's newest profile. A version that arrives late overwrites nothing newer."""
    key_columns = [HUB_USER.business_key]
    order_columns = ("load_date", "update_id")
    attributes = ("reputation", "lastaccessdate", "displayname", "location")
    profiles = versions.select(
        col("id").alias(HUB_USER.business_key),
        col("exported_at").alias("load_date"),
        "update_id",
        *(clean_column(USERS, name) for name in attributes),
    )
    warehouse.create(CURRENT_USERS_TABLE, profiles.schema.toDDL())

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        existing = txn.read(CURRENT_USERS_TABLE).select(*key_columns, *order_columns)
        updates = get_newer_versions(batch_df, existing, key_columns, order_columns)
        txn.upsert(CURRENT_USERS_TABLE, updates.drop("replaced"), key_columns)

    return start_stream(
        profiles, warehouse, CURRENT_USERS_TABLE, process_batch, interval
    )


def track_post_kpis(
    versions: DataFrame,
    posts: DataFrame,
    export_date: datetime,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the current posts and publish the dashboard's post KPIs on every micro-batch.

    The first run initialises the current posts from the ``posts`` export. The KPIs are derived
    from running totals, updated incrementally from the rows that each batch inserts and replaces.
    """

    def publish_kpis(txn: Transaction) -> None:
        totals = txn.read(post_history.TOTALS_TABLE)
        txn.replace(POST_KPIS_TABLE, post_history.compute_kpis_from_totals(totals))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        post_history.upsert_posts(txn, batch_df)
        publish_kpis(txn)

    with warehouse.transaction() as txn:
        if post_history.CURRENT_TABLE not in txn:
            post_history.init_current_posts(txn, posts, export_date)
        if post_history.ensure_post_totals(txn):
            publish_kpis(txn)
    post_updates = versions.select("id", *VERSION_ORDER, *post_history.CURRENT_COLUMNS)
    return start_stream(
        post_updates, warehouse, POST_KPIS_TABLE, process_batch, interval
    )
