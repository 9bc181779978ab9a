"""Post history: current state, ownership periods and revision counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, to_json, when

from qavault.functions.keys import hash_key, null_if_zero
from qavault.model.exports import POSTS
from qavault.model.site import HUB_POST, HUB_USER, LINK_POST_USER
from qavault.operators.cleaning import clean_column
from qavault.operators.relational import union_by_name
from qavault.operators.timeline import build_validity_periods
from qavault.plans.history.deliveries import (
    export_to_versions,
    get_newer_versions,
    deduplicate_versions,
)
from qavault.plans.reports.options import DEFAULT_LIMIT
from qavault.runtime import materialize, temporary_path
from qavault.sources.warehouse import Transaction

CURRENT_TABLE = "current_posts"
# Sums over current posts by answercount. Integer sums avoid drift across incremental updates.
TOTALS_TABLE = "current_post_totals"
OWNER_PERIODS_TABLE = "sat_post_user"

CURRENT_COLUMNS = ("score", "viewcount", "answercount", "owneruserid", "title", "tags")
_COUNTERS = ("score", "viewcount", "answercount")
_CONTENT_COLUMNS = ("title", "tags", "body")


def init_current_posts(
    txn: Transaction, posts: DataFrame, export_date: datetime
) -> None:
    """Overwrite the current posts table with the full export."""
    current_rows = _to_current_rows(export_to_versions(posts, export_date))
    txn.replace(CURRENT_TABLE, current_rows.withColumn("origin", lit("export")))


def upsert_posts(txn: Transaction, delivery: DataFrame) -> None:
    """Upsert the latest incoming version of each post, skipping stale or duplicate versions.

    ``origin`` is set to ``updated`` for posts from the full export and ``inserted`` otherwise.
    """
    key = HUB_POST.business_key
    order_by = ("load_date", "update_id")
    existing = txn.read(CURRENT_TABLE).select(key, *order_by, "origin", *_COUNTERS)
    upserts = get_newer_versions(_to_current_rows(delivery), existing, [key], order_by)
    origin = when(col("replaced.origin") != "inserted", "updated").otherwise("inserted")
    with temporary_path(txn.spark, "posts") as temp_dir:
        if txn.claim_of(TOTALS_TABLE, [CURRENT_TABLE]):
            upserts = materialize(upserts, temp_dir)
            replaced = upserts.filter("replaced IS NOT NULL").select("replaced.*")
            _store_totals(
                txn,
                txn.read(TOTALS_TABLE),
                _compute_total_deltas(upserts),
                _compute_total_deltas(replaced, -1),
            )
        txn.upsert(
            CURRENT_TABLE, upserts.withColumn("origin", origin).drop("replaced"), [key]
        )


def ensure_post_totals(txn: Transaction) -> bool:
    """Enable incremental totals in :func:`upsert_posts`; return True if they had to be rebuilt."""
    needs_rebuild = txn.claim(TOTALS_TABLE, [CURRENT_TABLE])
    if needs_rebuild:
        _store_totals(txn, _compute_total_deltas(txn.read(CURRENT_TABLE)))
    return needs_rebuild


def compute_kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Return the dashboard's post KPIs as a single row."""
    return totals.selectExpr(
        "coalesce(sum(posts), 0) AS post_count",
        "CAST(sum(score) AS BIGINT) AS total_upvotes",
        "sum(double(views)) FILTER (WHERE answercount > 0)"
        " / sum(posts) FILTER (WHERE answercount > 0) AS average_views_per_question",
        "sum(try_divide(double(views), answercount))"
        " / sum(posts) FILTER (WHERE answercount != 0) AS view_to_answer_ratio",
    )


def _compute_total_deltas(posts: DataFrame, sign: int = 1) -> DataFrame:
    """Return each post's contribution to the totals, negated when ``sign`` is -1."""
    return posts.selectExpr(
        "answercount",
        f"{sign}L AS posts",
        f"{sign} * CAST(score AS DECIMAL(30)) AS score",
        f"{sign} * CAST(viewcount AS DECIMAL(30)) AS views",
    )


def _store_totals(txn: Transaction, *partial_totals: DataFrame) -> None:
    sums = (F.sum(name).alias(name) for name in ("posts", "score", "views"))
    txn.replace(
        TOTALS_TABLE,
        union_by_name(*partial_totals)
        .groupBy("answercount")
        .agg(*sums)
        .filter("posts > 0"),
    )


def build_owner_periods(versions: DataFrame) -> DataFrame:
    """Build the effectivity satellite of ``link_post_user``, with one row per ownership period."""
    owners = deduplicate_versions(versions, null_if_zero("owneruserid").alias("owner"))
    owner_periods = build_validity_periods(
        owners, "id", "exported_at", ["owner"]
    ).filter("owner IS NOT NULL")
    return owner_periods.select(
        hash_key("id", "owner").alias(LINK_POST_USER.hash_key),
        col("id").alias(HUB_POST.business_key),
        "valid_from",
        "valid_to",
        col("owner").alias(HUB_USER.business_key),
    )


def most_revised_posts(
    posts: DataFrame,
    updates: DataFrame,
    export_date: datetime,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the posts whose cleaned title, tags or body changed most often between versions."""
    # Shuffle a hash of the content instead of the full text.
    content_json = to_json(
        struct(*(clean_column(POSTS, name) for name in _CONTENT_COLUMNS))
    )
    columns = (
        "id",
        "exported_at",
        "update_id",
        hash_key(content_json).alias("content"),
    )
    originals = export_to_versions(posts, export_date).select(*columns)
    originals_with_updates = originals.join(updates.select("id").distinct(), "id")
    content_versions = deduplicate_versions(
        union_by_name(originals_with_updates, updates.select(*columns)), col("content")
    )
    return (
        build_validity_periods(content_versions, "id", "exported_at", ["content"])
        .groupBy(col("id").alias(HUB_POST.business_key))
        .agg(
            (count("*") - 1).alias("edit_count"),
            F.max("valid_from").alias("last_edited_at"),
        )
        .filter("edit_count > 0")
        .orderBy(desc("edit_count"), HUB_POST.business_key)
        .limit(limit)
    )


def _to_current_rows(versions: DataFrame) -> DataFrame:
    return versions.select(
        col("id").alias(HUB_POST.business_key),
        col("exported_at").alias("load_date"),
        "update_id",
        *(clean_column(POSTS, name) for name in CURRENT_COLUMNS),
    )
