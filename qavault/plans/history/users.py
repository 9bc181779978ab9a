"""User history: the SCD Type 2 satellite, point-in-time snapshots and as-of joins to comments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from qavault.functions.keys import hash_key
from qavault.model.exports import USERS
from qavault.model.site import HUB_USER
from qavault.operators.cleaning import clean_column
from qavault.operators.relational import latest_per_key, union_by_name
from qavault.operators.skew import join_parent
from qavault.operators.timeline import (
    as_of_join,
    as_of_snapshots,
    build_validity_periods,
)
from qavault.plans.history.deliveries import (
    VERSION_ORDER,
    export_to_versions,
    get_newer_versions,
)
from qavault.runtime import materialize, run_in_parallel, temporary_path
from qavault.sources.warehouse import Transaction

TRACKED_COLUMNS = ("reputation", "displayname", "location")

HISTORY_TABLE = "sat_user_history"
# Also stores unchanged versions, since a late-arriving version can turn one into a change.
VERSIONS_TABLE = "user_versions"
POINT_IN_TIME_TABLE = "pit_user"


def init_user_history(
    txn: Transaction, users: DataFrame, export_date: datetime
) -> None:
    """Reset the history to one open-ended period per user in the full export."""
    versions = _select_tracked_columns(export_to_versions(users, export_date))
    open_periods = versions.withColumns(
        {"valid_from": col("exported_at"), "valid_to": lit(None).cast("timestamp_ntz")}
    )
    run_in_parallel(
        txn.spark,
        lambda: txn.replace(VERSIONS_TABLE, versions),
        lambda: txn.replace(HISTORY_TABLE, _to_history_rows(open_periods)),
    )


def merge_user_history(txn: Transaction, delivery: DataFrame) -> None:
    """Merge a delivery into the history, inserting late-arriving versions in date order.

    Only periods that are open, or end at or after a user's earliest incoming version, are rebuilt.
    """
    version_key = ["id", "exported_at"]
    period_key = [HUB_USER.business_key, "load_date"]
    existing = txn.read(VERSIONS_TABLE)
    incoming = _select_tracked_columns(delivery)
    new_versions = get_newer_versions(
        incoming, existing.select(*version_key, "update_id"), version_key, ["update_id"]
    )
    earliest_incoming = incoming.groupBy("id").agg(F.min("exported_at").alias("since"))
    existing_periods = (
        txn.read(HISTORY_TABLE)
        .select(*period_key, "end_date")
        .toDF("id", "start", "end")
    )
    with temporary_path(txn.spark, "history") as temp_dir:
        stale_periods = join_parent(existing_periods, earliest_incoming, "id").filter(
            "end IS NULL OR end >= since"
        )
        stale_periods = materialize(
            stale_periods.selectExpr("id", "start AS since"), temp_dir
        )
        rebuild_from = (
            union_by_name(earliest_incoming, stale_periods)
            .groupBy("id")
            .agg(F.min("since").alias("since"))
        )
        affected_versions = (
            join_parent(existing, rebuild_from, "id")
            .filter("exported_at >= since")
            .drop("since")
        )
        versions = latest_per_key(
            union_by_name(affected_versions, incoming), version_key, ["update_id"]
        )
        history = _to_history_rows(
            build_validity_periods(versions, "id", "exported_at", TRACKED_COLUMNS)
        )
        run_in_parallel(
            txn.spark,
            lambda: txn.append(VERSIONS_TABLE, new_versions.drop("replaced")),
            lambda: txn.upsert(
                HISTORY_TABLE, history, period_key, stale_periods.toDF(*period_key)
            ),
        )


def user_point_in_time(
    versions: DataFrame, snapshot_dates: Sequence[datetime]
) -> DataFrame:
    """Return each user's version as of each snapshot date, so reports can use equi-joins."""
    projected = versions.select("id", *VERSION_ORDER, clean_column(USERS, "reputation"))
    return as_of_snapshots(projected, "id", VERSION_ORDER, snapshot_dates).select(
        col("id").alias(HUB_USER.business_key),
        "snapshot_at",
        col("exported_at").alias("version_date"),
        "reputation",
    )


def comment_reputation_as_of(
    comment_versions: DataFrame, user_versions: DataFrame
) -> DataFrame:
    """Join each comment's latest version to its author's reputation as of its creation date."""
    projected = comment_versions.select("id", *VERSION_ORDER, "userid", "creationdate")
    comments = latest_per_key(projected, ["id"], VERSION_ORDER).select(
        col("id").alias("comment_business_key"), "userid", "creationdate"
    )
    reputations = user_versions.filter("id != 0").select(
        col("id").alias("userid"),
        col("exported_at").alias("version_date"),
        "update_id",
        clean_column(USERS, "reputation"),
    )
    order_by = ("version_date", "update_id")
    return as_of_join(comments, reputations, "userid", "creationdate", order_by).drop(
        "update_id"
    )


def _select_tracked_columns(versions: DataFrame) -> DataFrame:
    return versions.select(
        "id", *VERSION_ORDER, *(clean_column(USERS, name) for name in TRACKED_COLUMNS)
    )


def _to_history_rows(user_periods: DataFrame) -> DataFrame:
    return user_periods.select(
        hash_key("id").alias(HUB_USER.hash_key),
        col("id").alias(HUB_USER.business_key),
        col("valid_from").alias("load_date"),
        col("valid_to").alias("end_date"),
        *TRACKED_COLUMNS,
    )
