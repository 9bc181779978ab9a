"""Streaming jobs for comment activity: quick responses to posts, and user sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import StreamingQuery

from qavault.functions.dates import (
    duration_to_micros,
    micros_between,
    time_bucket,
    to_seconds,
)
from qavault.operators.relational import (
    distinct_keys,
    filter_existing_keys,
    union_by_name,
)
from qavault.operators.skew import join_parent
from qavault.operators.timeline import merge_sessions
from qavault.runtime import materialize, run_in_parallel, temporary_path
from qavault.sources.warehouse import Transaction, Warehouse
from qavault.streaming.sink import start_stream

QUICK_COMMENTS_TABLE = "quick_comments"
POST_TIMES_TABLE = "quick_comments_posts"
PENDING_COMMENTS_TABLE = "quick_comments_waiting"
SESSIONS_TABLE = "comment_sessions"


def match_quick_comments(
    posts: DataFrame,
    comments: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_delay: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append each comment created within ``max_delay`` after its post. Either may arrive first.

    A stream-stream join without watermarks would keep every comment in state indefinitely. This
    job buffers a comment only until its post arrives.
    """
    comment_columns = "comment_id bigint, post_id bigint, userid bigint"
    with warehouse.transaction() as txn:
        txn.create(QUICK_COMMENTS_TABLE, f"{comment_columns}, response_seconds double")
        txn.create(
            PENDING_COMMENTS_TABLE, f"{comment_columns}, creationdate timestamp_ntz"
        )
        txn.create(POST_TIMES_TABLE, "post_id bigint, posted timestamp_ntz")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_posts = batch.filter("comment_id IS NULL").select("post_id", "posted")
        new_comments = batch.filter("comment_id IS NOT NULL").drop("posted")
        resolved_comments = filter_existing_keys(
            txn.read(PENDING_COMMENTS_TABLE), "post_id", new_posts.select("post_id")
        )
        commented_post_ids = distinct_keys(new_comments, ["post_id"])
        existing_posts = filter_existing_keys(
            txn.read(POST_TIMES_TABLE), "post_id", commented_post_ids
        )
        post_times = union_by_name(existing_posts, new_posts).selectExpr(
            "*", "true AS known"
        )
        joined_df = join_parent(
            union_by_name(resolved_comments, new_comments),
            post_times,
            "post_id",
            "left",
        )
        with temporary_path(txn.spark, "comments") as temp_path:
            joined_df, delay = materialize(joined_df, temp_path), micros_between(
                "posted", "creationdate"
            )
            quick_comments = joined_df.filter(
                delay.between(1, duration_to_micros(max_delay))
            ).select(
                "comment_id",
                "post_id",
                "userid",
                to_seconds(delay).alias("response_seconds"),
            )
            pending_comments = joined_df.filter("known IS NULL").select(
                resolved_comments.columns
            )
            run_in_parallel(
                txn.spark,
                lambda: txn.append(QUICK_COMMENTS_TABLE, quick_comments),
                lambda: txn.append(POST_TIMES_TABLE, new_posts),
                lambda: txn.upsert(
                    PENDING_COMMENTS_TABLE,
                    pending_comments,
                    ["comment_id"],
                    remove=resolved_comments,
                ),
            )

    events = union_by_name(
        posts.selectExpr("id AS post_id", "creationdate AS posted"),
        comments.filter("postid != 0 AND creationdate IS NOT NULL").selectExpr(
            "id AS comment_id", "postid AS post_id", "userid", "creationdate"
        ),
    )
    return start_stream(
        events, warehouse, QUICK_COMMENTS_TABLE, process_batch, interval
    )


def track_comment_sessions(
    comments: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each user's comments, grouping consecutive comments at most ``gap`` apart.

    Open sessions are visible immediately, and a late comment may merge two existing sessions.
    """
    single_comment_sessions = comments.filter(
        "userid != 0 AND creationdate IS NOT NULL"
    ).selectExpr(
        "userid",
        "creationdate AS session_start",
        "creationdate AS session_end",
        "1L comment_count",
    )
    warehouse.create(SESSIONS_TABLE, single_comment_sessions.schema.toDDL())

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with temporary_path(txn.spark, "sessions") as temp_path:
            candidates = materialize(
                _find_candidate_sessions(txn.read(SESSIONS_TABLE), batch, gap),
                temp_path,
            )
            sessions = merge_sessions(
                union_by_name(candidates, batch), "userid", "comment_count", gap
            )
            txn.upsert(
                SESSIONS_TABLE, sessions, ["userid", "session_start"], remove=candidates
            )

    return start_stream(
        single_comment_sessions, warehouse, SESSIONS_TABLE, process_batch, interval
    )


def _find_candidate_sessions(
    existing_sessions: DataFrame, new_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the existing sessions a new comment may extend: those within one time bucket of it."""
    new_buckets = new_sessions.select(
        "userid", time_bucket("session_start", gap).alias("slice")
    ).distinct()
    bucket_range = sequence(
        time_bucket("session_start", gap) - 1, time_bucket("session_end", gap) + 1
    )
    bucketed_sessions = existing_sessions.withColumn("slice", explode(bucket_range))
    return (
        bucketed_sessions.join(new_buckets, ["userid", "slice"], "left_semi")
        .drop("slice")
        .distinct()
    )
