"""User rankings by comment length and response time.

Users who share a display name are ranked separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, nullif

from qavault.functions.dates import MICROS_PER_SECOND, micros_between, to_seconds
from qavault.functions.numbers import rounded_mean, wide
from qavault.operators.skew import join_parent
from qavault.plans.reports.mart import Mart
from qavault.plans.reports.options import DEFAULT_LIMIT, Clock, Credit

# Minimum sample size for a user's mean comment length to be reliable enough to rank.
MIN_COMMENTS = 5


def longest_comments(
    mart: Mart, limit: int = DEFAULT_LIMIT, credit: Credit = Credit.POST_OWNER
) -> DataFrame:
    """Return the top users by mean length of the non-empty comments attributed to them."""
    if credit is Credit.AUTHOR:
        group_key = "user_key"
        comments = mart.comments("user_key", "text_length")
    else:
        group_key = "post_key"
        comments = mart.linked_comments(Clock.CREATED.value)
    # Null out empty comments: a filter would be pushed down and run the text cleaning twice.
    lengths = comments.select(group_key, nullif("text_length", lit(0)).alias("length"))
    totals = lengths.groupBy(group_key).agg(
        count("length").alias("total_comments"),
        F.max("length").alias("longest_comment"),
        F.min("length").alias("shortest_comment"),
        F.sum("length").alias("total_characters"),
    )
    if credit is Credit.POST_OWNER:
        totals = (
            totals.join(mart.posts("post_key", "user_key"), "post_key")
            .groupBy("user_key")
            .agg(
                F.sum("total_comments").alias("total_comments"),
                F.max("longest_comment").alias("longest_comment"),
                F.min("shortest_comment").alias("shortest_comment"),
                F.sum("total_characters").alias("total_characters"),
            )
        )
    user_stats = totals.filter(col("total_comments") >= MIN_COMMENTS).select(
        "user_key",
        "total_comments",
        rounded_mean("total_characters", "total_comments").alias("avg_comment_length"),
        "longest_comment",
        "shortest_comment",
        "total_characters",
    )
    return _get_top_users(mart, user_stats, desc("avg_comment_length"), limit)


def fastest_commenters(
    mart: Mart,
    limit: int = DEFAULT_LIMIT,
    credit: Credit = Credit.POST_OWNER,
    clock: Clock = Clock.CREATED,
) -> DataFrame:
    """Return the users whose attributed comments have the lowest mean response time.

    Only comments timestamped strictly after their post are included.
    """
    ts_col = clock.value
    if credit is Credit.AUTHOR:
        comments = mart.comments("post_key", ts_col, "user_key")
        posts = mart.posts("post_key", ts_col)
    else:
        comments = mart.linked_comments(ts_col)
        posts = mart.posts("post_key", ts_col, "user_key")
    delays = (
        join_parent(comments, posts.withColumnRenamed(ts_col, "posted"), "post_key")
        .filter(col(ts_col) > col("posted"))
        .select("user_key", micros_between("posted", ts_col).alias("delay"))
    )
    mean_seconds = rounded_mean(F.sum(wide("delay")), count("*"), MICROS_PER_SECOND)
    user_stats = delays.groupBy("user_key").agg(
        count("*").alias("total_comments"),
        mean_seconds.alias("avg_response_time_seconds"),
        to_seconds(F.min("delay")).alias("fastest_response_seconds"),
        to_seconds(F.max("delay")).alias("slowest_response_seconds"),
        (mean_seconds / 60).alias("avg_response_time_minutes"),
    )
    return _get_top_users(mart, user_stats, asc("avg_response_time_seconds"), limit)


def _get_top_users(
    mart: Mart, user_stats: DataFrame, sort_order: Column, limit: int
) -> DataFrame:
    users = mart.users("user_key", "user_business_key", "displayname")
    joined_df = users.join(user_stats, "user_key").drop("user_key")
    return joined_df.orderBy(sort_order, "user_business_key").limit(limit)
