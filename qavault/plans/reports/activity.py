"""User activity reports. A user is active if their post or comment count is above the mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, percentile, struct, when

from qavault.operators.quantiles import histogram
from qavault.operators.relational import union_by_name
from qavault.plans.reports.mart import Mart
from qavault.plans.reports.options import Credit


def user_activity(mart: Mart, credit: Credit = Credit.POST_OWNER) -> DataFrame:
    """Return each user's counts and activity status with the site-wide means, most active first.

    Only ``Credit.AUTHOR`` counts the comments a user wrote. The dashboard's logic joins
    comment keys to user keys, so its ``comment_count`` is 1 if a linked comment happens to have
    the user's id, and 0 otherwise. It remains the default to keep published metrics unchanged.
    """
    activity_desc = (col("post_count") + col("comment_count")).desc()
    return _classify_users(mart, credit).orderBy(activity_desc, "user_business_key")


def activity_distribution(mart: Mart, credit: Credit = Credit.POST_OWNER) -> DataFrame:
    """Count users by activity status."""
    users = _classify_users(mart, credit)
    return users.groupBy("activity_status").agg(count("*").alias("user_count"))


def activity_post_quartiles(
    mart: Mart, credit: Credit = Credit.POST_OWNER
) -> DataFrame:
    """Compute the exact five-number summary of posts per user for each activity status."""
    # N posts yield at most about sqrt(2N) distinct counts, so the histogram stays small.
    counts = histogram(_classify_users(mart, credit), ["activity_status"], "post_count")
    quartiles = percentile("post_count", [0.25, 0.5, 0.75], col("frequency"))
    return counts.groupBy("activity_status").agg(
        F.sum("frequency").alias("user_count"),
        F.min("post_count").alias("min"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max("post_count").alias("max"),
    )


def _classify_users(mart: Mart, credit: Credit) -> DataFrame:
    users = mart.stored(
        ("activity", credit), lambda: _count_activity_per_user(mart, credit)
    )
    posts = col("post_count")
    comments = col("comment_count")
    means = struct(
        avg(posts).alias("average_posts"), avg(comments).alias("average_comments")
    )
    is_active = expr(
        "post_count > means.average_posts OR comment_count > means.average_comments"
    )
    status = when(is_active, "Active").otherwise("Non-Active").alias("activity_status")
    with_means = users.withColumn("means", users.agg(means).scalar())
    return with_means.select(*users.columns, status, "means.*")


def _count_activity_per_user(mart: Mart, credit: Credit) -> DataFrame:
    events = union_by_name(
        mart.posts("user_key").withColumn("post", lit(True)),
        _attribute_comments(mart, credit).withColumn("comment", lit(True)),
    )
    counts = events.groupBy("user_key").agg(
        count("post").alias("post_count"), count("comment").alias("comment_count")
    )
    users = mart.users("user_key", "user_business_key", "displayname")
    return users.join(counts, "user_key", "left").drop("user_key").fillna(0)


def _attribute_comments(mart: Mart, credit: Credit) -> DataFrame:
    if credit is Credit.AUTHOR:
        return mart.comments("user_key")
    linked_comments = mart.without_dangling(
        mart.comments("comment_key", "post_key"), "post_key"
    )
    return linked_comments.select(col("comment_key").alias("user_key"))
