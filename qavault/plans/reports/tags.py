"""Reports on tag popularity, inactivity and engagement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_divide,
    when,
)

from qavault.functions.dates import MICROS_PER_SECOND, epoch_micros
from qavault.functions.numbers import zero_if_null, rounded_mean, wide
from qavault.functions.tags import tag_mentions, tag_names
from qavault.model.site import HUB_TAG, LINK_POST_TAG
from qavault.plans.reports.mart import Mart
from qavault.plans.reports.options import DEFAULT_LIMIT, Clock
from qavault.sources.warehouse import Snapshot


def popular_tags(mart: Mart, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the most used tags, counting every occurrence, including duplicates in a post."""
    return (
        mart.posts("tags")
        .select(explode(tag_mentions("tags")).alias("tag_name"))
        .groupBy("tag_name")
        .agg(count("*").alias("usage_count"))
        .orderBy(desc("usage_count"), "tag_name")
        .limit(limit)
    )


def inactive_tag_ratio(mart: Mart) -> DataFrame:
    """Return the fraction of tags not used by any post. The ratio is null if there are no tags."""
    used_tags = mart.posts("tags").select(explode(tag_names("tags")).alias("tagname"))
    return _compute_unused_ratio(mart.tags("tagname"), used_tags, "tagname")


def unlinked_tag_ratio(vault: Snapshot) -> DataFrame:
    """Compute :func:`inactive_tag_ratio` from ``link_post_tag``; 1 until the link is populated."""
    return _compute_unused_ratio(
        vault.read(HUB_TAG.name), vault.read(LINK_POST_TAG.name), HUB_TAG.hash_key
    )


def _compute_unused_ratio(
    tags: DataFrame, post_tags: DataFrame, join_key: str
) -> DataFrame:
    used_tags = post_tags.select(join_key).distinct().withColumn("used", lit(True))
    counts = tags.join(used_tags, join_key, "left").agg(
        count_if(isnull("used")).alias("inactive_tag_count"),
        count("*").alias("total_tag_count"),
    )
    return counts.withColumn(
        "ratio", try_divide("inactive_tag_count", "total_tag_count")
    )


def tag_engagement(
    mart: Mart, limit: int = DEFAULT_LIMIT, clock: Clock = Clock.CREATED
) -> DataFrame:
    """Return the most commented tags, with comments per post and average response time.

    Comments dated before their post are included. A tag duplicated within a post counts the post
    and its comments once, but weights their response times by the number of occurrences.
    """
    time_col = clock.value
    # Pre-aggregate comments per post before joining; total delay follows from summed timestamps.
    comment_stats = (
        mart.linked_comments(time_col)
        .groupBy("post_key")
        .agg(
            count("*").alias("comments"),
            count(time_col).alias("dated"),
            F.sum(wide(epoch_micros(time_col))).alias("time_total"),
        )
    )
    posts = mart.posts("post_key", time_col, "tags").filter("tags != ''")
    mentions = (
        posts.join(comment_stats, "post_key", "left")
        .select(
            "comments",
            when(isnotnull(time_col), col("dated")).alias("delays"),
            (col("time_total") - wide("dated") * wide(epoch_micros(time_col))).alias(
                "delay_total"
            ),
            tag_mentions("tags").alias("mentions"),
        )
        .select("*", posexplode_outer("mentions").alias("position", "tag_name"))
        .filter(isnotnull("tag_name"))
    )
    is_first_mention = (
        array_position("mentions", col("tag_name")) == col("position") + 1
    )
    mean_seconds = rounded_mean(
        F.sum("delay_total"), F.sum("delays"), MICROS_PER_SECOND
    )
    tag_stats = mentions.groupBy("tag_name").agg(
        count_if(is_first_mention).alias("post_count"),
        zero_if_null(F.sum(when(is_first_mention, col("comments")))).alias(
            "comment_count"
        ),
        (mean_seconds / 60).alias("avg_response_time_minutes"),
    )
    comments_per_post = (col("comment_count") / col("post_count")).alias(
        "comments_per_post"
    )
    return (
        tag_stats.orderBy(desc("comment_count"), "tag_name")
        .select(
            "tag_name",
            "post_count",
            "comment_count",
            comments_per_post,
            "avg_response_time_minutes",
        )
        .limit(limit)
    )
