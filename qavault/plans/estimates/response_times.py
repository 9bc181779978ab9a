"""Percentiles of the time from a post to its comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from qavault.functions.dates import micros_between, to_seconds
from qavault.operators.skew import join_parent
from qavault.plans.selections import explode_tag_names, tagged_posts

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000
PERCENTILES = (50, 90, 99)


def response_percentiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count comments created strictly after their post and estimate delay percentiles, per tag."""
    posts_with_tags = tagged_posts(posts, col("creationdate").alias("posted"))
    delays = (
        join_parent(comments.filter("postid != 0"), posts_with_tags, "postid")
        .filter("creationdate > posted")
        .select("tags", micros_between("posted", "creationdate").alias("delay"))
        .select(explode_tag_names(), "delay")
    )
    estimates = percentile_approx(
        "delay", [percentile / 100 for percentile in PERCENTILES], ACCURACY
    )
    return delays.groupBy("tag_name").agg(
        count("*").alias("comment_count"),
        *(
            to_seconds(estimates[index]).alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
