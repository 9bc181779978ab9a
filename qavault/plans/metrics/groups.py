"""Metrics aggregated by tag, badge or month.

The grouping keys are low-cardinality and skewed. Each aggregation therefore has at most one
distinct count, which lets Spark partition by the counted values before the final aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    length,
    percentile,
    try_divide,
)

from qavault.functions.keys import null_if_zero
from qavault.functions.numbers import zero_if_null
from qavault.model.exports import BADGES, COMMENTS
from qavault.operators.cleaning import clean_column
from qavault.plans.selections import (
    with_month_start,
    explode_tag_names,
    questions,
    with_answered,
)


def tag_metrics(posts: DataFrame) -> DataFrame:
    """Compute question and asker counts, views, mean score and answered share per question tag."""
    return (
        with_answered(questions(posts), posts)
        .select(explode_tag_names(), "owneruserid", "viewcount", "score", "answered")
        .groupBy("tag_name")
        .agg(
            count("*").alias("question_count"),
            count_distinct(null_if_zero("owneruserid")).alias("asker_count"),
            F.sum(zero_if_null("viewcount")).alias("total_views"),
            avg(zero_if_null("score")).alias("avg_score"),
            (count_if("answered") / count("*")).alias("answered_share"),
        )
    )


def badge_metrics(badges: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each badge's award totals and the count, share and mean reputation of its holders."""
    user_badges = badges.groupBy(
        clean_column(BADGES, "name"), null_if_zero("userid").alias("id")
    ).agg(count("*").alias("awards"), F.min("date").alias("first_award"))
    reputations = users.select("id", zero_if_null("reputation").alias("reputation"))
    totals = (
        user_badges.join(reputations, "id", "left")
        .groupBy(col("name").alias("badge_name"))
        .agg(
            F.sum("awards").alias("award_count"),
            F.min("first_award").alias("first_awarded_at"),
            count("reputation").alias("holder_count"),
            avg("reputation").alias("avg_holder_reputation"),
        )
    )
    share = try_divide("holder_count", users.agg(count("*")).scalar()).alias(
        "holder_share"
    )
    return totals.select(*totals.columns[:-1], share, "avg_holder_reputation")


def comment_metrics(comments: DataFrame) -> DataFrame:
    """Compute monthly comment and commenter counts, mean and exact median length, and mean score."""
    with_month = with_month_start(comments)
    monthly_counts = with_month.groupBy("month_start").agg(
        count("*").alias("comment_count"),
        count_distinct(null_if_zero("userid")).alias("commenter_count"),
    )
    # Stored text has at most 601 distinct lengths, so compute the median from a small histogram.
    histogram = with_month.groupBy(
        "month_start", length(clean_column(COMMENTS, "text")).alias("length")
    ).agg(count("*").alias("frequency"), F.sum(zero_if_null("score")).alias("score"))
    comment_count = F.sum("frequency")
    monthly_stats = histogram.groupBy("month_start").agg(
        (F.sum(col("length") * col("frequency")) / comment_count).alias("avg_length"),
        percentile("length", 0.5, col("frequency")).alias("median_length"),
        (F.sum("score") / comment_count).alias("avg_score"),
    )
    return monthly_counts.join(monthly_stats, "month_start")


def vote_metrics(votes: DataFrame) -> DataFrame:
    """Compute vote, post and bounty totals and a running vote count by month and vote type."""
    monthly_totals = (
        with_month_start(votes)
        .groupBy("month_start", zero_if_null("votetypeid").alias("votetypeid"))
        .agg(
            count("*").alias("vote_count"),
            count_distinct(null_if_zero("postid")).alias("post_count"),
            F.sum(zero_if_null("bountyamount")).alias("bounty_total"),
        )
    )
    running_window = Window.partitionBy("votetypeid").orderBy("month_start")
    return monthly_totals.withColumn(
        "running_vote_count", F.sum("vote_count").over(running_window)
    )
