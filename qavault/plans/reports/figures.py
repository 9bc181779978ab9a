"""Dashboard KPIs and diagnostic counts.

In dashboard terminology, "upvotes" are net post scores, not vote rows, and an "edit" is a link from
a post to its owner. A full load creates at most one such link per post. For actual content changes,
see :func:`qavault.plans.history.posts.most_revised_posts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, try_divide, when

from qavault.functions.numbers import zero_if_null
from qavault.operators.constraints import count_rows_per_key
from qavault.operators.relational import combine_single_rows, union_by_name
from qavault.plans.reports.mart import Mart
from qavault.plans.reports.options import DEFAULT_LIMIT


def total_score() -> Column:
    """Return an aggregate expression for the total post score; null if there are no posts."""
    return F.sum("score").alias("total_upvotes")


def mean_answered_views() -> Column:
    """Return an aggregate expression for mean views over posts of any type with answercount > 0."""
    views = when(col("answercount") > 0, col("viewcount"))
    return avg(views).alias("average_views_per_question")


def mean_views_per_answer() -> Column:
    """Return an aggregate expression averaging per-post views per answer (not a ratio of sums)."""
    return avg(try_divide("viewcount", "answercount"))


def score_per_comment(mart: Mart) -> DataFrame:
    """Compute total post score per comment, including orphaned comments; 0 if there are none."""
    totals = combine_single_rows(
        _count_comments(mart), mart.posts("score").agg(total_score())
    )
    return totals.withColumn("ratio", _score_ratio("comment_count"))


def score_per_edit(mart: Mart) -> DataFrame:
    """Compute total post score per ownership link; 0 if there are no such links."""
    totals = combine_single_rows(
        mart.posts("score").agg(total_score()), _count_edits(mart)
    )
    return totals.withColumn("ratio", _score_ratio("total_edits"))


def views_per_question(mart: Mart) -> DataFrame:
    """Compute the mean view count of answered posts; null if there are none."""
    return mart.posts("viewcount", "answercount").agg(mean_answered_views())


def view_to_answer_ratio(mart: Mart) -> DataFrame:
    """Compute the mean views per answer across answered posts; null if there are none."""
    return mart.posts("viewcount", "answercount").agg(
        mean_views_per_answer().alias("average")
    )


def kpi_summary(mart: Mart) -> DataFrame:
    """Return the dashboard's three headline KPIs as a single row."""
    posts = mart.posts("score", "viewcount", "answercount")
    totals = combine_single_rows(
        posts.agg(total_score(), mean_answered_views()),
        _count_comments(mart),
        _count_edits(mart),
    )
    return totals.select(
        _score_ratio("comment_count").alias("score_per_comment"),
        _score_ratio("total_edits").alias("score_per_edit"),
        col("average_views_per_question").alias("views_per_question"),
    )


def most_edited_posts(mart: Mart, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the posts with the most links to users, breaking ties by lowest id."""
    links = mart.as_stored().posts("post_business_key", "user_key")
    return (
        mart.without_dangling(links, "user_key")
        .groupBy("post_business_key")
        .agg(count("*").alias("edit_count"))
        .orderBy(desc("edit_count"), "post_business_key")
        .limit(limit)
    )


def relationship_counts(mart: Mart) -> DataFrame:
    """Return eight counts of users, posts, comments and their links over all rows as stored.

    Despite its name, ``users_with_comments`` counts distinct linked comments. In a consistent vault
    it equals both ``post_comment_links`` and ``actual_comments_with_links``, which counts the
    comments present in all three of the hub, satellite and link tables.
    """
    mart = mart.as_stored()
    links = mart.without_dangling(mart.comments("comment_key", "post_key"), "post_key")
    comment_rows = union_by_name(
        mart.comments("comment_key").withColumn("in_hub", lit(True)),
        mart.comments("comment_key", "text_length").withColumn(
            "in_satellite", lit(True)
        ),
        links.select("comment_key", lit(True).alias("in_link")),
    )
    per_comment = comment_rows.groupBy("comment_key").agg(
        count("in_hub").alias("hubs"),
        count("in_satellite").alias("satellites"),
        count("in_link").alias("links"),
        count_if(col("text_length") > 0).alias("texts"),
    )
    counts = combine_single_rows(
        mart.users("user_key").selectExpr("count(*) AS user_count"),
        mart.posts("post_key").selectExpr("count(*) AS post_count"),
        _count_edits(mart).toDF("post_user_links"),
        per_comment.selectExpr(
            "coalesce(sum(hubs), 0) AS comment_count",
            "coalesce(sum(links), 0) AS post_comment_links",
            "coalesce(sum(texts), 0) AS comments_with_text",
            "count(comment_key) FILTER (WHERE links > 0) AS users_with_comments",
            "count(comment_key) FILTER (WHERE least(hubs, satellites, links) > 0)"
            " AS actual_comments_with_links",
        ),
    )
    return counts.select(
        "user_count",
        "comment_count",
        "post_count",
        "post_comment_links",
        "comments_with_text",
        "users_with_comments",
        "post_user_links",
        "actual_comments_with_links",
    )


def _count_comments(mart: Mart) -> DataFrame:
    return mart.comments("comment_key").agg(count("*").alias("comment_count"))


def _count_edits(mart: Mart) -> DataFrame:
    """Count post-to-user links, pre-aggregating so that each user is looked up only once."""
    per_user = count_rows_per_key(mart.as_stored().posts("user_key"), ["user_key"])
    matched_df = mart.without_dangling(per_user, "user_key", grouped=True)
    return matched_df.agg(zero_if_null(F.sum("row_count")).alias("total_edits"))


def _score_ratio(count_col: str) -> Column:
    return when(col(count_col) == 0, 0.0).otherwise(
        try_divide("total_upvotes", count_col)
    )
