"""Consistency audits for rows that load successfully but distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from qavault.functions.dates import micros_between, to_seconds
from qavault.functions.keys import hash_key
from qavault.functions.text import clean_text
from qavault.model.exports import TAGS
from qavault.operators.cleaning import clean_column
from qavault.operators.relational import union_by_name
from qavault.operators.skew import join_parent
from qavault.plans.selections import answers, explode_tag_names


def audit_chronology(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Find answers and comments that predate their parent post, with the difference in seconds.

    Response-time rankings exclude these rows, but they lower the mean response time per tag.
    """
    responses = union_by_name(
        answers(posts).selectExpr(
            "'answer' AS kind", "id", "parentid AS postid", "creationdate"
        ),
        comments.selectExpr("'comment' AS kind", "id", "postid", "creationdate"),
    ).filter("postid != 0")
    seconds_early = to_seconds(micros_between("creationdate", "posted")).alias(
        "seconds_early"
    )
    return (
        join_parent(
            responses,
            posts.selectExpr("id AS postid", "creationdate AS posted"),
            "postid",
        )
        .filter("creationdate < posted")
        .select("kind", "id", col("postid").alias("post_id"), seconds_early)
    )


def audit_resent_comments(comments: DataFrame) -> DataFrame:
    """Find duplicate comments: the same user, post and non-empty text under different ids.

    The full text is compared after trimming whitespace. The vault keeps every id,
    so each duplicate inflates the comment counts.
    """
    copy_count = count_if(col("text") != "").alias("copy_count")
    return (
        comments.filter("postid != 0 AND userid != 0")
        .withColumn("text", clean_text("text"))
        .groupBy("postid", "userid", hash_key("text"))
        .agg(F.min("id").alias("first_comment_id"), copy_count)
        .filter("copy_count > 1")
        .selectExpr(
            "postid AS post_id", "userid AS user_id", "first_comment_id", "copy_count"
        )
    )


def audit_tag_names(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Find tag names on posts that match no tag or multiple tags.

    ``link_post_tag`` has no row for an unmatched name, and multiple rows for an ambiguous one.
    """
    tag_names = union_by_name(
        posts.select(explode_tag_names(), col("id").alias("post_id")),
        tags.select(
            clean_column(TAGS, "tagname").alias("tag_name"), col("id").alias("tag_id")
        ),
    )
    return (
        tag_names.groupBy("tag_name")
        .agg(
            count("tag_id").alias("tag_count"),
            count("post_id").alias("post_count"),
            F.min("post_id").alias("first_post_id"),
        )
        .filter("post_count > 0 AND tag_count != 1")
    )
