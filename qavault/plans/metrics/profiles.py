"""Metrics aggregated by user or post.

Narrow projections of the source tables are unioned and aggregated together. This needs a single
join instead of one per source table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from qavault.functions.dates import day_of
from qavault.functions.keys import null_if_zero
from qavault.model.exports import ANSWER, DOWN_VOTE, FAVORITE_VOTE, QUESTION, UP_VOTE
from qavault.operators.relational import union_by_name
from qavault.operators.skew import join_parent
from qavault.plans.selections import answers


def user_engagement_metrics(
    users: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """Compute each user's activity totals and the number of days they posted or commented."""
    one, post_type = lit(1), col("posttypeid")
    events = union_by_name(
        posts.select(
            col("owneruserid").alias("userid"),
            "creationdate",
            when(post_type == QUESTION, 1).alias("question_count"),
            when(post_type == ANSWER, 1).alias("answer_count"),
            col("score").alias("post_score"),
        ),
        comments.select("userid", "creationdate", one.alias("comment_count")),
        votes.select("userid", one.alias("vote_count")),
        badges.select("userid", one.alias("badge_count")),
    )
    sum_columns = events.drop("userid", "creationdate").columns
    user_totals = (
        events.filter("userid != 0")
        .groupBy(col("userid").alias("user_id"))
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            count_distinct(day_of("creationdate")).alias("active_days"),
            F.max("creationdate").alias("last_active_at"),
        )
    )
    return (
        users.select(col("id").alias("user_id"))
        .join(user_totals, "user_id", "left")
        .fillna(0)
    )


def post_metrics(
    posts: DataFrame, comments: DataFrame, votes: DataFrame, post_links: DataFrame
) -> DataFrame:
    """Count each post's answers, comments, votes and linking posts from the source rows."""
    post_ids = posts.select("id")
    flag = lit(True)
    vote_type = col("votetypeid")
    non_self_links = post_links.filter("postid != 0 AND postid != relatedpostid")
    distinct_links = non_self_links.select("postid", "relatedpostid").distinct()
    events = union_by_name(
        answers(posts).select(col("parentid").alias("postid"), flag.alias("answer")),
        comments.select("postid", "userid", "creationdate", flag.alias("comment")),
        votes.filter(vote_type.isin(UP_VOTE, DOWN_VOTE, FAVORITE_VOTE)).select(
            "postid", vote_type
        ),
        join_parent(
            distinct_links, post_ids.toDF("postid"), "postid", "left_semi"
        ).select(col("relatedpostid").alias("postid"), flag.alias("link")),
    )
    counts = (
        events.filter("postid != 0")
        .groupBy(col("postid").alias("post_id"))
        .agg(
            count("answer").alias("answer_count"),
            count("comment").alias("comment_count"),
            count_distinct(null_if_zero("userid")).alias("commenter_count"),
            F.min("creationdate").alias("first_comment_at"),
            count_if(vote_type == UP_VOTE).alias("up_votes"),
            count_if(vote_type == DOWN_VOTE).alias("down_votes"),
            count_if(vote_type == FAVORITE_VOTE).alias("favorites"),
            count("link").alias("linked_from"),
        )
    )
    return post_ids.toDF("post_id").join(counts, "post_id", "left").fillna(0)
