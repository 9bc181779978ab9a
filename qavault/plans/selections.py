"""Shared filters and projections over the raw posts and comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from qavault.functions.dates import month_of
from qavault.functions.tags import tag_names
from qavault.model.exports import ANSWER, POSTS, QUESTION
from qavault.operators.cleaning import clean_column
from qavault.operators.relational import union_by_name
from qavault.operators.skew import join_parent


def questions(posts: DataFrame) -> DataFrame:
    """Filter posts to questions."""
    return posts.filter(col("posttypeid") == QUESTION)


def answers(posts: DataFrame) -> DataFrame:
    """Filter posts to answers with a parent id, without checking that the parent exists."""
    return posts.filter((col("posttypeid") == ANSWER) & (col("parentid") != 0))


def with_answered(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Add an ``answered`` flag, true if the row's ``id`` is the parent of an answer in ``posts``."""
    parent_ids = answers(posts).select(col("parentid").alias("id")).distinct()
    flagged = df.join(parent_ids.withColumn("answered", lit(True)), "id", "left")
    return flagged.fillna(False, ["answered"])


def with_month_start(df: DataFrame) -> DataFrame:
    """Add ``month_start`` from ``creationdate``, dropping rows where the date is null."""
    dated_df = df.filter("creationdate IS NOT NULL")
    return dated_df.withColumn("month_start", month_of("creationdate"))


def post_tag_names() -> Column:
    """Return an array column of a post's distinct tag names."""
    return tag_names(clean_column(POSTS, "tags"))


def explode_tag_names() -> Column:
    """Explode a post's tags into one row per ``tag_name``, for use in a ``select``."""
    return explode(post_tag_names()).alias("tag_name")


def tagged_posts(posts: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``postid``, raw ``tags`` and ``columns`` from tagged posts. Explode after joining."""
    return posts.filter("tags != ''").select(
        col("id").alias("postid"), "tags", *columns
    )


def answers_by_tag(answer_posts: DataFrame, parent_posts: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``score`` for answers with an owner, once per parent ``tag_name``."""
    owned_answers = answers(answer_posts).filter("owneruserid != 0")
    scores = owned_answers.selectExpr(
        "parentid AS postid", "owneruserid AS user_id", "score"
    )
    tagged_answers = join_parent(scores, tagged_posts(parent_posts), "postid")
    return tagged_answers.select(explode_tag_names(), "user_id", "score")


def actions(posts: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the ``userid`` and ``creationdate`` of every post, comment or vote that has both."""
    sources = (posts.withColumnRenamed("owneruserid", "userid"), *other_dfs)
    events = union_by_name(
        *(source.select("userid", "creationdate") for source in sources)
    )
    return events.filter("userid != 0 AND creationdate IS NOT NULL")
