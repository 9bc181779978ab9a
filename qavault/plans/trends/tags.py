"""Monthly tag trends, tag co-occurrence and top answerers per tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from qavault.functions.numbers import zero_if_null
from qavault.operators.relational import filter_existing_keys, top_per_group
from qavault.plans.selections import (
    answers_by_tag,
    with_month_start,
    post_tag_names,
    questions,
)


def tag_monthly_trends(posts: DataFrame) -> DataFrame:
    """Return each tag's monthly post count, share of tagged posts, rank and change in count.

    Tags with equal counts share a rank. The change is relative to the previous calendar month.
    """
    monthly_counts = _tag_counts(with_month_start(posts), "month_start")
    # Rank over each month's distinct counts to keep the window small even with many tags.
    month_window = Window.partitionBy("month_start")
    cumulative_tag_count = F.sum("tags").over(month_window.orderBy(desc("post_count")))
    ranks = (
        monthly_counts.groupBy("month_start", "post_count")
        .agg(count("*").alias("tags"), F.sum("leading").alias("leading"))
        .select(
            "month_start",
            "post_count",
            (col("post_count") / F.sum("leading").over(month_window)).alias("share"),
            (cumulative_tag_count - col("tags") + 1).alias("month_rank"),
        )
    )
    tag_window = Window.partitionBy("tag_name").orderBy("month_start")
    is_consecutive = lag("month_start").over(tag_window) == add_months(
        "month_start", -1
    )
    previous_count = when(is_consecutive, lag("post_count").over(tag_window)).otherwise(
        0
    )
    return (
        monthly_counts.withColumn("post_change", col("post_count") - previous_count)
        .join(ranks, ["month_start", "post_count"])
        .select(
            "tag_name",
            "month_start",
            "post_count",
            "share",
            "month_rank",
            "post_change",
        )
    )


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Return co-occurring tags with ``lift``: observed over expected count under independence."""
    counts = _tag_counts(posts)
    tagged_post_count = counts.agg(F.sum("leading").cast("double")).scalar()
    pairs = co_occurrences(posts)
    for tag_col in ("tag_a", "tag_b"):
        tag_totals = counts.select("tag_name", col("post_count").cast("double"))
        pairs = pairs.join(tag_totals.toDF(tag_col, f"{tag_col}_posts"), tag_col)
    lift = (
        col("post_count")
        * tagged_post_count
        / (col("tag_a_posts") * col("tag_b_posts"))
    )
    return pairs.select("tag_a", "tag_b", "post_count", lift.alias("lift"))


def co_occurrences(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` of each co-occurring tag pair, with ``tag_a < tag_b``.

    Pairs are generated from each post's short tag array to avoid a self-join.
    """
    remaining_tags = F.slice("names", col("position") + 2, size("names"))
    return (
        posts.select(sort_array(post_tag_names()).alias("names"))
        .select("names", posexplode_outer("names").alias("position", "tag_a"))
        .select("tag_a", explode(remaining_tags).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("post_count"))
    )


def tag_top_answerers(posts: DataFrame, users: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` existing users per tag by total answer score, then answer count."""
    totals = (
        answers_by_tag(posts, questions(posts))
        .groupBy("tag_name", "user_id")
        .agg(
            count("*").alias("answer_count"),
            F.sum(zero_if_null("score")).alias("total_score"),
        )
    )
    matched_totals = filter_existing_keys(totals, "user_id", users.select("id"))
    order_by = [desc("total_score"), desc("answer_count"), "user_id"]
    return top_per_group(matched_totals, ["tag_name"], order_by, top_n).select(
        "tag_name", "place", "user_id", "answer_count", "total_score"
    )


def _tag_counts(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the posts that use each tag (``post_count``) and that list it first (``leading``).

    Each tagged post has exactly one first tag, so ``leading`` sums to the number of tagged posts.
    """
    return (
        posts.select(
            *group_cols, posexplode(post_tag_names()).alias("position", "tag_name")
        )
        .groupBy(*group_cols, "tag_name")
        .agg(
            count("*").alias("post_count"),
            count_if(col("position") == 0).alias("leading"),
        )
    )
