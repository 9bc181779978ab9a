"""Approximate distinct user counts using HyperLogLog sketches that can be merged across periods."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from qavault.functions.dates import day_of, month_of
from qavault.functions.keys import null_if_zero
from qavault.operators.relational import union_by_name
from qavault.operators.skew import join_parent
from qavault.plans.selections import actions, answers, explode_tag_names, tagged_posts

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
SUMMARY_TABLE = "tag_audience_by_month"


def monthly_tag_audiences(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build a sketch of the ``users`` who posted, answered or commented, per tag and month.

    Activity without a timestamp is grouped under a null ``month_start``.
    """
    owner_id = col("owneruserid").alias("userid")
    responses = union_by_name(
        answers(posts).select(
            col("parentid").alias("postid"), owner_id, "creationdate"
        ),
        comments.filter("postid != 0").select("postid", "userid", "creationdate"),
    )
    activity = union_by_name(
        tagged_posts(posts, owner_id, "creationdate"),
        join_parent(responses.filter("userid != 0"), tagged_posts(posts), "postid"),
    )
    return (
        activity.select(
            explode_tag_names(), month_of("creationdate").alias("month_start"), "userid"
        )
        .groupBy("tag_name", "month_start")
        .agg(_user_sketch())
    )


def tag_audience(
    summaries: DataFrame, month_range: tuple[date, date] | None = None
) -> DataFrame:
    """Estimate distinct users per tag using only the monthly summaries.

    ``month_range`` is an inclusive range of ``month_start``; by default all activity is included.
    """
    if month_range:
        summaries = summaries.filter(col("month_start").between(*month_range))
    return summaries.groupBy("tag_name").agg(_merged_estimate().alias("approx_users"))


def rolling_active_users(
    posts: DataFrame, comments: DataFrame, votes: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return the action count and estimated daily and rolling active users for each active day.

    Daily sketches are exploded across ``window_days`` days, so the actions are scanned only once.
    """
    daily_sketches = (
        actions(posts, comments, votes)
        .groupBy(day_of("creationdate").alias("day"))
        .agg(count("*").alias("actions"), _user_sketch())
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            F.max(when(is_same_day, col("actions"))).alias("action_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("daily_users"),
            _merged_estimate().alias("monthly_users"),
        )
        .filter("action_count IS NOT NULL")
    )


def _user_sketch() -> Column:
    return hll_sketch_agg(null_if_zero("userid"), SKETCH_BITS).alias("users")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("users"))
