"""Answer response times and user cohort retention."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from qavault.functions.dates import (
    duration_to_micros,
    micros_between,
    month_number,
    to_seconds,
)
from qavault.operators.quantiles import exact_quantiles
from qavault.operators.relational import union_by_name
from qavault.operators.skew import join_parent
from qavault.plans.selections import actions, answers, with_month_start, questions
from qavault.runtime import materialize

_QUANTILES = {"median_seconds": 0.5, "p90_seconds": 0.9}


def answer_response_times(posts: DataFrame) -> DataFrame:
    """Return monthly counts of asked and answered questions, with exact response time quantiles.

    Response time is measured to the first answer created strictly after the question.
    """
    questions_df = with_month_start(questions(posts)).select(
        "id", "month_start", "creationdate"
    )
    answers_df = (
        answers(posts).select("parentid", "creationdate").toDF("id", "answered_at")
    )
    delay = micros_between("creationdate", "answered_at")
    min_delay = F.min(when(col("answered_at") > col("creationdate"), delay)).alias(
        "wait"
    )
    joined = join_parent(answers_df, questions_df, "id")
    response_times = materialize(
        joined.groupBy("id", "month_start").agg(min_delay).drop("id")
    )

    counts = (
        union_by_name(questions_df, response_times)
        .groupBy("month_start")
        .agg(
            count("creationdate").alias("question_count"),
            count("wait").alias("answered_count"),
            count_if(col("wait") <= duration_to_micros(timedelta(days=1))).alias(
                "within_day_count"
            ),
        )
    )
    quantiles = exact_quantiles(response_times, ["month_start"], "wait", _QUANTILES)
    quantile_seconds = quantiles.withColumns(
        {name: to_seconds(name) for name in _QUANTILES}
    )
    return counts.join(quantile_seconds, "month_start", "left")


def cohort_retention(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the fraction of each monthly sign-up cohort that posts or comments in each month."""
    user_cohorts = (
        with_month_start(users)
        .select("id", "month_start")
        .toDF("userid", "cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = with_month_start(actions(posts, comments)).select(
        "userid", "month_start"
    )
    months_since = month_number("month_start") - month_number("cohort_month")
    active_counts = (
        active_months.distinct()
        .join(user_cohorts, "userid")
        .filter("month_start >= cohort_month")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
    )
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", retention
    )
