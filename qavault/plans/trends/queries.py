"""Trend analysis entry points for a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from qavault.plans.trends import community, tags
from qavault.sources.tables import SiteTables


def tag_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month trends in tag usage."""
    return tags.tag_monthly_trends(SiteTables(spark, data_dir).posts)


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their post count and lift."""
    return tags.tag_pairs(SiteTables(spark, data_dir).posts)


def tag_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three answerers for each tag."""
    tables = SiteTables(spark, data_dir)
    return tags.tag_top_answerers(tables.posts, tables.users)


def answer_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-first-answer statistics by question month."""
    return community.answer_response_times(SiteTables(spark, data_dir).posts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly user retention by sign-up cohort."""
    tables = SiteTables(spark, data_dir)
    return community.cohort_retention(tables.users, tables.posts, tables.comments)
