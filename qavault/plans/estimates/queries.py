"""Entry points that compute the estimates from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from qavault.plans.estimates import audience
from qavault.plans.estimates.response_times import response_percentiles
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse


def approx_tag_audience(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write monthly tag summaries to ``location`` and use them to estimate users per tag."""
    tables = SiteTables(spark, data_dir)
    summaries = audience.monthly_tag_audiences(tables.posts, tables.comments)
    stored_summaries = open_warehouse(spark, location).replace(
        audience.SUMMARY_TABLE, summaries
    )
    return audience.tag_audience(stored_summaries)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active users."""
    tables = SiteTables(spark, data_dir)
    return audience.rolling_active_users(tables.posts, tables.comments, tables.votes)


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile comment delay for each tag."""
    tables = SiteTables(spark, data_dir)
    return response_percentiles(tables.posts, tables.comments)
