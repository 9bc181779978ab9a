"""Entry points that compute, write and read back one metrics table from a Parquet directory.

Output goes to the warehouse at ``location``, by default a new one in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from qavault.plans.metrics.batch import store_metrics
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse


def _stored(
    spark: SparkSession, data_dir: str, location: str | None, name: str
) -> DataFrame:
    target = open_warehouse(spark, location)
    return store_metrics(SiteTables(spark, data_dir), target, [name]).read(name)


def user_engagement_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return engagement metrics per user."""
    return _stored(spark, data_dir, location, "user_engagement_metrics")


def post_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return answer, comment, vote and link metrics per post."""
    return _stored(spark, data_dir, location, "post_metrics")


def tag_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return question, view and answer metrics per tag."""
    return _stored(spark, data_dir, location, "tag_metrics")


def badge_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return award and holder metrics per badge."""
    return _stored(spark, data_dir, location, "badge_metrics")


def comment_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return monthly comment metrics."""
    return _stored(spark, data_dir, location, "comment_metrics")


def vote_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return monthly vote and bounty metrics by vote type."""
    return _stored(spark, data_dir, location, "vote_metrics")
