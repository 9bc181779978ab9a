"""Entry points that run the streaming jobs on all available data in a Parquet directory.

Each returns its persisted result. Called again with the same ``location``, it resumes from its
checkpoint and reads only new files; without one, it starts over in the shared scratch directory.
With a trigger ``interval`` such as ``"1 minute"``, it polls for new files until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import COMMENTS, EXPORT_DATE, POSTS, USERS, VOTES
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse
from qavault.streaming import conversations, counts, loads


def stream_load_comments(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load comment updates into the vault and return every loaded version."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    versions = site.stream(COMMENTS, updates=True)
    loads.load_comments(
        versions, site.posts.select("id"), warehouse, interval
    ).awaitTermination()
    return loads.read_comment_versions(warehouse.snapshot())


def stream_user_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert user updates and return the latest profile for each user."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    loads.upsert_users(
        site.stream(USERS, updates=True), warehouse, interval
    ).awaitTermination()
    return warehouse.read(loads.CURRENT_USERS_TABLE)


def stream_kpis(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the dashboard's post KPIs, computed from the latest version of each post."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    versions = site.stream(POSTS, updates=True)
    query = loads.track_post_kpis(
        versions, site.posts, EXPORT_DATE, warehouse, interval
    )
    query.awaitTermination()
    return warehouse.read(loads.POST_KPIS_TABLE)


def stream_daily_votes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return vote counts and bounty totals per day and vote type."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    counts.count_daily_votes(site.stream(VOTES), warehouse, interval).awaitTermination()
    return warehouse.read(counts.DAILY_VOTES_TABLE)


def stream_tag_engagement(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return comment counts and total scores per tag and week."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    comments = site.stream(COMMENTS)
    counts.count_weekly_tag_comments(
        comments, site.posts, warehouse, interval
    ).awaitTermination()
    return warehouse.read(counts.WEEKLY_TAG_COMMENTS_TABLE)


def stream_quick_comments(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the comments created within one hour after their post."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    posts = site.stream(POSTS)
    comments = site.stream(COMMENTS)
    conversations.match_quick_comments(
        posts, comments, warehouse, interval
    ).awaitTermination()
    return warehouse.read(conversations.QUICK_COMMENTS_TABLE)


def stream_comment_sessions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return each user's comment sessions, using a 30-minute inactivity gap."""
    site = SiteTables(spark, data_dir)
    warehouse = open_warehouse(spark, location)
    comments = site.stream(COMMENTS)
    conversations.track_comment_sessions(
        comments, warehouse, interval
    ).awaitTermination()
    return warehouse.read(conversations.SESSIONS_TABLE)
