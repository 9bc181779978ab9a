"""Entry points that run the history jobs on a directory of Parquet tables.

Output tables are written to the warehouse at ``location``, which defaults to a new warehouse in
the shared scratch directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qavault.model.exports import COMMENTS, EXPORT_DATE, POSTS, USERS
from qavault.model.site import (
    HUB_POST,
    HUB_USER,
    LINK_POST_COMMENT,
    LINK_POST_USER,
    UPDATED_FEEDS,
)
from qavault.operators.relational import union_by_name
from qavault.plans.history import posts, users
from qavault.plans.history.catch_up import (
    catch_up_comment_links,
    catch_up_hubs,
    catch_up_posts,
    catch_up_user_history,
)
from qavault.plans.history.deliveries import read_all_versions
from qavault.plans.history.incremental import PENDING_LINKS_TABLE
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse

MONTH_STARTS = tuple(datetime(2024, month, 1) for month in range(1, 8))


def user_satellite_history(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    num_deliveries: int = 2,
) -> DataFrame:
    """Return the SCD Type 2 history of each user's reputation, display name and location."""
    warehouse = open_warehouse(spark, location)
    catch_up_user_history(
        SiteTables(spark, data_dir), warehouse, EXPORT_DATE, num_deliveries
    )
    return warehouse.read(users.HISTORY_TABLE).drop(HUB_USER.hash_key)


def post_upsert(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    num_deliveries: int = 2,
) -> DataFrame:
    """Apply all deliveries and return the current version of each post with its origin."""
    warehouse = open_warehouse(spark, location)
    catch_up_posts(SiteTables(spark, data_dir), warehouse, EXPORT_DATE, num_deliveries)
    current_posts = warehouse.read(posts.CURRENT_TABLE)
    return current_posts.select(
        HUB_POST.business_key, "load_date", "origin", *posts.CURRENT_COLUMNS
    )


def post_owner_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the ownership periods of each post."""
    owner_periods = posts.build_owner_periods(
        read_all_versions(SiteTables(spark, data_dir), POSTS, EXPORT_DATE)
    )
    stored = open_warehouse(spark, location).replace(
        posts.OWNER_PERIODS_TABLE, owner_periods
    )
    return stored.drop(LINK_POST_USER.hash_key)


def most_revised_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts with the most content revisions."""
    tables = SiteTables(spark, data_dir)
    return posts.most_revised_posts(tables.posts, tables.updates(POSTS), EXPORT_DATE)


def user_point_in_time(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    snapshot_dates: Sequence[datetime] = MONTH_STARTS,
) -> DataFrame:
    """Write and return each user's version and reputation as of each snapshot date."""
    versions = read_all_versions(SiteTables(spark, data_dir), USERS, EXPORT_DATE)
    pit_rows = users.user_point_in_time(versions, snapshot_dates)
    return open_warehouse(spark, location).replace(users.POINT_IN_TIME_TABLE, pit_rows)


def comment_reputation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment in the updates with its author's reputation as of its creation date."""
    tables = SiteTables(spark, data_dir)
    user_versions = read_all_versions(tables, USERS, EXPORT_DATE)
    return users.comment_reputation_as_of(tables.updates(COMMENTS), user_versions)
