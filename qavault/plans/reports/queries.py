"""Report entry points for a directory of Parquet tables. Most run without loading a vault."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import EXPORT_DATE
from qavault.model.site import COMMENT_FEED, POST_FEED, TAG_FEED, USER_FEED
from qavault.plans.loading.refresh import build_scratch_vault
from qavault.plans.reports import activity, batch, comments, figures, tags
from qavault.plans.reports.mart import ExportMart, VaultMart
from qavault.plans.reports.options import Credit
from qavault.runtime import new_scratch_path
from qavault.sources.tables import SiteTables


def _build_mart(spark: SparkSession, data_dir: str) -> ExportMart:
    return ExportMart(SiteTables(spark, data_dir))


def popular_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tags."""
    return tags.popular_tags(_build_mart(spark, data_dir))


def inactive_tag_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of tags not used by any post."""
    return tags.inactive_tag_ratio(_build_mart(spark, data_dir))


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags by comment count, with their average response times."""
    return tags.tag_engagement(_build_mart(spark, data_dir))


def longest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten post owners by average length of the comments on their posts."""
    return comments.longest_comments(_build_mart(spark, data_dir))


def longest_comments_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comment authors by average comment length."""
    return comments.longest_comments(_build_mart(spark, data_dir), credit=Credit.AUTHOR)


def fastest_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users whose posts receive comments fastest on average."""
    return comments.fastest_commenters(_build_mart(spark, data_dir))


def fastest_commenters_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten comment authors with the lowest average response time."""
    return comments.fastest_commenters(
        _build_mart(spark, data_dir), credit=Credit.AUTHOR
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity status using the dashboard's definition."""
    return activity.user_activity(_build_mart(spark, data_dir))


def user_activity_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity status based on the posts and comments they wrote."""
    return activity.user_activity(_build_mart(spark, data_dir), Credit.AUTHOR)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by activity status."""
    return activity.activity_distribution(_build_mart(spark, data_dir))


def activity_post_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of posts per user for each activity status."""
    return activity.activity_post_quartiles(_build_mart(spark, data_dir))


def most_edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten posts with the most links to users."""
    return figures.most_edited_posts(_build_mart(spark, data_dir))


def score_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total post score divided by the number of comments."""
    return figures.score_per_comment(_build_mart(spark, data_dir))


def score_per_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total post score divided by the number of posts with an owner."""
    return figures.score_per_edit(_build_mart(spark, data_dir))


def views_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average view count of answered posts."""
    return figures.views_per_question(_build_mart(spark, data_dir))


def view_to_answer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average view-to-answer ratio across posts."""
    return figures.view_to_answer_ratio(_build_mart(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three KPIs as a single row."""
    return figures.kpi_summary(_build_mart(spark, data_dir))


def relationship_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a vault and count its users, posts, comments and the links between them."""
    feeds = (USER_FEED.hub_only(), replace(POST_FEED, satellite=None), COMMENT_FEED)
    return figures.relationship_counts(
        VaultMart(build_scratch_vault(spark, data_dir, *feeds).snapshot())
    )


def materialize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a vault, write the fourteen standard reports and return their row counts."""
    vault = build_scratch_vault(spark, data_dir, *batch.DASHBOARD_FEEDS, TAG_FEED)
    return batch.materialize_reports(
        spark, vault.location, new_scratch_path(spark, "reports")
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a vault, write the dashboard tables and return the KPIs."""
    vault_dir = new_scratch_path(spark, "vault")
    dashboard_dir = new_scratch_path(spark, "dashboard")
    return batch.refresh_dashboard(
        spark, data_dir, vault_dir, dashboard_dir, EXPORT_DATE
    )
