"""Scheduled batch jobs that write report tables for dashboards.

Each job reads a single vault snapshot and commits all of its tables atomically. This keeps the
reports consistent with each other and leaves all previous reports in place if any report fails.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from qavault.model.site import COMMENT_FEED, POST_FEED, USER_FEED
from qavault.plans.loading.lifecycle import row_counts
from qavault.plans.loading.refresh import load_exports, locate_exports, resolve_feeds
from qavault.plans.reports import activity, comments, figures, tags
from qavault.plans.reports.mart import BatchMart, Mart
from qavault.plans.reports.options import DEFAULT_LIMIT
from qavault.runtime import parallel_map, temporary_path
from qavault.sources.warehouse import Snapshot, Warehouse

Report = Callable[[Mart], DataFrame]

DASHBOARD_FEEDS = (USER_FEED, POST_FEED, COMMENT_FEED)
DASHBOARD_REPORTS = (
    "popular_tags",
    "user_activity",
    "relationship_counts",
    "longest_comments",
    "fastest_commenters",
    "tag_engagement",
)
KPI_TABLE = "kpi_summary"


def standard_reports(limit: int = DEFAULT_LIMIT) -> dict[str, Report]:
    """Return the standard reports keyed by table name. Rankings are capped at ``limit`` rows."""
    return {
        "popular_tags": partial(tags.popular_tags, limit=limit),
        "tag_engagement": partial(tags.tag_engagement, limit=limit),
        "inactive_tag_ratio": tags.inactive_tag_ratio,
        "longest_comments": partial(comments.longest_comments, limit=limit),
        "fastest_commenters": partial(comments.fastest_commenters, limit=limit),
        "user_activity": activity.user_activity,
        "activity_distribution": activity.activity_distribution,
        "activity_post_quartiles": activity.activity_post_quartiles,
        "most_edited_posts": partial(figures.most_edited_posts, limit=limit),
        "relationship_counts": figures.relationship_counts,
        "score_per_comment": figures.score_per_comment,
        "score_per_edit": figures.score_per_edit,
        "views_per_question": figures.views_per_question,
        "view_to_answer_ratio": figures.view_to_answer_ratio,
    }


def store_reports(
    vault: Snapshot, target: Warehouse, reports: dict[str, Report]
) -> Snapshot:
    """Atomically overwrite the report tables and return the resulting snapshot."""
    with temporary_path(
        target.spark, "reports"
    ) as temp_dir, target.transaction() as txn:
        mart = BatchMart(vault, temp_dir)
        parallel_map(
            target.spark, lambda name: txn.replace(name, reports[name](mart)), reports
        )
    return txn


def materialize_reports(
    spark: SparkSession,
    vault_location: str,
    report_location: str,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write all standard reports for a vault and return each ``report`` with its ``row_count``."""
    vault = Warehouse(spark, vault_location).snapshot()
    reports = standard_reports(limit)
    report_snapshot = store_reports(vault, Warehouse(spark, report_location), reports)
    return row_counts(report_snapshot, list(reports)).withColumnRenamed(
        "table_name", "report"
    )


def refresh_dashboard(
    spark: SparkSession,
    source_dir: str,
    vault_location: str,
    dashboard_location: str,
    load_date: datetime,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Load users, posts and comments, write the dashboard tables, and return the KPI summary."""
    vault = Warehouse(spark, vault_location)
    sources = locate_exports(spark, source_dir, resolve_feeds(vault, DASHBOARD_FEEDS))
    load_exports(vault, sources, load_date, together=True)
    all_reports = standard_reports(limit)
    reports = {name: all_reports[name] for name in DASHBOARD_REPORTS}
    reports[KPI_TABLE] = figures.kpi_summary
    dashboard = Warehouse(spark, dashboard_location)
    return store_reports(vault.snapshot(), dashboard, reports).read(KPI_TABLE)
