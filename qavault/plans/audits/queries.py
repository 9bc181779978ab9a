"""Entry points that run the audits on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from qavault.model.site import FEEDS
from qavault.plans.audits import consistency, keys, stored, values
from qavault.plans.loading.refresh import build_scratch_vault
from qavault.sources.tables import SiteTables


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and post pairs in the source data."""
    return keys.audit_unique(SiteTables(spark, data_dir))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced users and posts that are missing from the exports."""
    return keys.audit_references(SiteTables(spark, data_dir))


def audit_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows each link would load, and the dropped rows by reason."""
    return keys.audit_link_coverage(SiteTables(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values a load would fill with a default or truncate."""
    return values.audit_columns(SiteTables(spark, data_dir))


def audit_post_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported post counters that do not match the answer, comment and vote rows."""
    tables = SiteTables(spark, data_dir)
    return values.audit_post_counters(tables.posts, tables.comments, tables.votes)


def audit_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers and comments that predate their parent post."""
    tables = SiteTables(spark, data_dir)
    return consistency.audit_chronology(tables.posts, tables.comments)


def audit_resent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate comments submitted under different ids."""
    return consistency.audit_resent_comments(SiteTables(spark, data_dir).comments)


def audit_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag names on posts that do not match exactly one tag."""
    tables = SiteTables(spark, data_dir)
    return consistency.audit_tag_names(tables.posts, tables.tags)
