"""Entry points that run the intake jobs on the raw CSV records in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import COMMENTS, EXPORT_DATE, POSTS
from qavault.model.site import VOTE_FEED
from qavault.plans.intake.file_checks import check_headers, check_strict_dates
from qavault.plans.intake.quarantine import load_with_quarantine, get_record_outcomes
from qavault.plans.intake.records import bind_by_header, coerce_values
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import open_warehouse


def csv_bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map comment records to a common schema, regardless of each file's column order."""
    return bind_by_header(SiteTables(spark, data_dir).csv_records, COMMENTS)


def csv_coerce_post_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean the main numeric fields, date fields and title of each post record."""
    numeric_fields = POSTS.pick("id", "score", "viewcount", "owneruserid")
    date_fields = POSTS.pick("creationdate", "lastactivitydate", "closeddate")
    records = SiteTables(spark, data_dir).csv_records
    return coerce_values(
        records, POSTS, numeric_fields + date_fields + POSTS.pick("title")
    )


def csv_check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file has all required columns."""
    return check_headers(SiteTables(spark, data_dir).csv_records)


def csv_check_strict_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file would pass the load's strict date validation."""
    return check_strict_dates(SiteTables(spark, data_dir).csv_records)


def csv_quarantine_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vote records into a new vault and return each record's outcome."""
    warehouse = open_warehouse(spark)
    records = SiteTables(spark, data_dir).csv_records
    load_with_quarantine(warehouse, VOTE_FEED, records, EXPORT_DATE)
    return get_record_outcomes(warehouse.snapshot(), VOTE_FEED)
