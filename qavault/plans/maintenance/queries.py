"""Maintenance jobs that read a vault dump from a Parquet directory without modifying the dump."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import EXPORT_DATE
from qavault.model.site import POST_FEED, USER_FEED, VAULT_TABLES
from qavault.plans.loading.refresh import refresh_vault
from qavault.plans.maintenance.differences import export_differences
from qavault.plans.maintenance.repair import repair, repair_outcomes
from qavault.sources.tables import SiteTables
from qavault.sources.vault_dump import read_dumped
from qavault.sources.warehouse import open_warehouse


def diff_exports_with_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that loading the exports would insert, update or delete in the vault dump."""
    site = SiteTables(spark, data_dir)
    return export_differences(site, partial(read_dumped, site))


def repair_vault(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the vault dump with constraints enforced and return each row's repair outcome."""
    read_table = partial(read_dumped, SiteTables(spark, data_dir))
    repaired = repair(read_table, open_warehouse(spark, location), VAULT_TABLES)
    return repair_outcomes(repaired, VAULT_TABLES)
