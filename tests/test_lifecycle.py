"""Incremental jobs stay correct when a vault is created, truncated and reloaded in any order."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from qavault.model import site
from qavault.plans.loading.refresh import refresh_vault
from qavault.plans.reports.batch import refresh_dashboard
from qavault.streaming import loads
from qavault.streaming import queries as streams
from tests.support.sites import append_table_file, write_site
from tests.support.small_site import LOAD_DATE, START


def dashboard(spark, site_dir, vault):
    refresh_dashboard(
        spark, site_dir, vault.location, f"{site_dir}/dashboard", LOAD_DATE
    )


def load_users_and_posts(spark, site_dir, vault):
    refresh_vault(
        spark, site_dir, vault.location, LOAD_DATE, (site.USER_FEED, site.POST_FEED)
    )


def test_stream_fails_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    site_dir = write_site(
        tmp_path / "site", qa_votes=[{"id": 1, "creationdate": START}]
    )
    streams.stream_daily_votes(spark, site_dir, warehouse.location)
    warehouse_copy_dir = shutil.copytree(
        warehouse.location,
        tmp_path / "moved",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    append_table_file(site_dir, "qa_votes", [{"id": 2, "creationdate": START}])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_daily_votes(spark, site_dir, str(warehouse_copy_dir))
