"""Shared Spark session and dataset fixtures."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from qavault.plans.loading.refresh import refresh_vault
from qavault.runtime import JobPool
from qavault.sources.warehouse import Warehouse
from tests.support.odd_site import generate_edge_case_site
from tests.support.sites import write_csv_site, write_site
from tests.support.small_site import LOAD_DATE, SMALL_SITE


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The next four settings speed up runs of many small jobs without changing query plans.
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        # Use a time zone with daylight saving time to verify that no result depends on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def pool(spark):
    """Pool to run a module's slow jobs concurrently; on small data each leaves most cores idle."""
    with JobPool(spark) as job_pool:
        yield job_pool
        job_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("odd"), **generate_edge_case_site(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_exports(tmp_path_factory):
    return write_csv_site(tmp_path_factory.mktemp("exports"), **SMALL_SITE)


@pytest.fixture(scope="session")
def small_vault(spark, small_exports, tmp_path_factory):
    """Vault loaded from the small site's CSVs, with author links. Tests must not modify it."""
    location = str(tmp_path_factory.mktemp("vault"))
    refresh_vault(spark, small_exports, location, LOAD_DATE, authors=True)
    return Warehouse(spark, location).snapshot()


@pytest.fixture
def vault_copy(spark, small_vault, tmp_path):
    """Per-test copy of the small vault that is safe to modify."""
    return Warehouse(spark, shutil.copytree(small_vault.location, tmp_path / "vault"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
