"""Tests for temporary storage and parallel job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from qavault.errors import VaultError
from qavault.runtime import (
    CHECKPOINT_SETTING,
    parallel_map,
    materialize,
    get_shared_folder,
    temporary_path,
)


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(VaultError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_temporary_path_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_path(spark, "test") as path:
        temp_dir = Path(path.removeprefix("file:"))
        materialize(spark.range(3), path)
        assert temp_dir.exists()
        raise ZeroDivisionError
    assert not temp_dir.exists()
    assert temp_dir.parent.exists()


def test_parallel_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "data")
    assert parallel_map(spark, sc.getLocalProperty, ["team", "other"]) == ["data", None]
