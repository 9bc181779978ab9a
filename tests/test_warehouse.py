"""Tests for atomic transactions on warehouse tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from qavault.errors import (
    ConcurrentWriteError,
    ConstraintError,
    DeclarationError,
    MissingTableError,
)
from qavault.runtime import parallel_map
from qavault.sources.warehouse import Warehouse
from tests.support.compare import rows_of


def data_files(warehouse):
    return set(Path(warehouse.location).rglob("*.parquet"))


def test_snapshot_is_isolated_from_table_replacement(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot = warehouse.snapshot()
    warehouse.replace("numbers", spark.range(5, 6))
    assert rows_of(snapshot.read("numbers")) == [(0,), (1,)]
    assert rows_of(Warehouse(spark, warehouse.location).read("numbers")) == [(5,)]


def test_failed_write_rolls_back_and_removes_staged_files(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    original_files = data_files(warehouse)
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.replace("numbers", spark.range(7))
        assert warehouse.read("numbers").count() == 1
        txn.replace("others", failing_df)
    assert warehouse.snapshot().tables() == ["numbers"]
    assert rows_of(warehouse.read("numbers")) == [(0,)]
    assert {
        file for file in data_files(warehouse) if "numbers" in file.parts
    } == original_files


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.create("pairs", "a bigint, b string")
    warehouse.append("pairs", spark.sql("SELECT 'x' AS b, 1 AS a"))
    warehouse.append("pairs", spark.sql("SELECT 2 AS a"))
    with pytest.raises(ConstraintError, match="pairs.*unknown columns c"):
        warehouse.append("pairs", spark.sql("SELECT 3 AS a, 4 AS c"))
    assert rows_of(warehouse.read("pairs")) == [(1, "x"), (2, None)]


def test_sparse_upsert_writes_only_updated_rows(spark, warehouse):
    existing_df = spark.range(0, 24_000, numPartitions=32).selectExpr(
        "id", "sha2(string(id), 0) AS v"
    )
    warehouse.replace("items", existing_df)
    original_files = data_files(warehouse)
    updates_df = existing_df.sample(0.02, seed=0).withColumn("v", lit("new"))
    with warehouse.transaction() as txn:
        txn.upsert("items", updates_df, ["id"])
        txn.compact("items")
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in data_files(warehouse) - original_files
    )
    assert (
        rows_written
        == updates_df.count()
        == warehouse.read("items").filter("v = 'new'").count()
    )
    assert warehouse.read("items").count() == 24_000
    assert warehouse.unused_files() == []


@pytest.mark.parametrize("fold_at", [0, 10**6], ids=["folded", "merged"])
def test_upserts_deletes_and_appends_apply_in_order(
    spark, warehouse, monkeypatch, fold_at
):
    def make_items(values):
        return spark.sql(f"VALUES {values} t(id, v)")

    monkeypatch.setattr("qavault.sources.warehouse.FOLD_AT_SHARE", fold_at)
    warehouse.replace("items", spark.range(5).withColumn("v", lit("old")))
    with warehouse.transaction() as txn:
        txn.upsert(
            "items", make_items("(1, 'a'), (1, 'b'), (2, 'a'), (7, 'a')"), ["id"]
        )
        txn.append("items", make_items("(0, 'more'), (1, 'more'), (2, 'more')"))
        txn.upsert(
            "items",
            make_items("(2, 'c')"),
            ["id"],
            remove=make_items("(2, ''), (3, ''), (7, '')"),
        )
    expected = [
        (0, "more"),
        (0, "old"),
        (1, "a"),
        (1, "b"),
        (1, "more"),
        (2, "c"),
        (4, "old"),
    ]
    assert rows_of(warehouse.read("items")) == expected
    with warehouse.transaction() as txn:
        txn.compact("items")
        assert rows_of(txn.read("items")) == expected
        txn.upsert("items", make_items("(9, 'old')"), ["v"])
    assert rows_of(warehouse.read("items")) == [
        *(r for r in expected if r[1] != "old"),
        (9, "old"),
    ]


def test_idempotency_claim_persists_until_table_is_truncated_or_replaced(
    spark, warehouse
):
    def try_claim():
        with warehouse.transaction() as txn:
            return txn.claim("job", ["numbers"])

    warehouse.create("numbers", "id bigint")
    assert try_claim()
    warehouse.append("numbers", spark.range(1))
    assert not try_claim()
    warehouse.replace("numbers", spark.range(1))
    assert try_claim()
    with warehouse.transaction() as txn:
        txn.truncate("numbers")
    assert try_claim()


def test_compaction_preserves_rows_and_commit_stamp(spark, warehouse):
    for batch_id in range(3):
        with warehouse.transaction(f"batch {batch_id}") as txn:
            txn.append("numbers", spark.range(batch_id, batch_id + 1))
    original_files = data_files(warehouse)
    with warehouse.transaction() as txn:
        txn.compact("numbers")
    assert len(warehouse.read("numbers").inputFiles()) == 1
    assert rows_of(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    assert warehouse.snapshot().stamp("numbers") == "batch 2"
    assert len(warehouse.unused_files()) == len(original_files)


def test_commit_without_stamp_clears_previous_stamp(spark, warehouse):
    with warehouse.transaction("first") as txn:
        txn.replace("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(1))
    assert warehouse.snapshot().stamp("numbers") is None


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.location)
    with warehouse.transaction() as txn:
        txn.replace("mine", spark.range(1))
        other_writer.replace("theirs", spark.range(1))
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as txn:
        txn.append("mine", spark.range(1))
        other_writer.replace("mine", spark.range(3))
    assert warehouse.snapshot().tables() == ["mine", "theirs"]
    assert warehouse.read("mine").count() == 3


def test_concurrent_warehouse_instances_do_not_lose_commits(spark, warehouse):
    names = [f"table_{i:02}" for i in range(24)]
    parallel_map(
        spark,
        lambda name: Warehouse(spark, warehouse.location).create(name, "a int"),
        names,
    )
    assert warehouse.snapshot().tables() == names


def test_snapshot_reads_latest_manifest(spark, warehouse):
    for table_count in range(1, 20):
        warehouse.create(f"table_{table_count}", "a int")
        assert (
            len(Warehouse(spark, warehouse.location).snapshot().tables()) == table_count
        )


def test_location_supports_spaces_and_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a [b] {c}*")
    warehouse.replace("numbers", spark.range(0, 40, numPartitions=3))
    with warehouse.transaction() as txn:
        txn.upsert("numbers", spark.range(39, 41), ["id"])
    assert warehouse.read("numbers").count() == 41


def test_unknown_and_unsafe_table_names_are_rejected(spark, warehouse):
    with pytest.raises(MissingTableError, match="absent"):
        warehouse.read("absent")
    with pytest.raises(DeclarationError):
        warehouse.replace("../outside", spark.range(1))
