"""Repair constraint violations in a vault, quarantining invalid rows instead of dropping them.

A row is quarantined with the first of these reasons that applies: ``not_null``; ``foreign_key``, if
no retained hub row has its key; and ``unique``, if an earlier row with the same primary key passed
both checks. All other rows are retained, with oversized strings truncated to their maximum length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from qavault.model.vault import Hub, VaultTable
from qavault.operators.constraints import column_violation_predicates
from qavault.operators.relational import union_by_name
from qavault.operators.skew import HotKeys, join_parent
from qavault.runtime import parallel_map, materialize, temporary_path
from qavault.sources.warehouse import Snapshot, Warehouse

# Records the ``table_name`` and ``row_id`` of each retained row that had a string truncated.
TRUNCATIONS_TABLE = "repair_cuts"


def rejects_table(table: VaultTable) -> str:
    """Return the name of the quarantine table holding unmodified rejects and their ``reason``."""
    return f"quarantine_{table.name}"


def repair(
    read_table: Callable[[VaultTable], DataFrame],
    target: Warehouse,
    tables: Sequence[VaultTable],
) -> Snapshot:
    """Atomically write the repaired ``tables`` and their quarantine tables to ``target``.

    ``read_table`` returns each table to repair. An existing ``row_id`` defines row order and is
    preserved; otherwise one is generated in file order. Rejection is based on key columns only.
    """
    with temporary_path(
        target.spark, "repair"
    ) as temp_dir, target.transaction() as txn:

        def repair_table(table: VaultTable) -> DataFrame:
            df = read_table(table)
            if "row_id" not in df.columns:
                with_row_id = df.withColumn("row_id", monotonically_increasing_id())
                df = materialize(with_row_id, temp_dir)
            rejected_df = materialize(
                _find_rejected_rows(table, df, txn, temp_dir), temp_dir
            )
            valid_df = df.join(rejected_df, "row_id", "left_anti").select(df.columns)
            max_lengths = {
                col.name: col.max_length for col in table.columns if col.max_length
            }
            truncated = {
                name: substring(name, 1, limit) for name, limit in max_lengths.items()
            }
            txn.replace(table.name, valid_df.withColumns(truncated))
            txn.replace(rejects_table(table), df.join(rejected_df, "row_id"))
            oversized_df = valid_df.filter(_violates_rule(table, "max_length"))
            return oversized_df.select(lit(table.name).alias("table_name"), "row_id")

        hubs = [table for table in tables if isinstance(table, Hub)]
        truncations = parallel_map(target.spark, repair_table, hubs)
        truncations += parallel_map(
            target.spark, repair_table, [t for t in tables if t not in hubs]
        )
        txn.replace(TRUNCATIONS_TABLE, union_by_name(*truncations))
    return txn


def repair_outcomes(repaired: Snapshot, tables: Sequence[VaultTable]) -> DataFrame:
    """Return the repair ``outcome`` for each ``table_name`` and ``row_id``.

    The outcome is ``kept``, ``cut`` (truncated) or the rejection reason.
    """

    def union_tables(get_name: Callable[[VaultTable], str], *columns: str) -> DataFrame:
        dfs = (
            repaired.read(get_name(table)).selectExpr(
                f"'{table.name}' AS table_name", *columns
            )
            for table in tables
        )
        return union_by_name(*dfs)

    truncations = repaired.read(TRUNCATIONS_TABLE).withColumn("outcome", lit("cut"))
    valid_df = union_tables(lambda table: table.name, "row_id")
    valid_df = valid_df.join(truncations, ["table_name", "row_id"], "left").fillna(
        "kept", ["outcome"]
    )
    return union_by_name(
        valid_df, union_tables(rejects_table, "row_id", "reason AS outcome")
    )


def _violates_rule(table: VaultTable, rule: str) -> Column:
    predicates = [
        expr
        for (kind, _), expr in column_violation_predicates(table.columns).items()
        if kind == rule
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _find_rejected_rows(
    table: VaultTable, df: DataFrame, repaired: Snapshot, temp_dir: str
) -> DataFrame:
    """Return the ``row_id`` and ``reason`` of each rejected row, given the ``repaired`` hubs."""
    key = struct(*(table.primary_key or ["row_id"])).alias("key")
    reason = when(_violates_rule(table, "not_null"), "not_null").alias("reason")
    checked_df = df.select("row_id", key, reason, *table.foreign_keys)
    for column, hub in table.foreign_keys.items():
        hub_keys = repaired.read(hub.name).selectExpr(
            f"{hub.hash_key} AS {column}", "true AS known"
        )
        joined_df = HotKeys(df, column).join(checked_df, hub_keys, column, "left")
        reason = coalesce("reason", when(isnull("known"), "foreign_key"))
        checked_df = joined_df.withColumn("reason", reason).drop("known", column)
    if not table.primary_key:
        return checked_df.filter("reason IS NOT NULL").drop("key")
    checked_df = materialize(checked_df, temp_dir) if table.foreign_keys else checked_df
    valid_df = checked_df.filter("reason IS NULL")
    key_stats = valid_df.groupBy("key").agg(
        F.min("row_id").alias("first"), count("*").alias("rows")
    )
    duplicates = join_parent(valid_df, key_stats.filter("rows > 1"), "key").filter(
        "row_id > first"
    )
    unique_violations = duplicates.select("row_id", lit("unique").alias("reason"))
    return union_by_name(
        checked_df.filter("reason IS NOT NULL").drop("key"), unique_violations
    )
