"""Audit the stored vault against every constraint derived from its table definitions."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split

from qavault.functions.numbers import zero_if_null
from qavault.model.site import VAULT_TABLES
from qavault.model.vault import VaultTable
from qavault.operators.constraints import (
    column_violation_predicates,
    find_orphan_keys,
    find_duplicate_wide_keys,
)
from qavault.operators.relational import labels, union_by_name
from qavault.plans.loading.lifecycle import verify_vault
from qavault.sources.warehouse import Snapshot


@dataclass(frozen=True)
class _Check:
    """Violation counts (``row_count``) for a set of rules, each named ``table:rule:column``."""

    rules: list[str]
    violations: DataFrame


def audit_vault(
    vault: Snapshot, tables: Iterable[VaultTable] = VAULT_TABLES
) -> DataFrame:
    """Return the ``violating_rows`` count for each table, ``rule`` and column.

    The rules are ``not_null``, ``max_length``, ``unique`` and ``in_hub``.
    """
    tables = list(tables)
    verify_vault(vault, tables)
    checks = [
        *_check_column_values(vault, tables),
        *_check_primary_keys(vault, tables),
        *_check_foreign_keys(vault, tables),
    ]
    rules = labels(
        vault.spark, "rule", [rule for check in checks for rule in check.rules]
    )
    rule_parts = split("rule", ":")
    return (
        union_by_name(
            rules, *(check.violations.select("rule", "row_count") for check in checks)
        )
        .groupBy(
            rule_parts[0].alias("table_name"),
            rule_parts[1].alias("rule"),
            rule_parts[2].alias("column_name"),
        )
        .agg(zero_if_null(F.sum("row_count")).alias("violating_rows"))
    )


def _check_column_values(vault: Snapshot, tables: list[VaultTable]) -> Iterator[_Check]:
    for table in tables:
        predicates = {
            f"{table.name}:{rule}:{column}": predicate
            for (rule, column), predicate in column_violation_predicates(
                table.columns
            ).items()
        }
        failed_rules_sql = ", ".join(
            f"if({predicate}, '{rule}', NULL)" for rule, predicate in predicates.items()
        )
        invalid_df = vault.read(table.name).filter(" OR ".join(predicates.values()))
        violations = invalid_df.selectExpr(
            f"explode(array({failed_rules_sql})) AS rule", "1L AS row_count"
        ).dropna()
        yield _Check(list(predicates), violations)


def _check_primary_keys(vault: Snapshot, tables: list[VaultTable]) -> Iterator[_Check]:
    """Check primary key uniqueness for all tables in a single shuffle."""
    keys_by_rule = {}
    for table in tables:
        if table.primary_key:
            rule = f"{table.name}:unique:{','.join(table.primary_key)}"
            key_exprs = [
                f"{column} AS part_{index}"
                for index, column in enumerate(table.primary_key)
            ]
            keys_by_rule[rule] = vault.read(table.name).selectExpr(
                f"'{rule}' AS rule", *key_exprs
            )
    if keys_by_rule:
        all_keys = union_by_name(*keys_by_rule.values())
        yield _Check(
            list(keys_by_rule), find_duplicate_wide_keys(all_keys, all_keys.columns)
        )


def _check_foreign_keys(vault: Snapshot, tables: list[VaultTable]) -> Iterator[_Check]:
    """Find orphan keys with one shuffle per column (shared by count and join) and one per hub."""
    for table in tables:
        for column, hub in table.foreign_keys.items():
            rule = f"{table.name}:in_hub:{column}"
            keys = vault.read(table.name).selectExpr(f"{column} AS key")
            orphan_keys = find_orphan_keys(
                keys, "key", vault.read(hub.name).select(hub.hash_key)
            )
            yield _Check([rule], orphan_keys.withColumn("rule", lit(rule)))
