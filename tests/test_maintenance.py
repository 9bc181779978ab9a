"""Tests for repairing a vault, reconciling it with exports, and deploying it with key constraints."""

from functools import partial

import pytest

from qavault.model.site import HUB_POST, SAT_TAG, USER_FEED, VAULT_TABLES, VOTE_FEED
from qavault.plans.audits.stored import audit_vault
from qavault.plans.maintenance.differences import export_differences
from qavault.plans.maintenance.repair import rejects_table, repair, repair_outcomes
from qavault.sources.tables import SiteTables
from qavault.sources.vault_dump import read_dumped
from qavault.sources.warehouse import Warehouse
from tests.support.compare import assert_rows, rows_of
from tests.support.sites import table, write_site
from tests.support.small_site import SMALL_SITE


def test_repair_fixes_all_violations_and_is_idempotent(spark, odd_dir, tmp_path):
    tables = (*USER_FEED.tables, HUB_POST, *VOTE_FEED.tables)
    read_corrupted = partial(read_dumped, SiteTables(spark, odd_dir))
    repaired = repair(read_corrupted, Warehouse(spark, tmp_path / "once"), tables)
    assert audit_vault(repaired, tables).filter("violating_rows > 0").collect() == []
    outcomes = {row.outcome for row in repair_outcomes(repaired, tables).collect()}
    assert outcomes == {"kept", "cut", "not_null", "foreign_key", "unique"}
    rejected_df = repaired.read(rejects_table(USER_FEED.satellite)).drop("reason")
    assert rejected_df.exceptAll(
        read_corrupted(USER_FEED.satellite).select(rejected_df.columns)
    ).isEmpty()

    def read_repaired(table):
        return repaired.read(table.name).drop("row_id")

    repaired_twice = repair(read_repaired, Warehouse(spark, tmp_path / "twice"), tables)
    assert {
        row.outcome for row in repair_outcomes(repaired_twice, tables).collect()
    } == {"kept"}
    assert all(
        rows_of(repaired_twice.read(t.name).drop("row_id")) == rows_of(read_repaired(t))
        for t in tables
    )


def test_exports_are_normalized_before_comparison(spark, small_vault, tmp_path):
    users = table(
        "id displayname location reputation",
        (1, "Ann", " Oslo", 0),
        (2, "bo", None, 5),
        (-1, "Community", "NA", None),
        (4, "Di", None, None),
    )
    exports = SiteTables(
        spark, write_site(tmp_path, **SMALL_SITE | {"qa_users": users})
    )
    diff_df = export_differences(exports, lambda table: small_vault.read(table.name))
    expected = [
        (2, "changed", "displayname,reputation"),
        (3, "deleted", ""),
        (4, "added", ""),
    ]
    assert_rows(diff_df, [("user", *row) for row in expected])
