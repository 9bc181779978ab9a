"""Tests for creating, loading and truncating the vault, and for resuming interrupted loads."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from qavault.errors import ConstraintError, DeclarationError, ExportError
from qavault.model import site
from qavault.model.declarations import declare_feed
from qavault.model.exports import TAGS, USERS
from qavault.plans.loading.checked_write import validate_and_replace
from qavault.plans.loading.derived_links import link_posts_to_tags
from qavault.plans.loading.refresh import (
    load_exports,
    load_feeds,
    locate_exports,
    refresh_vault,
)
from qavault.plans.reports.batch import DASHBOARD_FEEDS
from qavault.plans.reports.tags import unlinked_tag_ratio
from qavault.sources.warehouse import Transaction, Warehouse
from tests.support.compare import sort_rows, rows_of, sha256
from tests.support.odd_site import generate_edge_case_site
from tests.support.sites import write_csv, write_csv_site
from tests.support.small_site import LOAD_DATE, SMALL_SITE


def get_files_by_table(warehouse):
    vault = warehouse.snapshot()
    return {name: set(vault.read(name).inputFiles()) for name in vault.tables()}


def test_self_referencing_and_keyless_links_have_expected_rows(small_vault):
    link_keys = [
        (sha256(f"{a}_{b}"), sha256(a), sha256(b)) for a, b in ((10, 11), (11, 10))
    ]
    assert [row[:3] for row in rows_of(small_vault.read("link_post_post"))] == sorted(
        link_keys
    )
    vote_links = [
        (sha256(10), sha256(vote_id), LOAD_DATE, "votes.csv") for vote_id in (1, 2)
    ]
    assert rows_of(small_vault.read("link_post_vote")) == sorted(vote_links)


def test_csv_and_parquet_exports_produce_identical_vaults(spark, odd_dir, tmp_path):
    csv_dir = write_csv_site(tmp_path / "exports", **generate_edge_case_site(seed=1))
    vaults = [
        Warehouse(spark, tmp_path / name) for name in ("from_csv", "from_parquet")
    ]
    for source, vault in zip((csv_dir, odd_dir), vaults):
        refresh_vault(spark, source, vault.location, LOAD_DATE)
    for table in site.VAULT_TABLES:
        assert rows_of(vaults[0].read(table.name)) == rows_of(
            vaults[1].read(table.name)
        )


def test_export_null_markers_can_be_disabled(warehouse, tmp_path):
    path = write_csv(tmp_path / "tags.csv", TAGS, [{"id": 1, "tagname": "null"}])
    for null_markers, expected in ((TAGS.markers, ""), ((), "null")):
        feed = replace(site.TAG_FEED, export=replace(TAGS, markers=null_markers))
        load_exports(warehouse, {feed: path}, LOAD_DATE)
        assert warehouse.read("sat_tag").first().tagname == expected


@pytest.mark.parametrize("ids", [(1, "1.0"), (1, None)])
def test_duplicate_or_null_id_rolls_back_load(vault_copy, tmp_path, ids):
    files_before = get_files_by_table(vault_copy)
    path = write_csv(tmp_path / "tags.csv", TAGS, [{"id": key} for key in ids])
    with pytest.raises(ConstraintError, match="hub_tag"):
        load_exports(vault_copy, {site.TAG_FEED: path}, LOAD_DATE)
    assert get_files_by_table(vault_copy) == files_before
    assert vault_copy.unused_files() == []


def test_validate_and_replace_returns_row_count_and_enforces_max_length(vault_copy):
    tags_df = vault_copy.read("sat_tag").filter("tagname != 'a'")
    assert validate_and_replace(vault_copy, site.SAT_TAG, tags_df) == 3
    with pytest.raises(ConstraintError, match="sat_tag"):
        validate_and_replace(
            vault_copy, site.SAT_TAG, tags_df.withColumn("tagname", lit("x" * 36))
        )
    assert rows_of(vault_copy.read("sat_tag")) == rows_of(tags_df)


def test_errors_report_missing_exports_and_columns(spark, warehouse, tmp_path):
    with pytest.raises(ExportError, match="users.csv"):
        refresh_vault(spark, str(tmp_path), warehouse.location, LOAD_DATE)
    spark.range(1).write.parquet(str(tmp_path / "qa_tags.parquet"))
    with pytest.raises(ExportError, match="Count, ExcerptPostId, TagName, WikiPostId"):
        load_exports(
            warehouse, locate_exports(spark, str(tmp_path), [site.TAG_FEED]), LOAD_DATE
        )


@pytest.mark.parametrize(
    "failing, stored_feeds",
    [("hub_comment", 0), ("link_post_user", 1), ("sat_comment", 2)],
)
def test_interrupted_load_resumes_after_last_committed_feed(
    spark, small_exports, small_vault, warehouse, monkeypatch, failing, stored_feeds
):
    sources = locate_exports(spark, small_exports, DASHBOARD_FEEDS)
    original_replace = Transaction.replace

    def replace_then_fail(txn, name, df):
        original_replace(txn, name, df)
        if name == failing:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "replace", replace_then_fail)
        # Disable rollback, since a killed process would not clean up.
        patch.setattr(Transaction, "_roll_back", lambda txn: None)
        load_exports(warehouse, sources, LOAD_DATE)
    committed_files = get_files_by_table(warehouse)
    assert set(committed_files) == {
        t.name for feed in DASHBOARD_FEEDS[:stored_feeds] for t in feed.tables
    }

    load_exports(warehouse, sources, LOAD_DATE)
    files_after_resume = get_files_by_table(warehouse)
    assert len(files_after_resume) == 8
    assert all(
        files_after_resume[name] == files for name, files in committed_files.items()
    )
    for name in files_after_resume:
        assert rows_of(warehouse.read(name)) == rows_of(small_vault.read(name))


def test_changed_export_reloads_its_feed_and_dependent_feeds(
    spark, warehouse, tmp_path
):
    csv_dir = Path(write_csv_site(tmp_path / "exports", **SMALL_SITE))
    sources = locate_exports(
        spark, str(csv_dir), [site.USER_FEED, site.BADGE_FEED, site.TAG_FEED]
    )
    load_exports(warehouse, sources, LOAD_DATE)
    files_before = get_files_by_table(warehouse)
    write_csv(csv_dir / "users.csv", USERS, [*SMALL_SITE["qa_users"], {"id": 99}])
    load_exports(warehouse, sources, LOAD_DATE)
    assert warehouse.read("link_user_badge").count() == 3
    assert get_files_by_table(warehouse)["hub_tag"] == files_before["hub_tag"]


def test_tag_links_are_populated_by_separate_job(vault_copy):
    assert rows_of(unlinked_tag_ratio(vault_copy.snapshot())) == [(4, 4, 1.0)]
    link_posts_to_tags(vault_copy, LOAD_DATE)
    assert vault_copy.read("link_post_tag").count() == 5
    assert rows_of(unlinked_tag_ratio(vault_copy.snapshot())) == [(1, 4, 0.25)]


PART_FEED_CONFIG = {"entity": "part", "source": "parts", "key": "No"}
PARTS_SCHEMA = "No int, Parent int, Price decimal(30,2), Note string, ShipDate string, Sold boolean"
PARTS_ROWS = [
    (0, None, Decimal("-3.90"), " NA ", "2024-01-02", True),
    (1, 0, Decimal("1e25"), None, "soon", None),
]


def test_satellite_attributes_default_to_all_non_key_columns(spark, warehouse):
    feed = declare_feed(
        PART_FEED_CONFIG
        | {"links": [{"name": "link_part_part", "keys": ["No", "Parent"]}]}
    )
    load_feeds(
        warehouse, {feed: [spark.createDataFrame(PARTS_ROWS, PARTS_SCHEMA)]}, LOAD_DATE
    )
    assert rows_of(
        warehouse.read("sat_part").drop("part_hk", "load_date")
    ) == sort_rows(
        [(0, -3, "NA", datetime(2024, 1, 2), True), (0, None, None, None, None)]
    )
    link_df = warehouse.read("link_part_part").select(
        "part_part_hk", "target_part_hk", "source"
    )
    assert rows_of(link_df) == [(sha256("1_0"), sha256(0), "parts")]


def test_declared_attributes_match_columns_case_insensitively(spark, warehouse):
    feed = declare_feed(
        PART_FEED_CONFIG | {"attributes": {"NOTE": "string(1)", "colour": "string"}}
    )
    load_feeds(
        warehouse, {feed: [spark.createDataFrame(PARTS_ROWS, PARTS_SCHEMA)]}, LOAD_DATE
    )
    attributes_df = warehouse.read("sat_part").drop("part_hk", "load_date")
    assert attributes_df.columns == ["note", "colour"]
    assert rows_of(attributes_df) == [(None, None), ("N", None)]


@pytest.mark.parametrize(
    "fault",
    [
        {"key": None},
        {"entity": "two_words"},
        {"attributes": {"price": "money"}},
        {"links": [{"name": "link_part", "keys": ["No", "Parent"]}]},
        {"links": [{"name": "link_a_b_c", "keys": ["No", "Parent"]}]},
        {"links": [{"name": "link_part_part", "keys": ["No"]}]},
        {"links": [{"name": "link_part_part", "keys": ["No", "Absent"]}]},
        {
            "links": [
                {"name": "link_part_part", "keys": ["No", "Parent"], "zero": "odd"}
            ]
        },
    ],
)
def test_rejects_invalid_feed_declaration(spark, warehouse, fault):
    parts_df = spark.createDataFrame(PARTS_ROWS, PARTS_SCHEMA)
    with pytest.raises(DeclarationError):
        load_feeds(
            warehouse, {declare_feed(PART_FEED_CONFIG | fault): [parts_df]}, LOAD_DATE
        )
    assert warehouse.snapshot().tables() == []
