"""Tests for reports on the stored vault, checked against hand-calculated results."""

import itertools
from functools import partial

import pytest
from pyspark.sql.functions import lit

from qavault.errors import ConstraintError, MissingTableError
from qavault.model import site
from qavault.plans.loading.refresh import build_scratch_vault
from qavault.plans.reports import activity, batch, comments, figures
from qavault.plans.reports.mart import ExportMart, VaultMart
from qavault.plans.reports.options import Clock, Credit
from qavault.sources.tables import SiteTables
from tests.support.compare import assert_rows, assert_same_rows, rows_of, sha256
from tests.support.sites import write_site
from tests.support.small_site import LOAD_DATE, SMALL_SITE


def get_all_reports(limit=10):
    author_reports = (
        comments.longest_comments,
        comments.fastest_commenters,
        activity.user_activity,
    )
    return {
        **batch.standard_reports(limit),
        **{
            f"{report.__name__}_by_author": partial(report, credit=Credit.AUTHOR)
            for report in author_reports
        },
        "kpi_summary": figures.kpi_summary,
    }


EXPECTED_ORDERED = {
    "popular_tags": [("a", 3), ("b", 1), ("c++", 1)],
    "most_edited_posts": [(10, 1), (11, 1), (12, 1)],
    "longest_comments": [(1, "Ann", 5, 122.0, 600, 1, 610)],
    "longest_comments_by_author": [(2, "Bo", 5, 122.0, 600, 1, 610)],
    "fastest_commenters": [
        (1, "Ann", 5, 180, 60, 300, 3),
        (2, "Bo", 1, 600, 600, 600, 10),
    ],
    "fastest_commenters_by_author": [
        (2, "Bo", 5, 180, 60, 300, 3),
        (3, "Cy", 1, 600, 600, 600, 10),
    ],
    "user_activity": [
        (1, "Ann", 2, 1, "Active", 0.75, 0.5),
        (2, "Bo", 1, 1, "Active", 0.75, 0.5),
        (-1, "Community", 0, 0, "Non-Active", 0.75, 0.5),
        (3, "Cy", 0, 0, "Non-Active", 0.75, 0.5),
    ],
    "user_activity_by_author": [
        (2, "Bo", 1, 5, "Active", 0.75, 1.75),
        (1, "Ann", 2, 0, "Active", 0.75, 1.75),
        (3, "Cy", 0, 2, "Active", 0.75, 1.75),
        (-1, "Community", 0, 0, "Non-Active", 0.75, 1.75),
    ],
    "score_per_comment": [(7, 9, 9 / 7)],
    "score_per_edit": [(9, 3, 3.0)],
    "views_per_question": [(65.0,)],
    "inactive_tag_ratio": [(1, 4, 0.25)],
    "view_to_answer_ratio": [(40.0,)],
    "relationship_counts": [(4, 7, 5, 6, 6, 6, 3, 6)],
    "tag_engagement": [
        ("a", 3, 5, 5 / 3, 4.0),
        ("b", 1, 4, 4.0, 2.5),
        ("c++", 1, 0, 0.0, None),
    ],
    "kpi_summary": [(9 / 7, 3.0, 65.0)],
}
EXPECTED_UNORDERED = {
    "activity_distribution": [("Active", 2), ("Non-Active", 2)],
    "activity_post_quartiles": [
        ("Active", 2, 1, 1.25, 1.5, 1.75, 2),
        ("Non-Active", 2, *[0] * 5),
    ],
}
EXPECTED = EXPECTED_ORDERED | EXPECTED_UNORDERED


@pytest.fixture(scope="module")
def runs(spark, pool, small_vault, odd_dir):
    """Map each (source, report) to a future of its rows, using a limit that avoids truncation."""
    feeds = (site.USER_FEED, site.POST_FEED, site.AUTHORED_COMMENT_FEED, site.TAG_FEED)
    marts = {
        "small vault": VaultMart(small_vault),
        "odd vault": VaultMart(build_scratch_vault(spark, odd_dir, *feeds).snapshot()),
        "odd exports": ExportMart(SiteTables(spark, odd_dir)),
    }
    reports = get_all_reports(limit=1000)

    def collect_report(source, name):
        return reports[name](marts[source]).collect()

    return {
        case: pool.submit(collect_report, *case)
        for case in itertools.product(marts, reports)
    }


@pytest.mark.parametrize("name", get_all_reports())
def test_small_site_report_matches_expected_rows(runs, name):
    rows = runs["small vault", name].result()
    assert (rows if name in EXPECTED_ORDERED else sorted(rows)) == EXPECTED[name]


@pytest.mark.parametrize("name", get_all_reports())
def test_vault_and_export_reports_match(runs, name):
    assert_same_rows(
        runs["odd vault", name].result(), runs["odd exports", name].result()
    )


def test_fastest_commenters_by_load_time_is_empty_for_single_load(small_vault):
    assert comments.fastest_commenters(
        VaultMart(small_vault), clock=Clock.LOADED
    ).isEmpty()


def test_rerun_overwrites_materialized_reports(spark, small_vault, warehouse):
    batch.materialize_reports(spark, small_vault.location, warehouse.location, limit=1)
    assert rows_of(warehouse.read("popular_tags")) == [("a", 3)]
    row_counts = batch.materialize_reports(
        spark, small_vault.location, warehouse.location
    )
    names = batch.standard_reports()
    assert dict(row_counts.collect()) == {name: len(EXPECTED[name]) for name in names}
    for name in names:
        assert_rows(warehouse.read(name), EXPECTED[name])


def test_no_reports_are_committed_when_one_fails(spark, odd_dir, warehouse):
    vault_without_tags = build_scratch_vault(spark, odd_dir, *batch.DASHBOARD_FEEDS)
    with pytest.raises(MissingTableError, match="sat_tag"):
        batch.materialize_reports(
            spark, vault_without_tags.location, warehouse.location
        )
    assert warehouse.snapshot().tables() == []


def test_failed_load_leaves_dashboard_unchanged(
    spark, small_exports, warehouse, tmp_path
):
    locations = (str(tmp_path / "vault"), warehouse.location)
    kpis = batch.refresh_dashboard(spark, small_exports, *locations, LOAD_DATE)
    assert_rows(kpis, EXPECTED["kpi_summary"])
    duplicates_dir = write_site(
        tmp_path / "bad", qa_comments=SMALL_SITE["qa_comments"] * 2
    )
    with pytest.raises(ConstraintError):
        batch.refresh_dashboard(spark, duplicates_dir, *locations, LOAD_DATE)
    assert warehouse.snapshot().tables() == sorted(
        [*batch.DASHBOARD_REPORTS, batch.KPI_TABLE]
    )
    for name in warehouse.snapshot().tables():
        assert_rows(warehouse.read(name), EXPECTED[name])


def test_links_are_counted_without_deduplication(vault_copy):
    comment_links = vault_copy.read("link_post_comment")
    owner_links = vault_copy.read("link_post_user")
    reassigned_link = comment_links.filter(
        comment_links.comment_hk == sha256(2)
    ).withColumn("post_hk", lit(sha256(11)))
    satellite = vault_copy.read("sat_comment")
    with vault_copy.transaction() as txn:
        txn.append(
            "link_post_comment",
            comment_links.filter(comment_links.comment_hk == sha256(1)),
        )
        txn.append("link_post_comment", reassigned_link)
        txn.append(
            "link_post_user", owner_links.filter(owner_links.post_hk == sha256(12))
        )
        txn.replace(
            "sat_comment", satellite.filter(satellite.comment_hk != sha256(103))
        )
    mart = VaultMart(vault_copy.snapshot())
    assert rows_of(figures.relationship_counts(mart)) == [(4, 7, 5, 8, 5, 6, 4, 5)]
    assert figures.most_edited_posts(mart).collect() == [(12, 2), (10, 1), (11, 1)]
    assert rows_of(figures.score_per_edit(mart)) == [(9, 4, 2.25)]
