"""Streams end with the batch answer, whatever the order of arrival and wherever they crash."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from qavault.model.exports import COMMENTS, VOTES
from qavault.model.site import COMMENT_FEED, HUB_POST
from qavault.plans.audits.stored import audit_vault
from qavault.plans.history.queries import post_upsert
from qavault.plans.reports.comments import longest_comments
from qavault.plans.reports.mart import VaultMart
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Warehouse
from qavault.streaming import counts, loads, queries, queries_sql, sink
from tests.support.compare import assert_matches_sql, rows_of
from tests.support.odd_site import generate_edge_case_site
from tests.support.sites import append_table_file, table, write_site
from tests.support.small_site import LOAD_DATE, START, at_minute

STREAM_CASES = {
    queries.stream_load_comments: (
        queries_sql.COMMENT_VERSIONS,
        ["qa_comment_updates"],
    ),
    queries.stream_user_upsert: (queries_sql.CURRENT_USERS, ["qa_user_updates"]),
    queries.stream_kpis: (queries_sql.POST_KPIS, ["qa_post_updates"]),
    queries.stream_daily_votes: (queries_sql.DAILY_VOTES, ["qa_votes"]),
    queries.stream_tag_engagement: (queries_sql.WEEKLY_TAG_COMMENTS, ["qa_comments"]),
    queries.stream_quick_comments: (
        queries_sql.QUICK_COMMENTS,
        ["qa_posts", "qa_comments"],
    ),
    queries.stream_comment_sessions: (queries_sql.COMMENT_SESSIONS, ["qa_comments"]),
}


def make_failing_publish(after_commit):
    publish = Warehouse._publish

    def publish_and_crash(*arguments):
        if after_commit:
            publish(*arguments)
        raise InterruptedError("planted crash")

    return publish_and_crash


@pytest.mark.parametrize("query", STREAM_CASES, ids=lambda query: query.__name__)
def test_shuffled_arrivals_and_crashes_change_nothing(
    spark, tmp_path, monkeypatch, query
):
    statement, streamed = STREAM_CASES[query]
    tables = generate_edge_case_site(seed=2)
    location = str(tmp_path / "warehouse")
    backlog = {name: tables.pop(name) for name in streamed}
    for rows in backlog.values():
        random.Random(0).shuffle(rows)
    folder = write_site(tmp_path / "site", **tables)
    monkeypatch.setattr(sink, "COMPACT_EVERY", 2)

    def deliver_and_run(part):
        for name, rows in backlog.items():
            append_table_file(folder, name, rows[part::4])
        return query(spark, folder, location)

    deliver_and_run(0)
    # The second batch fails before its commit, then after it, and so is offered three times.
    for part, after_commit in ((1, False), (2, True)):
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_publish", make_failing_publish(after_commit))
            with pytest.raises(StreamingQueryException, match="planted"):
                deliver_and_run(part)
    assert_matches_sql(deliver_and_run(3), folder, statement)
    assert len(list(Path(location).glob("_checkpoints/*/commits/[0-9]"))) == 3


def test_a_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    folder = write_site(tmp_path / "site")
    query = counts.count_daily_votes(
        SiteTables(spark, folder).stream(VOTES), warehouse, "1 second"
    )
    try:
        for total in (1, 2):
            append_table_file(
                folder, "qa_votes", [{"id": total, "creationdate": START}]
            )
            query.processAllAvailable()
            stored = warehouse.read(counts.DAILY_VOTES_TABLE)
            assert rows_of(stored) == [(START.date(), 0, total, 0)]
    finally:
        query.stop()


def test_a_file_with_an_old_date_is_not_ignored(spark, warehouse, tmp_path):
    vote = {"id": 1, "creationdate": START}
    folder = write_site(tmp_path / "site", qa_votes=[vote])
    queries.stream_daily_votes(spark, folder, warehouse.location)
    append_table_file(folder, "qa_votes", [vote | {"id": 2}])
    os.utime(
        f"{folder}/qa_votes.parquet/part-2.parquet",
        (START.timestamp(), START.timestamp()),
    )
    assert (
        queries.stream_daily_votes(spark, folder, warehouse.location).first().vote_count
        == 2
    )


def test_reports_see_the_newest_streamed_version_of_a_comment(
    spark, vault_copy, tmp_path
):
    later = LOAD_DATE.replace(month=6)
    versions = table(
        "update_id exported_at id postid text",
        (1, later, 105, 12, "x" * 5),
        (2, later, 200, 10, "x" * 6),
        (3, later.replace(month=1), 1, 10, "an old version that arrives late"),
    )
    site = SiteTables(spark, write_site(tmp_path / "site", qa_comment_updates=versions))
    post_ids = vault_copy.read(HUB_POST.name).select(HUB_POST.business_key)
    stream = site.stream(COMMENTS, updates=True)
    loads.load_comments(stream, post_ids, vault_copy).awaitTermination()
    vault = vault_copy.snapshot()
    assert rows_of(longest_comments(VaultMart(vault))) == [(1, "Ann", 6, 3.5, 6, 1, 21)]
    assert (
        audit_vault(vault, COMMENT_FEED.tables).filter("violating_rows > 0").isEmpty()
    )


def count_written_rows(location, table):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(location, table).rglob("*.parquet")
    )


def test_one_comment_rewrites_only_the_sessions_that_it_joins(
    spark, warehouse, tmp_path
):
    hourly = table(
        "id userid creationdate", *((n, 1, at_minute(60 * n)) for n in range(500))
    )
    folder = write_site(tmp_path / "site", qa_comments=hourly)
    queries.stream_comment_sessions(spark, folder, warehouse.location)
    append_table_file(
        folder, "qa_comments", table("id userid creationdate", (500, 1, at_minute(630)))
    )
    sessions = queries.stream_comment_sessions(spark, folder, warehouse.location)
    assert_matches_sql(sessions, folder, queries_sql.COMMENT_SESSIONS)
    assert count_written_rows(warehouse.location, "comment_sessions") == 500 + 3


def test_totals_follow_a_batch_upsert_between_two_runs_of_the_stream(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_site(seed=3)
    updates = tables.pop("qa_post_updates")
    folder = write_site(tmp_path / "site", **tables)
    queries.stream_kpis(spark, folder, warehouse.location)
    append_table_file(folder, "qa_post_updates", updates)
    post_upsert(spark, folder, warehouse.location)
    figures = queries.stream_kpis(spark, folder, warehouse.location)
    assert_matches_sql(figures, folder, queries_sql.POST_KPIS)
