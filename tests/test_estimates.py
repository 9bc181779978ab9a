"""Compare sketch-based estimates with exact results."""

import math
from datetime import date

import pytest

from qavault.functions.duckdb_sql import TAG_NAMES, micros_between
from qavault.plans.estimates import audience, queries
from tests.support.compare import duckdb_rows, rows_of
from tests.support.sites import table, write_site
from tests.support.small_site import START

TAG_AUDIENCE_SQL = f"""
SELECT tag_name, count(DISTINCT nullif(userid, 0))
FROM {TAG_NAMES} JOIN (
    SELECT id AS post_id, owneruserid AS userid FROM qa_posts
    UNION ALL SELECT nullif(parentid, 0), owneruserid FROM qa_posts WHERE posttypeid = 2
    UNION ALL SELECT nullif(postid, 0), userid FROM qa_comments) USING (post_id)
GROUP BY 1
"""

ACTIVE_USERS_SQL = """
WITH acts AS (
    SELECT * FROM (SELECT owneruserid AS userid, creaiondate::DATE AS day FROM qa_posts
                   UNION ALL SELECT userid, creationdate::DATE FROM qa_comments
                   UNION ALL SELECT userid, creationdate::DATE FROM qa_votes)
    WHERE userid <> 0 AND day IS NOT NULL)
SELECT d.*, (SELECT count(DISTINCT userid) FROM acts a WHERE a.day BETWEEN d.day - 29 AND d.day)
FROM (SELECT day, count(*), count(DISTINCT userid) FROM acts GROUP BY 1) d
"""

COMMENT_DELAYS_SQL = f"""
SELECT tag_name, list_sort(list({micros_between("p.creaiondate", "c.creationdate")} / 1e6))
FROM qa_comments c JOIN qa_posts p ON p.id = nullif(c.postid, 0) JOIN {TAG_NAMES} ON post_id = p.id
WHERE c.creationdate > p.creaiondate GROUP BY 1
"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_results(df, data_dir, sql):
    estimates = rows_of(df)
    exact = sorted(duckdb_rows(data_dir, sql))
    assert [row[0] for row in estimates] == [row[0] for row in exact]
    return zip(estimates, exact)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_tag_audience(spark, data_dir):
    result = queries.approx_tag_audience(spark, data_dir)
    for estimate, exact in pair_with_exact_results(result, data_dir, TAG_AUDIENCE_SQL):
        assert estimate[1] == approx_count(exact[1])


def test_stored_sketches_support_month_range_queries(spark, warehouse, tmp_path):
    months = {month: START.replace(month=month) for month in (1, 2, 3)} | {None: None}
    comments = [
        (1, user, months[month]) for user, month in ((7, 1), (7, 2), (8, 3), (9, None))
    ]
    site_dir = write_site(
        tmp_path / "site",
        qa_posts=table("id tags", (1, "<a>"), (2, "<nobody>")),
        qa_comments=table("postid userid creationdate", *comments),
    )
    overall_df = queries.approx_tag_audience(spark, site_dir, warehouse.location)
    assert rows_of(overall_df) == [("a", 3), ("nobody", 0)]
    sketches_df = warehouse.read(audience.SUMMARY_TABLE)
    month_range = (date(2020, 1, 1), date(2020, 2, 1))
    assert rows_of(audience.tag_audience(sketches_df, month_range)) == [("a", 1)]


def test_rolling_active_users(spark, data_dir):
    result = queries.approx_rolling_active_users(spark, data_dir)
    for estimate, (day, actions, dau, mau) in pair_with_exact_results(
        result, data_dir, ACTIVE_USERS_SQL
    ):
        assert estimate == (day, actions, approx_count(dau), approx_count(mau))


def test_response_percentiles(spark, data_dir):
    result = queries.approx_response_percentiles(spark, data_dir)
    for (_, count, *estimates), (_, delays) in pair_with_exact_results(
        result, data_dir, COMMENT_DELAYS_SQL
    ):
        assert count == len(delays)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]
