"""Tests for removing boilerplate lines by per-host document frequency."""

import pytest

from qavault.llm import queries, queries_sql
from qavault.llm.boilerplate import extract_host, remove_boilerplate
from tests.llm.support import with_literal_columns
from tests.support.compare import assert_matches_sql, assert_rows

PAGES_SCHEMA = "doc_id bigint, source string, text string"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_query_matches_reference_sql(spark, sample_dir, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    result = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert not result.filter("lines_removed > 0").isEmpty()


def test_line_frequency_is_computed_per_host(spark):
    small_host_rows = [
        (f"https://Small.example/{n}", f"menu\nown {n}") for n in range(4)
    ]
    large_host_rows = [
        (f"http://large.example/{n}", "menu\n" * 9 * (n < 5) + f"own {n}")
        for n in range(10)
    ]
    pages = spark.createDataFrame(
        small_host_rows + large_host_rows, "url string, text string"
    )
    expected = [(url, text.removeprefix("menu\n"), 1) for url, text in small_host_rows]
    expected += [(url, text, 0) for url, text in large_host_rows]
    assert_rows(remove_boilerplate(pages, extract_host("url"), max_share=0.5), expected)


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [(n, "a", "an article\nin two lines") for n in range(50)] + [
        (50, "a", "another")
    ]
    result = remove_boilerplate(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert_rows(result, [(*row, 0) for row in rows])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "footer", "", 1),
        (3, "footer", "", 1),
        (3, "a\r\n  footer\r\n\r\nb\n", "a\r\n\r\nb\n", 1),
        (None, "footer\nFooter\nfooter", "Footer", 2),
        (4, f"{long_text}\nfooter", long_text, 1),
    ]
    pages = spark.createDataFrame(
        [(doc_id, None, text) for doc_id, text, *_ in cases], PAGES_SCHEMA
    )
    pages = with_literal_columns(
        pages, lines_removed="clash", site=1, page=2, lines=3, boilerplate=4
    )
    expected = [
        (doc_id, None, cleaned, count, 1, 2, 3, 4)
        for doc_id, _, cleaned, count in cases
    ]
    assert_rows(remove_boilerplate(pages), expected)
    assert remove_boilerplate(pages.limit(0)).collect() == []
