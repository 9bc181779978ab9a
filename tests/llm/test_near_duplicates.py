"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random

import pytest

from qavault.llm import queries
from qavault.llm.near_duplicates import drop_near_duplicates, jaccard_components
from qavault.llm.prefix_join import GroupedPrefixJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    random_text,
    with_literal_columns,
)
from tests.support.compare import assert_rows


def make_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate texts by small edits to earlier ones, forming branching chains and near misses."""
    rng = random.Random(seed)
    texts = [
        random_text(n, rng.randrange(8, 70), vocabulary=40).split() for n in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = rng.choices(
                "xy", k=rng.randrange(2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_query_matches_brute_force_components(spark, sample_dir, sample_texts):
    assert_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_components(sample_texts)
    )


@pytest.mark.parametrize(
    "percent, width, broadcast_limit", [(80, 5, "-1"), (55, 3, "10m")]
)
def test_handles_transitive_matches_near_misses_and_edge_cases(
    spark, configure, percent, width, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    long_text = random_text(1, 60_000)
    boundary_texts = [
        random_text(2, 104),
        random_text(2, 84),
        random_text(3, 104),
        random_text(3, 83),
    ]
    texts = [
        *make_near_duplicates(0, 500),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        f"{long_text} more",
    ]
    texts += ["Two  Words", "two\twords\n", "\xc9 a", "\xe9 a"]
    components = jaccard_components(
        documents(spark, texts, size=1, label="clash"), percent, width
    )
    expected = brute_force_components(dict(enumerate(texts)), percent, width)
    assert_rows(components.drop("text_hash"), expected)


def test_additional_leaders_do_not_change_components(spark, monkeypatch):
    monkeypatch.setattr("qavault.llm.prefix_join.AFFORDABLE_COMPARISONS", 0)
    texts = make_near_duplicates(1, 200)
    components = jaccard_components(documents(spark, texts)).drop("text_hash")
    assert_rows(components, brute_force_components(dict(enumerate(texts))))


def test_candidate_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_connect = GroupedPrefixJoin._connect

    def connect_spy(self, labels, pairs):
        pair_counts.append(pairs.count())
        return original_connect(self, labels, pairs)

    monkeypatch.setattr(GroupedPrefixJoin, "_connect", connect_spy)
    words = random_text(4, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    components = jaccard_components(documents(spark, texts + [texts[0]] * 1000))
    assert_rows(components.groupBy("component_id").count(), [(0, 4000)])
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_document_per_component(spark):
    text = random_text(5, 100)
    other_text = random_text(6, 100)
    unique_rows = [
        (1, text),
        (3, None),
        (4, ""),
        (5, other_text),
        (5, "same id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (6, other_text.upper()),
    ]
    docs = spark.createDataFrame(
        unique_rows + duplicate_rows, "doc_id bigint, text string"
    )
    deduplicated = drop_near_duplicates(
        with_literal_columns(docs, key=7, row=8, component_id=9)
    )
    assert_rows(deduplicated, [(*row, 7, 8, 9) for row in unique_rows])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
