"""Test exact and approximate vector search against a brute-force baseline."""

import numpy as np
import pytest

from qavault.llm import queries, queries_sql
from qavault.llm.exact_search import SortedLists, exact_top_k
from qavault.llm.hnsw import NO_NODE, Graph
from qavault.llm.neighbours import build_index, nearest_neighbours
from qavault.llm.tables import SCHEMAS, read_table
from tests.llm.support import with_literal_columns
from tests.support.compare import assert_matches_sql, assert_rows

INVALID_VECTORS = [
    (None, [9.0, 9.0]),
    (50, None),
    (51, []),
    (52, [1.0, None]),
    (53, [float("nan"), 1.0]),
    (54, [float("-inf"), 1.0]),
]
VALID_VECTORS = {
    0: [1.0, 0.5],
    1: [1.0, 0.5],
    2: [1.0, 0.5],
    3: [-2.0, 0.25],
    7: [1.0] * 3,
    8: [2.0] * 3,
}


def make_vectors_df(spark, vectors, extra_rows=()):
    rows = [(vec_id, [float(x) for x in vector]) for vec_id, vector in vectors.items()]
    rows = spark.createDataFrame([*rows, *extra_rows], SCHEMAS["embeddings"]).coalesce(
        2
    )
    return with_literal_columns(
        rows, score=1, vector="clash", part=2, query_id=3, dimensions=0
    )


def brute_force_neighbors(vectors, query_ids, k, preprocess=np.asarray):
    points = {
        vec_id: preprocess(np.array(vector, float))
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query in query_ids:
        candidates = [
            v for v in points if v != query and len(points[v]) == len(points[query])
        ]
        top_k = sorted((-float(points[query] @ points[v]), v) for v in candidates)[:k]
        rows += [(query, rank, v, -score) for rank, (score, v) in enumerate(top_k, 1)]
    return rows


def quantised(vector):
    return np.floor(1024 * vector)


def test_exact_search_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_search(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.EXACT_SEARCH)


def test_exact_search_merges_ties_across_shards_and_blocks(spark):
    vectors = dict(enumerate(np.random.default_rng(0).integers(-2, 3, (400, 3)) / 2))
    df = make_vectors_df(spark, vectors)
    result = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), k=7, shard_size=90, block_size=15
    )
    assert_rows(result, brute_force_neighbors(vectors, range(0, 400, 10), 7, quantised))


def test_exact_search_handles_edge_cases(spark):
    vectors = VALID_VECTORS | {4: [0.0, 0.0]}
    df = make_vectors_df(
        spark, vectors, [*INVALID_VECTORS, (3, [-2.0, 0.25]), (3, [5.0, 5.0])]
    )
    assert_rows(
        exact_top_k(df, df, k=3), brute_force_neighbors(vectors, vectors, 3, quantised)
    )


def test_threshold_algorithm_stops_early_and_is_still_exact():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (20_000, 3))
    lists = SortedLists(np.arange(len(points)), points)
    for query in rng.integers(-9, 10, (20, 3)):
        ids, _ = lists.top_k(-1, query, 5)
        assert ids.tolist() == np.argsort(-(points @ query), kind="stable")[:5].tolist()
    assert lists.rows_scored < 0.3 * 20 * len(points)


def test_int64_score_overflow_raises(spark):
    df = make_vectors_df(spark, {0: [1e30], 1: [1e30]})
    with pytest.raises(Exception, match="64 bits"):
        exact_top_k(df, df).collect()


def spread_points(distribution, rng):
    points = rng.normal(size=(4000, 64))
    if distribution == "clusters":
        points = 0.05 * points + rng.normal(size=(12, 64))[rng.integers(12, size=4000)]
    if distribution == "one crowd":
        points[::3] = points[0] + 0.02 * points[::3]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if distribution == "uneven lengths":
        points *= rng.lognormal(0, 0.5, (4000, 1))
    return rng.permutation(points).astype(np.float32)


@pytest.mark.parametrize("shape", ["even", "clusters", "one crowd", "uneven lengths"])
def test_graph_recall(shape):
    points = spread_points(shape, np.random.default_rng(2))
    graph = Graph.build(points, degree=16, beam=64)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]
    for node, row in enumerate(graph.layers[0].tolist()):
        neighbors = [neighbor for neighbor in row if neighbor != NO_NODE]
        assert node not in neighbors and len(set(neighbors)) == len(neighbors)
    actual = Graph.from_flat(points, graph.flat_neighbours(), 16).search(
        points[:300], 96
    )
    expected = np.argsort(-points[:300] @ points.T, axis=1)[:, :20]
    assert (
        np.mean(
            [np.isin(top_k, nodes).mean() for top_k, nodes in zip(expected, actual)]
        )
        >= 0.93
    )


@pytest.mark.parametrize("shard_size", [None, 300])
def test_approximate_search_recall_and_scores(spark, large_dir, shard_size):
    df = read_table(spark, large_dir, "embeddings")
    vectors = {row.vec_id: row.embedding for row in df.collect()}
    if shard_size:
        index = build_index(df, shard_size)
        assert sorted(v for row in index.collect() for v in row.vec_ids) == sorted(
            vectors
        )
        actual = nearest_neighbours(
            index, df.filter("vec_id % 20 = 0"), block_size=40
        ).collect()
    else:
        actual = queries.approximate_search(spark, large_dir).collect()
    expected = brute_force_neighbors(vectors, [v for v in vectors if v % 20 == 0], 20)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(pairs) == len(actual)
    assert np.mean([(query, v) in pairs for query, _, v, _ in expected]) >= 0.95
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_approximate_search_handles_edge_cases_and_duplicate_vectors(spark):
    vectors = VALID_VECTORS | {vec_id: [1.0, 0.5] for vec_id in range(100, 400)}
    df = make_vectors_df(
        spark, vectors, [*INVALID_VECTORS, (4, [0.0, -0.0]), (3, [-2.0, 0.25])]
    )
    result = nearest_neighbours(build_index(df), df, k=4)
    assert_rows(result, brute_force_neighbors(vectors, vectors, 4))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, {})
    df = make_vectors_df(spark, VALID_VECTORS)
    assert (
        exact_top_k(empty_df, df).collect() == exact_top_k(df, empty_df).collect() == []
    )
    assert nearest_neighbours(build_index(empty_df), df).collect() == []
