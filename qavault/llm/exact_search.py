"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from qavault.llm.vectors import (
    Matches,
    as_matrix,
    top_k_matches,
    partition_vectors,
    filter_finite_vectors,
    search_shards,
)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_size: int = 8192,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames have ``vec_id`` and ``embedding``; see :func:`filter_finite_vectors` for how
    invalid rows are handled. Each component x is quantized to ``floor(scale * x)``, and the score
    is the integer inner product. Candidates are all vectors with the query's dimension and a
    different id; if there are fewer than ``k``, all are returned. Ties are broken by smallest id.
    The job fails if a score could overflow 64 bits.
    """

    def search_shard(
        shard: pa.Table, query_ids: np.ndarray, matrix: np.ndarray
    ) -> list[Matches]:
        ids, points = as_matrix(shard)
        points, matrix = np.floor(points * scale), np.floor(matrix * scale)
        if ((np.abs(matrix) + 1) @ (np.abs(points).max(axis=0) + 1)).max() >= 2.0**63:
            raise OverflowError(
                "the scores need more than 64 bits; choose a smaller scale"
            )
        index = SortedLists(ids, points.astype(np.int64))
        return [
            index.top_k(*query, k) for query in zip(query_ids, matrix.astype(np.int64))
        ]

    shards, counts = partition_vectors(filter_finite_vectors(vectors), shard_size)
    return search_shards(
        shards,
        counts,
        filter_finite_vectors(queries),
        search_shard,
        k,
        block_size,
        "bigint",
    )


class SortedLists:
    """An index over a shard's vectors, with one list per dimension sorted by that component."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._ids, self._points = ids, points
        ascending = np.argsort(points.T, axis=1, kind="stable").astype(np.int32)
        self._lists = np.stack([ascending, ascending[:, ::-1]])
        self.rows_scored = 0

    def top_k(self, query_id: int, query: np.ndarray, k: int) -> Matches:
        """Return the ``k`` highest-scoring vectors, excluding ``query_id``.

        All lists are scanned to the same depth, in descending order of their product with the
        query, and each new row is scored in full. The sum of the products at that depth is an
        upper bound on the score of any unseen row. The depth doubles until this bound is strictly
        below the kth score; at equality, an unseen row with a smaller id could still win the tie.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        weights = query[dimensions]
        directions = (weights > 0).astype(np.intp)
        seen = self._ids == query_id
        top_matches = self._ids[:0], np.empty(0, np.int64)
        depth = 0
        while depth < len(seen):
            scanned_rows = self._lists[directions, dimensions, depth : 2 * depth + k]
            depth += scanned_rows.shape[1]
            is_scanned = np.zeros_like(seen)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & ~seen)
            seen |= is_scanned
            self.rows_scored += len(new_rows)
            scored = self._ids[new_rows], np.einsum(
                "ij,j->i", self._points.take(new_rows, axis=0), query
            )
            top_matches = top_k_matches(
                *map(np.concatenate, zip(top_matches, scored)), k
            )
            upper_bound = self._points[scanned_rows[:, -1], dimensions] @ weights
            if seen.all() or (
                len(top_matches[1]) == k and upper_bound < top_matches[1][-1]
            ):
                break
        return top_matches
