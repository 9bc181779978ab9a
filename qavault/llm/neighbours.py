"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, exists

from qavault.llm.batches import (
    as_lists,
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
)
from qavault.llm.hnsw import NO_NODE, Graph
from qavault.llm.vectors import (
    Matches,
    as_matrix,
    top_k_matches,
    partition_vectors,
    filter_finite_vectors,
    search_shards,
)
from qavault.runtime import materialize

INDEX_SCHEMA = (
    "dimensions int, part bigint, degree int, points array<double>, neighbours array<int>, "
    "vec_ids array<bigint>, id_offsets array<bigint>"
)


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build a materialized HNSW index of ``vectors``, with one row of flat arrays per shard.

    ``vectors`` must have ``vec_id`` and ``embedding``; see :func:`filter_finite_vectors` for how
    invalid rows are handled. Zero vectors are also excluded. Duplicate vectors within a shard
    share a node, since a cluster of duplicates would trap searches. Each node links to ``degree``
    of the ``beam`` nearest candidates found for it.
    """
    if not 2 <= degree <= beam:
        raise ValueError("the degree must be at least 2 and at most the beam")
    prepare_workers(vectors.sparkSession)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        ids, matrix = as_matrix(shard)
        points, nodes = np.unique(matrix, axis=0, return_inverse=True)
        permutation = np.random.default_rng(0).permutation(len(points))
        points = points[permutation]
        nodes = np.argsort(permutation)[nodes.ravel()]
        arrays = {
            "points": points.ravel(),
            "neighbours": Graph.build(
                _scale_to_float32(points), degree, beam
            ).flat_neighbours(),
            "vec_ids": ids[np.argsort(nodes, kind="stable")],
            "id_offsets": lengths_to_offsets(np.bincount(nodes)),
        }
        row = {name: shard[name][:1] for name in ("dimensions", "part")}
        row["degree"] = pa.array([degree], pa.int32())
        return pa.table(
            row | {name: as_lists(a, [0, len(a)]) for name, a in arrays.items()}
        )

    shards, _ = partition_vectors(_filter_nonzero_vectors(vectors), shard_size)
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = shards.repartition(num_partitions, "dimensions", "part").groupBy(
        "dimensions", "part"
    )
    return materialize(grouped.applyInArrow(build_shard_index, INDEX_SCHEMA))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 96,
    block_size: int = 4096,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Candidates are indexed
    vectors with the same dimension as the query and a different id; if there are fewer than ``k``,
    all are returned. The score is the inner product of the original vectors in double precision,
    with ties broken by the smaller id. A wider ``beam`` improves recall.
    """

    def search(
        shard: pa.Table, query_ids: np.ndarray, query_matrix: np.ndarray
    ) -> list[Matches]:
        points, neighbours, ids, offsets = (
            shard[name][0].values.to_numpy()
            for name in ("points", "neighbours", "vec_ids", "id_offsets")
        )
        points = points.reshape(-1, query_matrix.shape[1])
        beam_width = max(beam, k + 1)
        if len(points) <= beam_width:
            candidate_nodes = [np.arange(len(points))] * len(query_matrix)
        else:
            graph = Graph.from_flat(
                _scale_to_float32(points), neighbours, shard["degree"][0].as_py()
            )
            candidate_nodes = graph.search(
                _scale_to_float32(query_matrix, axis=1), beam_width
            )
        # Only a node's k smallest ids can reach the top k; take one extra in case it is the query.
        id_counts = np.minimum(np.diff(offsets), k + 1)
        matches = []
        for query_id, query, nodes in zip(query_ids, query_matrix, candidate_nodes):
            nodes = nodes[nodes != NO_NODE]
            hits = ids[concat_ranges(offsets[nodes], id_counts[nodes])]
            scores = np.repeat((points[nodes] * query).sum(axis=1), id_counts[nodes])
            matches.append(
                top_k_matches(hits[hits != query_id], scores[hits != query_id], k)
            )
        return matches

    counts = materialize(
        index.groupBy("dimensions").agg(count("*").alias("parts")).coalesce(1)
    )
    return search_shards(
        index, counts, _filter_nonzero_vectors(queries), search, k, block_size, "double"
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df.filter(exists("embedding", lambda x: x != 0)))


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert to float32 for graph traversal, scaling first so inner products cannot overflow."""
    return (matrix / np.abs(matrix).max(axis=axis, keepdims=True)).astype(np.float32)
