"""Shared vector search utilities: validation, sharding, query blocks, and top-k merging."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from qavault.llm.batches import flatten_lists, prepare_workers
from qavault.operators.relational import top_per_group
from qavault.operators.skew import join_parent
from qavault.runtime import materialize

Matches = tuple[np.ndarray, np.ndarray]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for the rows with a valid ``embedding``.

    A row is dropped if its id is null, or if its vector is null, empty or contains a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & (size(vector) > 0)
    valid = df.filter(is_valid & col("vec_id").isNotNull())
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    return valid.groupBy(vec_id).agg(F.min(vector).alias("vector"))


def partition_vectors(
    vectors: DataFrame, target_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition the vectors of each length by id, with up to about ``target_size`` per part.

    Returns the vectors with ``dimensions`` and ``part``, and the partition count (``parts``) per
    ``dimensions``. Identical vectors have different ids, so duplicates cannot cause skew.
    """
    vectors = materialize(vectors.withColumn("dimensions", size("vector")))
    n_parts = ceil(count("*") / target_size).alias("parts")
    counts = materialize(vectors.groupBy("dimensions").agg(n_parts).coalesce(1))
    part_id = pmod(xxhash64("vec_id"), "parts").alias("part")
    return (
        join_parent(vectors, counts, "dimensions").select(*vectors.columns, part_id),
        counts,
    )


def search_shards(
    shards: DataFrame,
    shard_counts: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, np.ndarray, np.ndarray], list[Matches]],
    k: int,
    block_size: int,
    score_type: str,
) -> DataFrame:
    """Search every shard with every block of queries, and merge the shards' results.

    ``search`` receives the rows of one shard and the ids and vectors of one block, so task memory
    does not grow with either table. It returns the top ids and scores for each query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(shards.sparkSession)
    blocks, block_counts = partition_vectors(queries, block_size)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, query_vectors = as_matrix(block)
        ids, scores = zip(*search(shard, query_ids, query_vectors))
        query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    tile_keys = ("dimensions", "shard", "block")
    shard_replicas = _replicate_rows(shards, "shard", block_counts, "block").groupBy(
        *tile_keys
    )
    block_replicas = _replicate_rows(blocks, "block", shard_counts, "shard").groupBy(
        *tile_keys
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    candidates = shard_replicas.cogroup(block_replicas).applyInArrow(
        search_tile, schema
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _replicate_rows(
    df: DataFrame, part_col: str, other_counts: DataFrame, other_col: str
) -> DataFrame:
    """Replicate each row once per partition of the other side with the same dimensionality."""
    other_part_id: Column = explode(sequence(lit(0), col("parts") - 1))
    df = join_parent(df.withColumnRenamed("part", part_col), other_counts, "dimensions")
    # Tiles are small but compute-heavy, so set the partition count to stop AQE coalescing by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicas = df.withColumn(other_col, other_part_id).drop("parts")
    return replicas.repartition(n_partitions, "dimensions", "shard", "block")


def as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order, and their equal-length vectors as rows of a matrix."""
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), flatten_lists(table["vector"])[0].reshape(
        len(table), -1
    )


def top_k_matches(ids: np.ndarray, scores: np.ndarray, k: int) -> Matches:
    """Return the top ``k`` ids and scores by descending score, breaking ties by ascending id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
