"""Parallel community detection using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Communities are then
merged into nodes, and the process repeats on the smaller graph. Unlike plain label propagation,
this does not let one high-degree node collapse the whole graph into a single community.

Broadcast joins are disabled, since they would send all nodes through the driver every iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from qavault.operators.graph.edges import symmetrize_edges, relabel
from qavault.operators.relational import union_by_name
from qavault.operators.skew import HotKeys
from qavault.runtime import materialize, temporary_path

# Only this fraction of nodes moves per iteration, since simultaneous moves can oscillate forever.
_MOVE_FRACTION = 0.75
# Ignore gains small enough to be rounding error.
_MIN_GAIN = 1e-9
# Target partition size; fewer edges do not justify the overhead of a separate task.
_EDGES_PER_TASK = 100_000


@dataclass(frozen=True)
class _Level:
    """One level of the Louvain hierarchy: a graph of communities and their modularity.

    ``edges`` are symmetric. A node's ``strength`` is the summed weighted degree of its members,
    and ``total`` is the sum of all strengths.
    """

    nodes: DataFrame
    edges: DataFrame
    hubs: HotKeys
    total: int
    modularity: float


def communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a ``community`` label to each ``node``, given undirected edges with a ``weight``.

    Each level is optimized until the estimated modularity gain of all remaining moves is at most
    ``min_gain``. Merging stops at the first level that gains no more than that. A final refinement
    moves the original nodes until none has a better neighbouring community. The result is
    deterministic.
    """
    with temporary_path(edges.sparkSession, "communities") as temp_dir:
        edges = symmetrize_edges(edges)
        nodes = edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("strength")
        )
        level = base_level = _store_level(nodes, edges, temp_dir)
        labels, gain = _init_singleton_communities(base_level), float("inf")
        if not base_level.total:
            return materialize(labels.drop("strength"))
        while gain > min_gain:
            members = _optimize_modularity(
                _init_singleton_communities(level), level, min_gain, temp_dir
            )
            next_level = _merge(members, level, temp_dir)
            level, gain = next_level, next_level.modularity - level.modularity
            if gain > 0:
                label_mapping = members.selectExpr(
                    "node AS community", "community AS merged"
                )
                mapped_labels = _join_community(labels, label_mapping)
                labels = mapped_labels.selectExpr(
                    "node", "strength", "merged AS community"
                )
        # Merged nodes could only move together. Refine on the original graph to fix poor merges.
        labels = _optimize_modularity(
            materialize(labels, temp_dir), base_level, 0, temp_dir
        )
        return materialize(labels.drop("strength"))


def _join_community(members: DataFrame, community_df: DataFrame) -> DataFrame:
    return HotKeys(members, "community", broadcast=False).join(
        members, community_df, "community"
    )


def _init_singleton_communities(level: _Level) -> DataFrame:
    return level.nodes.withColumn("community", col("node"))


def _store_level(nodes: DataFrame, edges: DataFrame, temp_dir: str) -> _Level:
    nodes = materialize(nodes, temp_dir)
    edges = materialize(edges, temp_dir)
    aggregates = (F.sum("strength"), F.sum(F.pow("strength", 2)), F.sum("weight"))
    total, sum_squares, cut_weight = (
        union_by_name(nodes, edges).agg(*aggregates).first()
    )
    modularity = 1 - (cut_weight or 0) / total - sum_squares / total**2 if total else 0
    return _Level(
        nodes, edges, HotKeys(edges, "source", broadcast=False), total, modularity
    )


def _merge(members: DataFrame, level: _Level, temp_dir: str) -> _Level:
    cut_edges = relabel(level.edges, members.select("node", "community"), level.hubs)
    edges = cut_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    return _store_level(
        _community_volumes(members).toDF("node", "strength"), edges, temp_dir
    )


def _optimize_modularity(
    members: DataFrame, level: _Level, tolerance: float, temp_dir: str
) -> DataFrame:
    """Move nodes until the remaining moves would add at most ``tolerance`` to modularity.

    An iteration that does not improve modularity is rolled back and retried with half as many
    nodes. The node with the highest gain always moves. Moving it alone always improves modularity,
    which guarantees termination.
    """
    move_fraction = _MOVE_FRACTION
    best_score = float("-inf")
    with _partition_edges(level) as edges:
        for iteration in count():
            candidates = materialize(_find_best_moves(members, edges, level), temp_dir)
            top_node_expr = max_by("node", struct("gain", "node"))
            score, *gain_stats = candidates.agg(
                F.sum("fit"), F.sum("gain"), top_node_expr
            ).first()
            if score > best_score:
                accepted, best_score, (remaining_gain, top_node) = (
                    candidates,
                    score,
                    gain_stats,
                )
                move_fraction = min(_MOVE_FRACTION, 2 * move_fraction)
            else:
                move_fraction /= 2
            if remaining_gain <= tolerance * level.total:
                return accepted.select("node", "strength", "community")
            is_sampled = (
                pmod(xxhash64("node", lit(iteration)), 2**40) < move_fraction * 2**40
            )
            can_move = is_sampled & ~col("waits") | (col("node") == top_node)
            should_move = (col("gain") > 0) & can_move
            community = when(should_move, col("best")).otherwise(col("community"))
            members = accepted.select("node", "strength", community.alias("community"))


@contextmanager
def _partition_edges(level: _Level) -> Iterator[DataFrame]:
    """Yield the edges from each ``node`` with its ``strength``, cached to avoid reshuffling.

    Edges are partitioned and sorted by ``target`` and the salt ``piece``; only hot keys are split.
    Each node gets a zero-weight self-loop, flagged ``stays``, that marks its current community.
    """
    edges = level.hubs.join(
        level.edges.withColumnRenamed("source", "node"), level.nodes, "node"
    )
    self_loops = level.nodes.selectExpr(
        "*", "node AS target", "0 AS weight", "true AS stays"
    )
    salt = pmod(xxhash64("node"), level.hubs.pieces("target")).cast("int")
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needed_partitions = (
        union_by_name(level.edges, level.nodes).count() // _EDGES_PER_TASK + 1
    )
    cached_edges = (
        union_by_name(edges.withColumn("stays", lit(False)), self_loops)
        .withColumn("piece", salt)
        .repartition(min(max_partitions, needed_partitions), "target", "piece")
        .sortWithinPartitions("target", "piece")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # The planner only knows a cache's partitioning once it is materialized.
        cached_edges.count()
        yield cached_edges
    finally:
        cached_edges.unpersist()


def _community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(F.sum("strength").alias("volume"))


def _find_best_moves(members: DataFrame, edges: DataFrame, level: _Level) -> DataFrame:
    """Return each node's current ``fit`` score, ``best`` community and ``gain`` from moving there.

    Up to a constant, the scores sum to modularity times the total strength. They are decimals so
    that the sum is order-independent. ``waits`` defers a singleton's move to a lower-volume
    community, so the two do not swap.
    """
    num_salts = level.hubs.pieces("node")
    salt = explode(sequence(lit(0), num_salts - 1)).alias("piece")
    targets = _join_community(members, _community_volumes(members)).select(
        col("node").alias("target"), salt, "community", "volume"
    )
    neighbours = edges.join(targets.hint("merge"), ["target", "piece"])
    # One shuffle by node serves both aggregations, but would send all of a hot key to one task.
    moves = _score_moves(neighbours.filter(num_salts == 1).repartition("node"), level)
    return (
        union_by_name(moves, _score_moves(neighbours.filter(num_salts > 1), level))
        if level.hubs.exist
        else moves
    )


def _score_moves(ties: DataFrame, level: _Level) -> DataFrame:
    candidates = ties.groupBy("node", "strength", "community").agg(
        F.sum("weight").alias("weight"),
        F.max("volume").alias("volume"),
        F.max("stays").alias("stays"),
    )
    strength = col("strength")
    is_current = col("stays")
    volume_without_node = col("volume") - when(is_current, strength).otherwise(0)
    score = (col("weight") - strength * (volume_without_node / level.total)).cast(
        "decimal(28,12)"
    )
    best_moves = candidates.groupBy("node", "strength").agg(
        F.max(when(is_current, col("community"))).alias("current"),
        F.max(struct(score.alias("fit"), is_current, "volume", "community")).alias(
            "best"
        ),
        F.max(when(is_current, score)).alias("fit"),
        F.max(when(is_current, col("volume"))).alias("volume"),
    )
    return best_moves.selectExpr(
        "node",
        "strength",
        "current AS community",
        "fit",
        "best.community AS best",
        f"if(best.fit - fit > {_MIN_GAIN} * strength, best.fit - fit, 0) AS gain",
        "volume = strength AND (best.volume, best.community) < (volume, current) AS waits",
    )
