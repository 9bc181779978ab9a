"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a nearby leader and contracts the graph to those leaders.
The graph shrinks by a constant factor regardless of topology, so the iteration count is
logarithmic in its size and each iteration is cheaper than the last. Label propagation would need
one iteration per edge of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit, min_by, xxhash64

from qavault.operators.graph.edges import symmetrize_edges, relabel
from qavault.operators.skew import HotKeys, join_parent
from qavault.runtime import materialize, temporary_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component`` (smallest node id) and ``size``."""
    with temporary_path(edges.sparkSession, "components") as temp_dir:
        edges, levels = materialize(edges, temp_dir), []
        while not levels or not edges.isEmpty():
            hot_keys = HotKeys(symmetrize_edges(edges), "target")
            leaders = materialize(
                _elect_leaders(symmetrize_edges(edges), hot_keys, seed=len(levels)),
                temp_dir,
            )
            levels.append(leaders)
            sorted_endpoints = (
                "least(source, target) AS source",
                "greatest(source, target) AS target",
            )
            contracted = (
                relabel(edges, leaders, hot_keys)
                .selectExpr(*sorted_endpoints)
                .distinct()
            )
            edges = materialize(contracted, temp_dir)

        # Resolve labels from the coarsest level down. A leader missing from the next level had no
        # edges left.
        labels = levels.pop()
        for leaders in reversed(levels):
            joined = join_parent(
                leaders, labels.toDF("leader", "final"), "leader", "left"
            )
            labels = joined.select("node", coalesce("final", "leader").alias("leader"))
        labels = materialize(labels)
    aggregates = (F.min("node").alias("component"), count("*").alias("size"))
    return join_parent(
        labels, labels.groupBy("leader").agg(*aggregates), "leader"
    ).drop("leader")


def _elect_leaders(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Choose each node's leader: the node within two hops that has the lowest seeded hash."""

    def select_min_hash_candidate(df: DataFrame) -> DataFrame:
        min_candidate = min_by("candidate", xxhash64("candidate", lit(seed)))
        return df.groupBy("source").agg(min_candidate)

    adjacent = edges.select(
        "source", explode(array("source", "target")).alias("candidate")
    )
    one_hop_leaders = select_min_hash_candidate(adjacent).toDF("target", "candidate")
    return select_min_hash_candidate(
        hot_keys.join(edges, one_hop_leaders, "target")
    ).toDF("node", "leader")
