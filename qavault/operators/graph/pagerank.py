"""PageRank with a guaranteed per-node error bound.

Teleportation and the rank of dangling nodes are both distributed uniformly, so ranks are
proportional to the solution of ``x = 1 + Mx``, where ``M`` is the damped transition matrix. That
solution is the series ``1 + M1 + MM1 + ...``, which needs no global sum per iteration, and whose
later terms involve only the few nodes reachable by long paths.

The series is summed in blocks of :data:`BLOCK_SIZE` terms. Rank that is trapped in short cycles
decays by exactly ``damping ** BLOCK_SIZE`` per block, so the tail of the series is extrapolated
from the last block (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003). If
the residual of that estimate is at most ``e`` at every node, the relative error of every value is
at most ``e``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from qavault.operators.relational import union_by_name
from qavault.operators.skew import HotKeys
from qavault.runtime import materialize, temporary_path

BLOCK_SIZE = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the ``in_degree`` and ``rank`` of each ``node`` in ``edges``, which must be distinct.

    Ranks are normalized to mean 1, and each has a relative error of at most ``tolerance``.
    """
    decay = damping**BLOCK_SIZE
    # Scaling to mean 1 can double the error.
    allowed_residual = tolerance / (2 + tolerance)
    with temporary_path(edges.sparkSession, "pagerank") as temp_dir:
        edges = materialize(edges, temp_dir)
        endpoints = union_by_name(
            *(
                edges.select(col(name).alias("node"), name)
                for name in ("source", "target")
            )
        )
        degrees = (
            count("source").alias("out_degree"),
            count("target").alias("in_degree"),
        )
        nodes = materialize(endpoints.groupBy("node").agg(*degrees), temp_dir)
        hot_keys = HotKeys(edges, "source")
        transitions = hot_keys.join(
            edges, nodes.withColumnRenamed("node", "source"), "source"
        ).select("source", "target", (lit(damping) / col("out_degree")).alias("share"))
        transitions = materialize(transitions, temp_dir)

        # By Horner's rule, gain becomes the sum of the first block's terms. The residual starts
        # as the first term after them.
        ones = nodes.selectExpr("node", "1d AS gain", "0d AS residual")
        block = nodes.selectExpr("node", "0d AS gain", "1d AS residual")
        for _ in range(BLOCK_SIZE):
            block = _propagate(block, transitions, hot_keys, ones)
        block = block.withColumn("residual", (col("residual") - decay) / (1 - decay))

        blocks = []
        while True:
            block = materialize(block, temp_dir)
            blocks.append(block)
            if block.filter(F.abs("residual") > allowed_residual).isEmpty():
                break
            if len(blocks) == 2:
                # Prune edges: only nodes reachable by long paths remain, and no others reappear.
                active_nodes = block.selectExpr("node AS source")
                transitions = materialize(
                    hot_keys.join(transitions, active_nodes, "source", "left_semi"),
                    temp_dir,
                )
            for _ in range(BLOCK_SIZE):
                block = _propagate(block, transitions, hot_keys)

        series_tail = block.withColumn("gain", col("gain") * decay / (1 - decay))
        aggregates = (
            F.max("in_degree").alias("in_degree"),
            F.sum("gain").alias("rank"),
        )
        ranks = materialize(
            union_by_name(nodes, *blocks, series_tail).groupBy("node").agg(*aggregates)
        )
    return ranks.withColumn("rank", col("rank") / ranks.agg(avg("rank")).scalar())


def _propagate(
    block: DataFrame, transitions: DataFrame, hot_keys: HotKeys, *extra_dfs: DataFrame
) -> DataFrame:
    """Multiply ``gain`` and ``residual`` by ``M``, and add any values from ``extra_dfs``."""
    contributions = hot_keys.join(
        transitions, block.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "target AS node", "gain * share AS gain", "residual * share AS residual"
    )
    aggregates = (F.sum("gain").alias("gain"), F.sum("residual").alias("residual"))
    return union_by_name(contributions, *extra_dfs).groupBy("node").agg(*aggregates)
