"""Path traversal by pointer jumping. Each iteration doubles the distance covered along a chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from qavault.functions.numbers import zero_if_null, wide
from qavault.operators.relational import union_by_name
from qavault.operators.skew import HotKeys, join_parent
from qavault.runtime import materialize, temporary_path


def chain_ends(edges: DataFrame) -> DataFrame:
    """Return the ``end`` of each source's chain and the ``hops`` to it. Sources must be unique.

    The end is the first node with no outgoing edge. Both are null if the chain enters a cycle.
    """
    with temporary_path(edges.sparkSession, "chains") as temp_dir:
        initial = edges.selectExpr(
            "source", "target", "target AS end", "1L AS hops", "false AS done"
        )
        chains = materialize(initial, temp_dir)
        # Each iteration resolves at least the pending node nearest the end of every acyclic chain.
        pending_count, made_progress = chains.count(), True
        while pending_count and made_progress:
            successors = chains.select(
                col("source").alias("end"), struct("*").alias("next")
            )
            joined = join_parent(chains.filter("NOT done"), successors, "end", "left")
            extended = joined.select(
                "source",
                "target",
                coalesce("next.end", "end").alias("end"),
                (col("hops") + zero_if_null("next.hops")).alias("hops"),
                coalesce("next.done", lit(True)).alias("done"),
            )
            chains = materialize(
                union_by_name(chains.filter("done"), extended), temp_dir
            )
            remaining_count = chains.filter("NOT done").count()
            made_progress, pending_count = (
                remaining_count < pending_count,
                remaining_count,
            )
        result_cols = (
            when(col("done"), col(name)).alias(name) for name in ("end", "hops")
        )
        return materialize(chains.select("source", "target", *result_cols))


def nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` and ``hops`` to it for each non-goal ``node`` that reaches one.

    ``goals`` is a single-column DataFrame of distinct ids. Ties are broken by the smallest goal id.
    """
    flagged_edges = edges.join(goals.toDF("source"), "source", "left_anti").join(
        goals.toDF("target").withColumn("arrived", lit(True)), "target", "left"
    )
    routes = flagged_edges.selectExpr(
        "source", "target", "1L AS hops", "arrived IS NOT NULL AS arrived"
    )
    # Any new or improved route to a goal changes one of the last three metrics.
    is_complete = col("arrived")
    convergence_metrics = (
        count_if(~is_complete),
        count_if(is_complete),
        F.sum(when(is_complete, wide("hops"))),
        F.sum(when(is_complete, wide("target"))),
    )
    with temporary_path(edges.sparkSession, "routes") as temp_dir:
        previous_state = None
        while True:
            routes = materialize(routes, temp_dir)
            open_count, *state = routes.agg(*convergence_metrics).first()
            if not open_count or state == previous_state:
                break
            routes, previous_state = _relax_routes(routes), state
        best_routes = (
            routes.filter(is_complete)
            .groupBy("source")
            .agg(F.min(_route_struct()).alias("best"))
        )
        return materialize(
            best_routes.select("source", "best.*").toDF("node", "hops", "goal")
        )


def _route_struct() -> Column:
    return struct("hops", "target")


def _relax_routes(routes: DataFrame) -> DataFrame:
    """Run one Bellman-Ford iteration with path compression, without ever enlarging the graph.

    A route is complete (``arrived``) if its target is a goal, and open otherwise. Each open route
    is first extended by its target's best complete route. If the target has at most one open route
    that does not return to the source, it is then bypassed: the route continues along that one, or
    ends if there is none. Open routes that cannot improve on their source's best are pruned.
    """
    is_open = ~col("arrived")
    source = col("source")
    summary = struct(
        F.min(when(~is_open, _route_struct())).alias("best"),
        count_if(is_open).alias("ways"),
        F.min(when(is_open, _route_struct())).alias("first"),
        F.max(when(is_open, _route_struct())).alias("last"),
    )
    node_summaries = routes.groupBy("source").agg(summary)
    open_routes = routes.filter(is_open)
    with_source_summary = join_parent(
        open_routes, node_summaries.toDF("source", "here"), "source"
    )
    viable_routes = with_source_summary.filter(
        "here.best IS NULL OR hops < here.best.hops"
    )
    with_target_summary = HotKeys(open_routes, "target").join(
        viable_routes, node_summaries.toDF("target", "there"), "target"
    )
    target_routes = array_distinct(array("there.first", "there.last"))
    forward_routes = F.filter(target_routes, lambda route: route["target"] != source)
    can_bypass = (col("there.ways") <= 2) & (size(forward_routes) <= 1)
    noop_step = struct(lit(0).cast("bigint").alias("hops"), "target")
    steps = array(
        "there.best", when(can_bypass, get(forward_routes, 0)).otherwise(noop_step)
    )
    extended = (
        with_target_summary.select(
            "source", "hops", posexplode(steps).alias("position", "step")
        )
        .filter("step IS NOT NULL")
        .selectExpr(
            "source",
            "step.target",
            "hops + step.hops AS hops",
            "position = 0 AS arrived",
        )
    )
    candidates = union_by_name(routes.filter("arrived"), extended)
    # Keep the shortest complete route per source and the shortest open route per (source, target).
    shortest = candidates.groupBy(
        "source", "arrived", when(is_open, col("target"))
    ).agg(F.min(_route_struct()).alias("way"))
    return shortest.select("source", "way.target", "way.hops", "arrived")
