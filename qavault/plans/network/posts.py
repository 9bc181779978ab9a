"""Post link graph analyses: connected components, PageRank, duplicate roots and shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from qavault.functions.numbers import zero_if_null
from qavault.model.exports import DUPLICATE_LINK
from qavault.operators.graph.components import connected_components
from qavault.operators.graph.pagerank import pagerank
from qavault.operators.graph.paths import chain_ends, nearest_goals
from qavault.operators.skew import join_parent


def build_post_edges(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Build distinct directed edges between existing posts, excluding self-loops.

    As in the vault, a null endpoint is treated as 0.
    """
    endpoints = (
        zero_if_null("postid").alias("source"),
        zero_if_null("relatedpostid").alias("target"),
    )
    edges = links.select(*endpoints).filter("source != target").distinct()
    for endpoint in ("target", "source"):
        edges = join_parent(
            edges, posts.select(col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges.select("source", "target")


def post_link_components(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each linked post's weakly connected component, labeled by its smallest post id."""
    components = connected_components(build_post_edges(links, posts))
    return components.toDF("post_id", "component_id", "component_size")


def post_link_rank(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each linked post's in-degree and PageRank. Ranks are normalized to a mean of 1."""
    return pagerank(build_post_edges(links, posts)).toDF(
        "post_id", "in_links", "link_rank"
    )


def duplicate_roots(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Resolve each post marked as a duplicate to the root of its duplicate chain.

    A post with several duplicate targets uses the smallest id. A chain with a cycle has no root.
    """
    duplicate_edges = build_post_edges(
        links.filter(col("linktypeid") == DUPLICATE_LINK), posts
    )
    parent_edges = duplicate_edges.groupBy("source").agg(
        F.min("target").alias("target")
    )
    return chain_ends(parent_edges).toDF("post_id", "duplicate_of", "root_id", "hops")


def nearest_solved_post(links: DataFrame, posts: DataFrame) -> DataFrame:
    """Find the nearest reachable post with an accepted answer for each unsolved post."""
    solved = posts.filter("acceptedanswerid != 0").select("id")
    return nearest_goals(build_post_edges(links, posts), solved).toDF(
        "post_id", "hops", "solved_post_id"
    )
