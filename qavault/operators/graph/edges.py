"""Helpers for transforming edge lists."""

from pyspark.sql import DataFrame

from qavault.operators.skew import HotKeys


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    attribute_cols = edges.drop("source", "target").columns
    return edges.unionByName(
        edges.selectExpr("target AS source", "source AS target", *attribute_cols)
    )


def relabel(edges: DataFrame, labels: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Map both endpoints of each edge through a (node, label) DataFrame and drop self-loops."""
    for endpoint in ("source", "target"):
        joined = hot_keys.join(edges, labels.toDF(endpoint, "label"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges.filter("source != target")
