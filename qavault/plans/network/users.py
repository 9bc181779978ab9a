"""Community detection on the user interaction graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from qavault.operators.graph.communities import communities
from qavault.operators.graph.edges import symmetrize_edges
from qavault.operators.relational import union_by_name
from qavault.operators.skew import HotKeys
from qavault.plans.selections import answers
from qavault.runtime import materialize


def build_interaction_edges(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Build one edge per pair of existing users, weighted by responses to each other's posts."""
    responses = union_by_name(
        answers(posts).selectExpr("parentid AS id", "owneruserid AS userid"),
        comments.filter("postid != 0").selectExpr("postid AS id", "userid"),
    )
    edges = (
        HotKeys(responses, "id", broadcast=False)
        .join(responses, posts.select("id", "owneruserid"), "id")
        .filter("userid != 0 AND owneruserid != 0 AND userid != owneruserid")
        .groupBy(
            least("userid", "owneruserid").alias("source"),
            greatest("userid", "owneruserid").alias("target"),
        )
        .agg(count("*").alias("weight"))
    )
    authors = union_by_name(responses, posts.selectExpr("owneruserid AS userid"))
    hot_keys = HotKeys(authors, "userid", broadcast=False)
    for endpoint in ("target", "source"):
        edges = hot_keys.join(
            edges, users.select(col("id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def user_communities(
    users: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Assign a community to each user who has responded to another user or received a response.

    Each community is labeled by its smallest user id. ``inside_share`` measures membership
    strength as the fraction of the user's ``interaction_count`` that is within their community.
    """
    edges = materialize(build_interaction_edges(users, posts, comments))
    members = communities(edges)
    labels = members.groupBy("community").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    hot_keys = HotKeys(symmetrize_edges(edges), "source", broadcast=False)
    labeled_edges = hot_keys.join(
        symmetrize_edges(edges), members.toDF("source", "community"), "source"
    )
    labeled_edges = hot_keys.join(
        labeled_edges, members.toDF("target", "other"), "target"
    )
    internal_weight = when(col("other") == col("community"), col("weight")).otherwise(0)
    user_stats = labeled_edges.groupBy(col("source").alias("user_id"), "community").agg(
        F.sum("weight").alias("interaction_count"),
        (F.sum(internal_weight) / F.sum("weight")).alias("inside_share"),
    )
    labeled_users = HotKeys(members, "community", broadcast=False).join(
        user_stats, labels, "community"
    )
    return labeled_users.select(
        "user_id", "community_id", "community_size", "interaction_count", "inside_share"
    )
