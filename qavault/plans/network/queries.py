"""Entry points that run the network analyses on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from qavault.plans.network import posts, users
from qavault.sources.tables import SiteTables


def post_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the post link graph."""
    site = SiteTables(spark, data_dir)
    return posts.post_link_components(site.post_links, site.posts)


def post_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked post's PageRank; the highest ranks indicate canonical posts."""
    site = SiteTables(spark, data_dir)
    return posts.post_link_rank(site.post_links, site.posts)


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate post to the root of its duplicate chain."""
    site = SiteTables(spark, data_dir)
    return posts.duplicate_roots(site.post_links, site.posts)


def nearest_solved_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the post with an accepted answer that is the fewest hops from each unsolved post."""
    site = SiteTables(spark, data_dir)
    return posts.nearest_solved_post(site.post_links, site.posts)


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly answer and comment on each other's posts."""
    site = SiteTables(spark, data_dir)
    return users.user_communities(site.users, site.posts, site.comments)
