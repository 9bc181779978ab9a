"""SQL and database access examples, each run on a new vault loaded from Parquet tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import ANSWER
from qavault.model.site import (
    BADGE_FEED,
    FEEDS,
    HUB_BADGE,
    HUB_USER,
    LINK_USER_BADGE,
    POST_FEED,
    USER_FEED,
    VAULT_TABLES,
)
from qavault.plans.access import sql
from qavault.plans.loading.refresh import build_scratch_vault
from qavault.sources.tables import SiteTables

HIGH_SCORING_POSTS_PER_USER = """
SELECT user_business_key, displayname, post_count, total_score
FROM (SELECT user_hk, count(*) AS post_count, sum(score) AS total_score
      FROM sat_post JOIN link_post_user USING (post_hk)
      WHERE posttypeid = :post_type AND score >= :min_score
      GROUP BY user_hk)
JOIN hub_user USING (user_hk)
JOIN sat_user USING (user_hk)
"""

# Salt the join key for hot posts, which have more than one partition's share of the votes. There
# are fewer hot posts than partitions, so the list is safe to broadcast.
POSTS_OF_RAW_VOTES = """
WITH busy AS (
    SELECT sha256(CAST(postid AS STRING)) AS busy_hk,
           ceil(votes * :partitions / (SELECT count(*) FROM raw_votes)) AS pieces
    FROM (SELECT postid, count(*) AS votes FROM raw_votes GROUP BY postid)
    WHERE votes * :partitions > (SELECT count(*) FROM raw_votes)
),
votes AS (
    SELECT /*+ BROADCAST(busy) */
           vote_id, post_hk, pmod(xxhash64(vote_id), coalesce(pieces, 1)) AS piece
    FROM (SELECT id AS vote_id, sha256(CAST(postid AS STRING)) AS post_hk FROM raw_votes)
    LEFT JOIN busy ON post_hk <=> busy_hk
),
posts AS (
    SELECT /*+ BROADCAST(busy) */
           post_hk, post_business_key, explode(sequence(0, coalesce(pieces, 1) - 1)) AS piece
    FROM hub_post LEFT JOIN busy ON post_hk <=> busy_hk
)
SELECT vote_id, lower(hex(post_hk)) AS post_hk, post_business_key
FROM votes LEFT JOIN posts USING (post_hk, piece)
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, post_type: int = ANSWER, min_score: int = 5
) -> DataFrame:
    """Aggregate each user's high-scoring posts of one type using a parameterized query."""
    vault = build_scratch_vault(spark, data_dir, USER_FEED, POST_FEED).snapshot()
    parameters = {"post_type": post_type, "min_score": min_score}
    return sql.execute(vault, HIGH_SCORING_POSTS_PER_USER, parameters).rows


def sql_hash_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw vote's post in the hub using a hash key computed in SQL."""
    vault = build_scratch_vault(spark, data_dir, POST_FEED.hub_only()).snapshot()
    SiteTables(spark, data_dir).votes.createOrReplaceTempView("raw_votes")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sql.select(vault, POSTS_OF_RAW_VOTES, {"partitions": num_partitions})
