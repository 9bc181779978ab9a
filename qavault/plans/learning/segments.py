"""Segment users with k-means clustering on log-transformed activity counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    lit,
    log1p,
)

from qavault.model.exports import ANSWER, QUESTION
from qavault.operators.relational import union_by_name
from qavault.runtime import parallel_map, materialize, temporary_path

COUNT_COLUMNS = ("question_count", "answer_count", "comment_count", "badge_count")

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def count_user_activity(
    users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame
) -> DataFrame:
    """Return the activity counts in :data:`COUNT_COLUMNS` for every ``user_id``."""
    contributions = union_by_name(
        posts.selectExpr("owneruserid AS user_id", "posttypeid"),
        comments.selectExpr("userid AS user_id", "true AS comment"),
        badges.selectExpr("userid AS user_id", "true AS badge"),
    )
    counts = (
        contributions.filter("user_id != 0")
        .groupBy("user_id")
        .agg(
            count_if(col("posttypeid") == QUESTION).alias("question_count"),
            count_if(col("posttypeid") == ANSWER).alias("answer_count"),
            count("comment").alias("comment_count"),
            count("badge").alias("badge_count"),
        )
    )
    return users.selectExpr("id AS user_id").join(counts, "user_id", "left").fillna(0)


def segment_users(counts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a ``segment`` to :func:`count_user_activity` output, numbered from 0 (least active)."""
    spark = counts.sparkSession
    counts = materialize(counts)
    with temporary_path(spark, "segments") as temp_dir:
        # Many users have identical counts, so fit on distinct points weighted by number of users.
        distinct_counts = (
            counts.groupBy(*COUNT_COLUMNS)
            .agg(count("*").alias("users"))
            .orderBy(*COUNT_COLUMNS)
        )
        points = _with_log_features(materialize(distinct_counts, temp_dir))
        if points.count() < 2:
            return counts.withColumn("segment", lit(0))

        def fit_kmeans(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_segments, weightCol="users", seed=seed, maxIter=100, tol=1e-3
            )
            return kmeans.fit(points)

        model = min(
            parallel_map(spark, fit_kmeans, SEEDS), key=lambda m: m.summary.trainingCost
        )
        activity_level = F.sum(sum(map(log1p, COUNT_COLUMNS)) * col("users")) / F.sum(
            "users"
        )
        clusters = (
            model.transform(points)
            .groupBy("prediction")
            .agg(activity_level.alias("level"))
            .collect()
        )
    sorted_cluster_ids = [
        row.prediction for row in sorted(clusters, key=lambda row: row.level)
    ]
    segment = (array_position(lit(sorted_cluster_ids), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(_with_log_features(counts)).select(
        *counts.columns, segment.alias("segment")
    )


def _with_log_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(array(*map(log1p, COUNT_COLUMNS)))
    )
