"""Train and apply models on a directory of Parquet tables.

Models are trained on posts created before ``cutoff``; later posts are held out for evaluation.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import EXPORT_DATE
from qavault.plans.learning import segments, tag_suggestions
from qavault.plans.learning.answered import score_questions, train_answer_model
from qavault.plans.learning.features import CUTOFF, split_by_cutoff
from qavault.plans.learning.tag_recommendations import (
    count_answers_by_user_tag,
    recommend_tags,
)
from qavault.plans.learning.views import expected_views
from qavault.plans.selections import questions, with_answered
from qavault.runtime import new_scratch_path
from qavault.sources.tables import SiteTables


def predict_answered(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return the predicted answer probability and actual outcome for each held-out question.

    The model is saved to ``model_path``, which must not exist yet. It defaults to a new path in
    the shared scratch directory.
    """
    posts = SiteTables(spark, data_dir).posts
    train_df, test_df = split_by_cutoff(with_answered(questions(posts), posts), cutoff)
    model = train_answer_model(train_df)
    model.save(model_path or new_scratch_path(spark, "answer-model"))
    return score_questions(model, test_df).selectExpr(
        "id AS post_id", "answered", "probability"
    )


def predict_views(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual and predicted log view counts for each held-out question."""
    train_df, test_df = split_by_cutoff(
        questions(SiteTables(spark, data_dir).posts), cutoff
    )
    return expected_views(train_df, test_df, EXPORT_DATE)


def suggest_tags(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Suggest three tags for each held-out question based on its text."""
    train_df, test_df = split_by_cutoff(
        questions(SiteTables(spark, data_dir).posts), cutoff
    )
    return tag_suggestions.suggest_tags(train_df, test_df)


def recommend_tags_to_answerers(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five new tags to each answerer, related to the tags they have answered in."""
    posts = SiteTables(spark, data_dir).posts
    train_df, _ = split_by_cutoff(posts, cutoff)
    return recommend_tags(count_answers_by_user_tag(train_df, posts), train_df)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four activity segments and return each user's counts and segment."""
    site = SiteTables(spark, data_dir)
    counts = segments.count_user_activity(
        site.users, site.posts, site.comments, site.badges
    )
    return segments.segment_users(counts)
