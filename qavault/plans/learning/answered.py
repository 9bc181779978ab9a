"""Predict the probability that a question is answered, using features known at posting time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, log1p, size, weekday

from qavault.functions.keys import null_if_zero
from qavault.operators.relational import union_by_name
from qavault.plans.learning.features import fit_ridge, with_features
from qavault.plans.selections import post_tag_names

L2_PENALTY = 15


def train_answer_model(questions: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to questions with a boolean ``answered`` label."""
    # Laplace smoothing: one blank question per class keeps the fit well-defined on any data.
    pseudo_examples = questions.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS answered"
    )
    train_df = _featurize(union_by_name(questions, pseudo_examples))
    return fit_ridge(
        LogisticRegression(), train_df, col("answered").cast("double"), L2_PENALTY
    )


def score_questions(model: LogisticRegressionModel, questions: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of an answer to ``questions``."""
    scored = model.transform(_featurize(questions))
    return scored.select(
        *questions.columns, vector_to_array("probability")[1].alias("probability")
    )


def _featurize(questions: DataFrame) -> DataFrame:
    title, body = col("title"), col("body")
    numeric_features = {
        "title_length": log1p(length(title)),
        "body_length": log1p(length(body)),
        "lacks_body": body.isNull(),
        "title_asks": title.contains("?"),
        "body_asks": body.contains("?"),
        "shows_code": body.contains("<code"),
        "has_link": body.contains("<a "),
        "tag_count": size(post_tag_names()),
        "lacks_owner": null_if_zero("owneruserid").isNull(),
        "on_weekend": weekday("creationdate") >= 5,
    }
    return with_features(questions, numeric_features, post_tag_names())
