"""Predict a question's log view count from its age, tags and engagement."""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, log1p, signum

from qavault.functions.dates import duration_to_micros, micros_between, moment
from qavault.plans.learning.features import fit_ridge, with_features
from qavault.plans.selections import post_tag_names

L2_PENALTY = 20


def expected_views(
    train_df: DataFrame, test_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Fit on ``train_df`` and return the actual and predicted ``log_views`` for ``test_df``.

    Far fewer views than predicted indicate an overlooked question. ``as_of`` is when the view
    counts were recorded. Questions with a null or negative view count are excluded.
    """
    train_features = _featurize(train_df, as_of)
    test_df = _featurize(test_df, as_of)
    model = fit_ridge(
        LinearRegression(solver="l-bfgs"), train_features, col("log_views"), L2_PENALTY
    )
    predictions = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", lit(0.0))
    )
    return predictions.selectExpr(
        "id AS post_id", "log_views", "prediction AS predicted_log_views"
    )


def _featurize(questions: DataFrame, as_of: datetime) -> DataFrame:
    def signed_log(name: str) -> Column:
        return signum(name) * log1p(F.abs(col(name).cast("double")))

    age_days = micros_between("creationdate", moment(as_of)) / duration_to_micros(
        timedelta(days=1)
    )
    engagement_columns = ("score", "answercount", "commentcount", "favoritecount")
    numeric_features = {name: signed_log(name) for name in engagement_columns} | {
        "age": log1p(greatest(age_days, lit(0.0))),
        "solved": col("acceptedanswerid") != 0,
        "closed": isnotnull("closeddate"),
    }
    labeled_df = questions.filter("viewcount >= 0").withColumn(
        "log_views", log1p("viewcount")
    )
    return with_features(labeled_df, numeric_features, post_tag_names())
