"""Train/test splits and feature vectors for the question models."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from qavault.errors import ConvergenceError
from qavault.functions.dates import moment
from qavault.runtime import materialize, temporary_path

# Models are trained on rows created before this date and score rows created on or after it.
CUTOFF = datetime(2023, 1, 1)

HASH_BUCKETS = 2**12
# Training stops when the relative improvement in loss falls below this tolerance. The iteration
# limit only guards against non-convergence, and reaching it is an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000


def split_by_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split into rows created before ``cutoff`` and on or after it, dropping null dates."""
    is_before_cutoff = col("creationdate") < moment(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def with_features(
    df: DataFrame,
    numeric_features: Mapping[str, Column],
    tokens: Column,
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Add a ``features`` vector of ``numeric_features`` (nulls become 0) and hashed ``tokens``.

    Feature hashing needs no vocabulary, so the model size is independent of the data.
    """
    input_cols = {
        f"feature_{name}": coalesce(column.cast("double"), lit(0.0))
        for name, column in numeric_features.items()
    }
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=num_buckets
    )
    assembler = VectorAssembler(inputCols=[*input_cols, "hashed"], outputCol="features")
    prepared = df.withColumns({**input_cols, "tokens": tokens})
    # Override the assembler's metadata, which names every bucket and would be sent to every task.
    features = col("features").alias("features", metadata={"hashed": True})
    return assembler.transform(hashing_tf.transform(prepared)).select(
        *df.columns, features
    )


def fit_ridge(
    estimator: Estimator, train_df: DataFrame, label: Column, l2_penalty: float
) -> Model | None:
    """Fit a linear ``estimator`` with L2 regularization, or return None if ``train_df`` is empty.

    ``l2_penalty`` is relative to the summed loss, so its effect shrinks as the data grows. Features
    are not standardized, so rare tokens are regularized most. The training data is materialized
    first to avoid recomputing features if an executor is lost.
    """
    with temporary_path(train_df.sparkSession, "examples") as temp_dir:
        materialized = materialize(
            train_df.select("features", label.alias("label")), temp_dir
        )
        num_examples = materialized.count()
        if not num_examples:
            return None
        estimator.setParams(regParam=l2_penalty / num_examples, standardization=False)
        model = estimator.setParams(tol=TOLERANCE, maxIter=MAX_ITERATIONS).fit(
            materialized
        )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the model has not settled after {MAX_ITERATIONS} iterations"
        )
    return model
