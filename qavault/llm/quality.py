"""Text quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The follow-the-regularised-leader update is from McMahan et al., KDD 2013.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from qavault.llm.batches import iter_slices
from qavault.llm.ngram_features import ngram_features
from qavault.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    fit_in_task,
    sigmoid,
    training_sample,
    with_scores,
)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for feature hashing, FTRL learning rate and regularisation, and epochs."""

    bits: int = 20
    longest_ngram: int = 2
    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.01
    passes: int = 5


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: QualitySettings
    ) -> "QualityModel":
        bias_idx = 2**settings.bits
        examples = [
            (np.append(columns, np.int32(bias_idx)), np.append(values, np.float32(1)))
            for batch_slice in iter_slices(texts)
            for columns, values in _extract_features(
                texts[batch_slice], settings
            ).rows()
        ]
        optimizer = FtrlOptimizer(bias_idx + 1, settings)
        rng = np.random.default_rng(0)
        for _ in range(settings.passes):
            for i in rng.permutation(len(examples)):
                optimizer.learn(*examples[i], labels[i])
        weights = optimizer.weights(slice(None))
        return cls(
            settings, weights[:bias_idx].astype(np.float32), float(weights[bias_idx])
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _extract_features(texts, self.settings).dot(self.weights) + self.intercept
        )


def _extract_features(texts: pa.Array, settings: QualitySettings):
    return ngram_features(texts, settings.bits, settings.longest_ngram)


class FtrlOptimizer:
    """Online logistic regression whose weights minimise the regularised cumulative loss.

    The minimum has a closed form using two accumulators per feature, so each example updates only
    its own features. L1 regularisation keeps features with little evidence at exactly 0 weight.
    """

    def __init__(self, size: int, settings: QualitySettings):
        self._settings = settings
        self._gradients = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, columns: np.ndarray | slice) -> np.ndarray:
        config = self._settings
        gradient_sum = self._gradients[columns]
        denominator = (
            config.beta + np.sqrt(self._squares[columns])
        ) / config.alpha + config.l2
        return (
            np.clip(gradient_sum, -config.l1, config.l1) - gradient_sum
        ) / denominator

    def learn(self, columns: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(columns)
        old_sum_squares = self._squares[columns]
        gradient = (sigmoid(weights @ values) - label) * values
        new_sum_squares = self._squares[columns] = old_sum_squares + gradient**2
        sigma = (
            np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)
        ) / self._settings.alpha
        self._gradients[columns] += gradient - sigma * weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit a text-only quality model to ``labels``, as returned by :func:`select_training_labels`.

    Training uses at most ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``.
    If there are no labelled texts, the model scores every text 0.5.
    """
    sample = training_sample(docs, labels, max_rows, max_bytes)
    return fit_in_task(sample, partial(QualityModel.fit, settings=settings))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) to every row of ``docs``.

    The score is the probability of good quality. A null or empty text has no n-grams, so its
    score depends only on the intercept. Identical texts get identical scores.
    """
    scored = with_scores(docs, model)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
