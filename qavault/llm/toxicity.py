"""Toxicity detection with a convolutional classifier and per-language thresholds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from qavault.llm.text_cnn import CnnSettings, TextCnn
from qavault.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    fit_in_task,
    training_sample,
    with_scores,
)
from qavault.operators.skew import join_parent
from qavault.runtime import materialize

NEUTRAL_THRESHOLD = 0.5
# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 64


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: CnnSettings = CnnSettings(),
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> TextCnn:
    """Fit a text-only toxicity classifier on ``labels`` from :func:`select_training_labels`.

    Training uses at most ``max_rows`` distinct, untruncated texts, up to ``max_bytes`` in total.
    With no labelled texts, the model classifies nothing as toxic.
    """
    sample = training_sample(docs, labels, max_rows, max_bytes)
    return fit_in_task(sample, partial(TextCnn.fit, settings=settings))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5) to every row of ``docs``.

    The score is the toxicity probability of the full text. A null or empty text gets the same score
    as one with only out-of-vocabulary words. Identical texts get identical scores.
    """
    scored = with_scores(docs, model)
    return scored.withColumn(
        "predicted", (col("score") >= NEUTRAL_THRESHOLD).cast("int")
    )


def language_thresholds(
    scores: DataFrame, labels: DataFrame, penalty: float = 4
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimises errors on all its labelled documents.

    ``scores`` has ``doc_id``, ``lang`` and ``score``. The model is less confident in languages with
    little training data, so one threshold does not suit all. ``penalty`` times the distance from
    0.5 is added to the error count as regularisation, so a few labels shift a threshold only slightly.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    # Deduplicate so that each document counts once, which also avoids skew on the join key.
    labelled = (
        scores.select("doc_id", "lang", score_bin).distinct().join(labels, "doc_id")
    )
    histogram = labelled.groupBy("lang", "step", "label").count()
    candidates = histogram.withColumn(
        "option", explode(lit(list(range(1, THRESHOLD_STEPS))))
    )
    is_misclassified = (col("step") >= col("option")) != (col("label") == 1)
    errors = F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors")
    threshold = (col("option") / THRESHOLD_STEPS).alias("threshold")
    error_counts = candidates.groupBy("lang", threshold).agg(errors)
    cost = col("errors") + penalty * F.abs(col("threshold") - NEUTRAL_THRESHOLD)
    best_threshold = min_by("threshold", struct(cost, "threshold")).alias("threshold")
    return materialize(error_counts.groupBy("lang").agg(best_threshold))


def apply_thresholds(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` and a ``rejected`` flag to ``scores``.

    A null ``lang`` is treated as its own language. Languages with no labels default to 0.5.
    """
    join_key = xxhash64("lang").alias("language")
    rows = scores.select(join_key, struct("*").alias("row"))
    joined = join_parent(
        rows, thresholds.select(join_key, "threshold"), "language", "left"
    )
    threshold = coalesce("threshold", lit(NEUTRAL_THRESHOLD))
    row = col("row").withField("threshold", threshold)
    row = row.withField("rejected", col("row.score") >= threshold)
    return joined.select(row.alias("row")).select("row.*")
