"""Tests for the quality and toxicity classifiers on held-out documents and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from qavault.llm import quality, queries, toxicity
from qavault.llm.quality import QualityModel, QualitySettings, FtrlOptimizer
from qavault.llm.tables import SCHEMAS, read_table
from qavault.llm.text_cnn import BLOCK_SIZE, CnnSettings, HashedWords, TextCnn
from qavault.llm.training import select_training_labels, training_sample
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import assert_rows

CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality, QualitySettings()),
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity, CnnSettings(steps=20)),
}


@pytest.mark.parametrize(
    "query, column, threshold, least",
    [
        (queries.quality_scores, "quality", 0.3, 0.95),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_per_class_recall_meets_minimum_on_held_out_fold(
    spark, large_dir, query, column, threshold, least
):
    rows = query(spark, large_dir).collect()
    labels = dict(
        read_table(spark, large_dir, "labels").select("doc_id", column).collect()
    )
    assert len(rows) == read_table(spark, large_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= least


def test_training_sample_is_bounded_deterministic_and_excludes_held_out_fold(spark):
    docs = documents(spark, [f"text {n:04}" for n in range(500)])
    labels = select_training_labels(
        docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), "toxic"
    )
    rows = sorted(
        training_sample(docs, labels, max_rows=100, max_bytes=10**6).collect()
    )
    ids = [int(row.text[-4:]) for row in rows]
    assert len(set(ids)) == 100 and [row.label for row in rows] == [n % 2 for n in ids]
    assert all(zlib.crc32(str(n).encode()) % 5 for n in ids)
    byte_limited_sample = training_sample(
        docs.repartition(5), labels, max_rows=100, max_bytes=95
    )
    assert sorted(byte_limited_sample.collect()) == rows[:10]


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_handles_edge_case_rows_and_missing_labels(spark, column):
    fit, score, settings = CLASSIFIERS[column]
    texts = [*EDGE_CASE_TEXTS, random_text(0, 100_000), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, score="clash", predicted=7, label=1, key=2)
    rows = [(n, n % 2, n % 2) for n in range(12)] + [
        (1, 0, 0),
        (20, None, None),
        (None, 1, 1),
    ]
    labels = select_training_labels(
        spark.createDataFrame(rows, SCHEMAS["labels"]), column
    )
    for model in (fit(docs, labels, settings), fit(docs, labels.limit(0), settings)):
        scored = score(docs, model).collect()
        assert len(scored) == len(texts) and all(0 <= row.score <= 1 for row in scored)
        distinct_texts = {text or "" for text in texts}
        assert len({(row.text or "", row.score) for row in scored}) == len(
            distinct_texts
        )
    assert len(model.predict(pa.array(["", ""]))) == 2
    assert score(docs.limit(0), fit(docs.limit(0), labels, settings)).collect() == []


def test_ftrl_learns_weights_and_keeps_inactive_features_at_zero():
    optimizer = FtrlOptimizer(4, QualitySettings(alpha=0.5, beta=1, l1=0.1, l2=0))
    optimizer.learn(np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert optimizer.weights(slice(None)) == pytest.approx([0.4 / (1.5 / 0.5), 0, 0, 0])
    for label in [0, 1] * 200:
        optimizer.learn(np.array([1 - label]), np.ones(1), label)
    positive_weight, negative_weight, _, unseen_weight = optimizer.weights(slice(None))
    assert positive_weight > 3 and negative_weight < -3 and unseen_weight == 0


def test_quality_model_detects_repetition_in_out_of_vocabulary_text():
    def repeat_words(text):
        return " ".join(word for word in text.split()[:10] for _ in range(8))

    texts = [
        repeat_words(random_text(n, 80)) if n % 2 else random_text(n, 80)
        for n in range(200)
    ]
    model = QualityModel.fit(pa.array(texts), 1 - np.arange(200) % 2, QualitySettings())
    oov_text = random_text(0, 80, prefix="z")
    clean_score, repetitive_score = model.predict(
        pa.array([oov_text, repeat_words(oov_text)])
    )
    assert clean_score > 0.7 and repetitive_score < 0.3


def test_cnn_detects_toxic_phrase_anywhere_in_long_text():
    # "you blorp" is a synthetic toxic bigram; neither word is toxic on its own.
    templates = ["{} you blorp {}", "you {} blorp {}", "{} {}", "{} you {}"]
    texts = [
        templates[n % 4].format(random_text(n, 15, 300), random_text(-n, 15, 300))
        for n in range(800)
    ]
    model = TextCnn.fit(pa.array(texts), (np.arange(800) % 4 == 0) * 1.0, CnnSettings())
    prefix = random_text(1000, BLOCK_SIZE - 1, 300)
    suffix = random_text(1001, 50, 300)
    eval_texts = [
        f"{prefix} YOU, blorp! {suffix}",
        f"{suffix} you blorp",
        f"you {prefix} blorp {suffix}",
    ]
    assert (model.predict(pa.array(eval_texts)) > 0.5).tolist() == [True, True, False]


def test_cnn_gradients_match_finite_differences():
    texts = pa.array([random_text(n, 6, 12) for n in range(8)])
    labels = np.arange(8) % 2 * 1.0
    model = TextCnn.fit(texts, labels, CnnSettings(steps=0))
    model.filters = model.filters.astype(float)
    model.embeddings = 30 * model.embeddings.astype(float)
    dense_grads, (row_indices, row_grads) = model.gradients(
        model.rows_of(HashedWords.of(texts)), labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.predict(texts))).mean()

    for weights, gradient in zip(
        [*model.dense_weights, model.embeddings], [*dense_grads, embedding_grads]
    ):
        base_loss = compute_loss()
        weights += 1e-7 * gradient
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_per_language_thresholds_separate_classes(spark):
    scores_by_lang = {
        "shy": (0.05, 0.3),
        "loud": (0.7, 0.95),
        "even": (0.1, 0.9),
        None: (0.01, 0.2),
    }
    cases = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 10
    rows = [(n, *case) for n, case in enumerate([*cases, ("unlabelled", 0.6, None)])]
    scores = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, label int"
    )
    labels = scores.select("doc_id", "label").dropna()
    result = toxicity.apply_thresholds(
        scores, toxicity.language_thresholds(scores, labels)
    )
    expected = [("shy", 19 / 64), ("loud", 45 / 64), ("even", 0.5), (None, 12 / 64)]
    assert_rows(
        result.select("lang", "threshold").distinct(), [*expected, ("unlabelled", 0.5)]
    )
    assert all(row.rejected == (row.label != 0) for row in result.collect())
