"""Shared classifier utilities: the held-out fold, bounded training samples, and scoring."""

import pickle
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from qavault.llm.batches import prepare_workers, sliced_udf, sanitize_text
from qavault.operators.skew import join_parent

# Default limits for a training sample: the number of distinct texts and their total size in bytes.
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 * 2**20


class TextModel(Protocol):
    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for the documents outside the held-out fold.

    Rows with a null id or label are ignored. Conflicting labels for a document resolve to 1.
    """
    valid = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull() & ~held_out()
    )
    return valid.groupBy("doc_id").agg(F.max(col(label_col).cast("int")).alias("label"))


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled texts, up to ``max_bytes`` in total.

    Returns ``key``, the untruncated ``text`` and ``label``. Texts are deduplicated, and selected in
    hash order so that the sample does not depend on partitioning.
    """
    keyed = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    sizes = keyed.select("doc_id", "key", octet_length("text").alias("bytes"))
    deduplicated = (
        join_parent(sizes, labels, "doc_id").groupBy("key", "bytes").agg(F.max("label"))
    )
    sampled_labels = {}
    for key, size, label in deduplicated.orderBy("key").limit(max_rows).collect():
        if size <= max_bytes:
            sampled_labels[key] = label
            max_bytes -= size
    columns = {"key": sampled_labels.keys(), "label": sampled_labels.values()}
    table = pa.table(
        {name: pa.array(list(values), pa.int64()) for name, values in columns.items()}
    )
    sampled_keys = broadcast(docs.sparkSession.createDataFrame(table))
    return keyed.join(sampled_keys, "key").select("key", "text", "label").distinct()


def fit_in_task(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], TextModel]
) -> TextModel:
    """Run ``fit`` on a :func:`training_sample` in one task, so only the model is collected."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            rows = pa.Table.from_batches(rows).sort_by("key").combine_chunks()
            pa.default_memory_pool().release_unused()
            model = fit(rows["text"].chunk(0), rows["label"].to_numpy().astype(float))
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    prepare_workers(sample.sparkSession)
    fitted = sample.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    return (
        pickle.loads(fitted[0].model)
        if fitted
        else fit(pa.array([], pa.string()), np.empty(0))
    )


def with_scores(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add the model's ``score`` for each full text to ``docs``.

    The model is broadcast; its size is bounded by the training sample.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.predict(texts), pa.float64())

    score_udf = sliced_udf(docs.sparkSession, score_batch, "double")
    return docs.withColumn("score", score_udf(sanitize_text()))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)
