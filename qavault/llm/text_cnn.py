"""A convolutional text classifier in NumPy (Kim, EMNLP 2014), with hashed word embeddings.

Filters of several widths are convolved over the word embeddings, followed by global max pooling and
a logistic output layer. A single passage can thus determine the prediction, however long the text.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from qavault.llm.batches import lengths_to_offsets, iter_slices
from qavault.llm.shingles import shingle_sets
from qavault.llm.training import sigmoid
from qavault.llm.words import Words, count_terms, hash_strings, parent_indices, mix_bits

# Length of the prefix used as a stem. Each word vector is the sum of its word and stem embeddings.
STEM_LETTERS = 5
# Number of word positions convolved at a time.
BLOCK_SIZE = 2**14
# Embedding index for padding and out-of-vocabulary hashes; its embedding stays zero.
BLANK = 0

# Priors for initial scores: the probability that a word causes label 1, and how often it then does.
_CAUSE_PRIOR = 1e-3
_RELIABILITY = 0.9
# Less reliable words are scored by their excess of positives beyond this many standard deviations.
_SIGNIFICANCE = 5


@dataclass(frozen=True)
class CnnSettings:
    """CNN hyperparameters. ``min_texts`` is the minimum document frequency to embed a hash."""

    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_texts: int = 3
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.5
    dropout: float = 0.1


class HashedWords(NamedTuple):
    """:class:`Words` with each vocabulary entry replaced by its word hash and stem hash."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedWords":
        words = Words.plain(texts)
        stem_hashes = mix_bits(
            hash_strings(word[:STEM_LETTERS] for word in words.vocabulary)
        )
        hashes = np.column_stack([hash_strings(words.vocabulary), stem_hashes])
        return cls(hashes, words.codes, words.offsets)


class TextCnn:
    """A text CNN with a sparse embedding table: only hashes seen in training have a row."""

    def __init__(
        self, hashes: np.ndarray, initial_scores: np.ndarray, settings: CnnSettings
    ):
        rng = np.random.default_rng(0)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._hashes = np.insert(hashes, BLANK, 0)
        self._reach = max(settings.widths)
        noise = rng.standard_normal(
            (len(self._hashes), settings.dimensions), np.float32
        )
        self.embeddings = 0.01 * noise
        self.embeddings[1:, 0], self.embeddings[BLANK] = initial_scores, 0
        # All filters are zero-padded to the maximum width.
        self._in_width = (np.arange(self._reach) < widths[:, None])[:, :, None]
        filters = rng.normal(0, 0.2, (len(widths), self._reach, settings.dimensions))
        filters[:, :, 0] = 1
        self.filters = (filters * self._in_width).astype(np.float32)
        self.biases = np.zeros(len(widths))
        self.output = np.full(len(widths), 8 / len(widths))
        self.intercept = np.array([-4.0])

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: CnnSettings
    ) -> "TextCnn":
        batches = [
            HashedWords.of(texts[batch_slice]) for batch_slice in iter_slices(texts)
        ]
        weights = _sample_weights(texts)
        model = cls(
            *_estimate_initial_scores(batches, labels, weights, settings.min_texts),
            settings
        )
        if len(labels):
            examples = [
                token_ids for batch in batches for token_ids in model.rows_of(batch)
            ]
            model._train(examples, labels, weights, settings)
        return model

    def predict(self, texts: pa.Array) -> np.ndarray:
        pooled = [
            self._peaks(token_ids)[0]
            for token_ids in self.rows_of(HashedWords.of(texts))
        ]
        return self._top_layer(np.reshape(pooled, (len(texts), len(self.biases))))[1]

    def rows_of(self, words: HashedWords) -> list[np.ndarray]:
        """Return the word and stem embedding indices of every word, as one array per text."""
        nearest = self._hashes.searchsorted(words.hashes, "right").astype(np.int32) - 1
        token_ids = np.where(self._hashes[nearest] == words.hashes, nearest, BLANK)
        token_ids = token_ids.take(words.codes, axis=0)
        return [token_ids[start:stop] for start, stop in pairwise(words.offsets)]

    def _peaks(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool one text, returning each filter's maximum and its input window."""
        max_width = self._reach
        padded = np.concatenate([token_ids, np.full((max_width, 2), BLANK)])
        filters = self.filters.reshape(len(self.filters), -1)
        filter_ids = np.arange(len(self.filters))
        pooled = np.full(len(filters), -np.inf)
        positions = np.zeros(len(filters), int)
        for start in range(0, len(token_ids) + 1, BLOCK_SIZE):
            word_emb, stem_emb = self.embeddings.take(
                padded[start : start + BLOCK_SIZE + max_width - 1].T, axis=0
            )
            inputs, n_windows = word_emb + stem_emb, len(word_emb) - max_width + 1
            responses = (
                filters
                @ np.hstack([inputs[n : n + n_windows] for n in range(max_width)]).T
            )
            argmax = responses.argmax(axis=1)
            positions = np.where(
                responses[filter_ids, argmax] > pooled, start + argmax, positions
            )
            pooled = np.maximum(pooled, responses[filter_ids, argmax])
        return pooled, padded[positions[:, None] + np.arange(max_width)]

    def _top_layer(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and the predicted probabilities."""
        activations = np.maximum(pooled + self.biases, 0)
        return activations, sigmoid(
            (activations * self.output).sum(axis=1) + self.intercept
        )

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.biases, self.output, self.intercept]

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list, tuple]:
        """Return the mean log loss gradients for :attr:`dense_weights` and the embedding rows."""
        pooled, windows = map(np.array, zip(*map(self._peaks, texts)))
        activations, predicted = self._top_layer(pooled)
        d_logits = (predicted - labels) / len(texts)
        d_pooled = d_logits[:, None] * self.output * (activations > 0)
        d_filters = (
            np.einsum("tf,tfwhd->fwd", d_pooled, self.embeddings[windows])
            * self._in_width
        )
        dense_grads = [
            d_filters,
            d_pooled.sum(axis=0),
            d_logits @ activations,
            d_logits.sum(keepdims=True),
        ]
        d_inputs = d_pooled[:, :, None, None] * self.filters
        in_vocab = np.nonzero(windows != BLANK)
        return dense_grads, (windows[in_vocab], d_inputs[in_vocab[:3]])

    def _train(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        settings: CnnSettings,
    ) -> None:
        """Train dense weights with RMSProp. Embeddings use SGD to keep rare-word updates small."""
        rng = np.random.default_rng(1)
        mean_squares = [np.zeros(param.shape) for param in self.dense_weights]
        size = (settings.steps, settings.batch_size)
        for step, batch in enumerate(
            rng.choice(len(texts), size, p=weights / weights.sum())
        ):
            masked = [
                texts[n] * (rng.random(texts[n].shape) >= settings.dropout)
                for n in batch
            ]
            dense_grads, (token_ids, embedding_grads) = self.gradients(
                masked, labels[batch]
            )
            lr_decay = 1 - step / settings.steps
            for param, grad, mean_square in zip(
                self.dense_weights, dense_grads, mean_squares
            ):
                mean_square += (grad**2 - mean_square) / min(step + 1, 100)
                param -= (
                    lr_decay
                    * settings.learning_rate
                    * grad
                    / (np.sqrt(mean_square) + 1e-3)
                )
            # Without damping, a word that max pooling selects in many texts would overshoot,
            # never be selected again, and so get no gradient to recover.
            selected = np.unique_all(token_ids)
            damping = np.maximum(1, selected.counts / len(self.filters))[
                selected.inverse_indices, None
            ]
            update = lr_decay * settings.embedding_rate * embedding_grads / damping
            np.subtract.at(self.embeddings, token_ids, update.astype(np.float32))


def _sample_weights(texts: pa.Array) -> np.ndarray:
    """Weight texts so that near-duplicates, which usually share a MinHash, count once in total."""
    sets = (
        shingles
        for batch_slice in iter_slices(texts)
        for shingles in shingle_sets(texts[batch_slice], 3)
    )
    clusters = np.unique_all(
        np.array([shingles.min(initial=0) for shingles in sets], np.int64)
    )
    return 1 / clusters.counts[clusters.inverse_indices]


def _estimate_initial_scores(
    batches: list[HashedWords], labels: np.ndarray, weights: np.ndarray, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes to embed, each with a 0 to 1 score of how likely it is to cause label 1.

    Max pooling propagates gradients only to the words it selects, so random initialisation would be
    very slow to find a few predictive words among thousands. One dimension is therefore initialised
    with a Bayesian posterior, discounted where a word co-occurs with many equally likely causes.
    Words that are predictive only in some contexts start lower, so wider filters see those contexts.
    """
    if not batches:
        return np.empty(0, np.uint64), np.empty(0)
    vocab = np.unique_counts(np.concatenate([batch.hashes for batch in batches])).values
    doc_freq = np.zeros(len(vocab))
    positive_pairs = []
    for start, batch in zip(
        lengths_to_offsets([len(batch.offsets) - 1 for batch in batches]), batches
    ):
        terms = vocab.searchsorted(batch.hashes).take(batch.codes, axis=0)
        text_ids, terms, _ = count_terms(
            start + parent_indices(batch.offsets)[:, None], terms, 32
        )
        doc_freq += np.bincount(terms, weights[text_ids], len(vocab))
        positive_pairs.append(np.stack([text_ids, terms])[:, labels[text_ids] == 1])
    text_ids, terms = np.hstack(positive_pairs)
    pos_freq = np.bincount(terms, weights[text_ids], len(vocab))
    # Long texts contain more words, so compute the base rate over (text, term) pairs.
    base_rate = (pos_freq.sum() + 1) / (doc_freq.sum() + 2)
    reliability = base_rate + _RELIABILITY * (1 - base_rate)
    log_ratio = pos_freq * np.log(reliability / base_rate) + (
        doc_freq - pos_freq
    ) * np.log(1 - _RELIABILITY)
    posterior = sigmoid(np.log(_CAUSE_PRIOR) + log_ratio)
    posterior_sums = np.bincount(text_ids, posterior[terms], len(labels))
    attribution = np.bincount(
        terms, (weights / (1 + posterior_sums))[text_ids], len(vocab)
    )
    scores = posterior * np.minimum(1, 8 * attribution / np.maximum(pos_freq, 1))
    excess = (
        pos_freq
        - base_rate * doc_freq
        - _SIGNIFICANCE * np.sqrt(base_rate * (1 - base_rate) * doc_freq)
    )
    scores = np.maximum(
        scores, excess / ((1 - base_rate) * (doc_freq + _SIGNIFICANCE**2))
    )
    return vocab[doc_freq >= min_texts], scores[doc_freq >= min_texts]
