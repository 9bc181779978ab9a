"""Sparse feature vectors of hashed word n-grams.

N-grams are extracted from both words and word shapes. Shape features let a model recognise
all-caps text, symbol noise and repetition in words not seen during training.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from qavault.llm.batches import lengths_to_offsets
from qavault.llm.words import (
    Words,
    hash_buckets,
    count_terms,
    hash_strings,
    parent_indices,
    ngram_hashes,
    mix_bits,
)

# A word starts a repeated phrase if its n-gram of this length occurs earlier in the same text.
PHRASE_WORDS = 4
# Added to each text's word count to down-weight the few n-grams of a short text.
SMOOTHING_WORDS = 10

_LOWER, _UPPER, _NUMBER, _PAUSE, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(6))
# Character classes keyed by Unicode category or its first letter; all others are symbols.
_CLASSES = {"Lu": _UPPER, "L": _LOWER, "M": _LOWER, "N": _NUMBER, "P": _PUNCTUATION}
_LENGTH_BINS = [2, 5, 10, 20]


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.columns] * self.values
        return np.bincount(
            parent_indices(self.offsets), products, minlength=len(self.offsets) - 1
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        boundaries = self.offsets[1:-1]
        return list(
            zip(np.split(self.columns, boundaries), np.split(self.values, boundaries))
        )


def ngram_features(texts: pa.Array, bits: int, max_n: int) -> SparseRows:
    """Return one row of ``2**bits`` hashed n-gram features per text.

    Each value is the square root of the n-gram's smoothed relative frequency in the text.
    """
    words = Words.of(texts)
    text_indices = parent_indices(words.offsets)
    hashes = hash_strings(words.vocabulary)[words.codes]
    shapes = _word_shapes(words.vocabulary)[words.codes] << 2 | _repetition_flags(
        hashes, text_indices
    )
    row_ids, ngrams = [], []
    for n in range(1, max_n + 1):
        end_text_indices = text_indices[n - 1 :]
        in_same_text = text_indices[: len(end_text_indices)] == end_text_indices
        for sequence in (hashes, shapes.view(np.uint64)):
            row_ids.append(end_text_indices[in_same_text])
            ngrams.append(
                hash_buckets(mix_bits(ngram_hashes(sequence, n)), bits)[in_same_text]
            )
    rows, columns, counts = count_terms(
        np.concatenate(row_ids), np.concatenate(ngrams), bits
    )
    values = np.sqrt(
        counts / (np.diff(words.offsets) + SMOOTHING_WORDS)[rows], dtype=np.float32
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(offsets, columns.astype(np.int32), values)


def _word_shapes(vocabulary: list[str]) -> np.ndarray:
    """Bit-pack each word's length bin, first and last character class, and all classes present."""
    # The trailing space keeps the index in bounds when the last word is empty.
    code_points = np.frombuffer(
        "".join([*vocabulary, " "]).encode("utf-32-le"), np.uint32
    )
    classes = _character_classes()[code_points].astype(np.int64)
    bounds = lengths_to_offsets(np.fromiter(map(len, vocabulary), np.int64))
    class_mask = np.bitwise_or.reduceat(classes, bounds[:-1])
    length_bin = np.searchsorted(_LENGTH_BINS, np.diff(bounds), "right")
    return (
        length_bin << 18
        | classes[bounds[:-1]] << 12
        | classes[bounds[1:] - 1] << 6
        | class_mask
    )


@cache
def _character_classes() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    lookup_class = cache(
        lambda name: _CLASSES.get(name) or _CLASSES.get(name[0], _SYMBOL)
    )
    classes = np.fromiter(map(lookup_class, categories), np.uint8)
    classes[list(b".,")] = _PAUSE
    return classes


def _repetition_flags(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return bit flags per word: 1 if it repeats the previous, 2 if it starts a repeated phrase."""
    flags = np.zeros(len(hashes), np.int64)
    flags[1:] = (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    phrase_hashes = ngram_hashes(
        hashes + mix_bits(text_indices.view(np.uint64)), PHRASE_WORDS
    )
    flags[: len(phrase_hashes)] += 2
    flags[np.unique(phrase_hashes, return_index=True)[1]] -= 2
    return flags
