"""Vectorised word tokenisation, and hashing of words and n-grams."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from qavault.llm.batches import lengths_to_offsets, to_python_list

# The odd number nearest to 2^64 divided by the golden ratio, as used in multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Inverted marks, guillemets and Unicode's General Punctuation block.
_OTHER_PUNCTUATION = "¡¿«»" + "".join(map(chr, range(0x2000, 0x2070)))


@dataclass(frozen=True)
class Words:
    """A batch of texts, split on ASCII whitespace and dictionary-encoded.

    Text ``i`` is ``vocabulary[code] for code in codes[offsets[i]:offsets[i + 1]]``. Python code
    therefore runs once per distinct word, and indexing maps the results to each occurrence.
    """

    vocabulary: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(
            to_python_list(encoded.dictionary), np.delete(codes, empty_indices), offsets
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenise, casefold and strip punctuation. The vocabulary may then contain duplicates."""
        raw = to_python_list(texts.cast(pa.binary()))
        cleaned = [text.translate(_PUNCTUATION_AS_SPACE).lower() for text in raw]
        words = cls.of(pa.array(cleaned, pa.binary()).view(pa.string()))
        normalized_vocab = [
            word if word.isascii() else word.strip(_OTHER_PUNCTUATION).casefold()
            for word in words.vocabulary
        ]
        return cls(normalized_vocab, words.codes, words.offsets)


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, strings)), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MULTIPLIER
    return mixed


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index below ``2**bits``."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of the lists delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every n-gram of ``width`` consecutive hashes, indexed by start position."""
    count = max(0, len(hashes) - width + 1)
    ngrams = hashes[:count]
    for offset in range(1, width):
        ngrams = mix_bits(ngrams) + hashes[offset : offset + count]
    return ngrams


def count_terms(
    text_ids: np.ndarray, terms: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (text id, term) pairs and counts. Terms must be below ``2**bits``."""
    pairs, counts = np.unique((text_ids << bits) | terms, return_counts=True)
    return (
        (pairs >> bits).astype(np.int32),
        pairs & (2**bits - 1),
        counts.astype(np.int32),
    )
