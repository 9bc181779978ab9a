"""BM25 scoring for tokenised documents: corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from qavault.llm.batches import (
    as_blobs,
    flatten_blobs,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from qavault.llm.words import count_terms, parent_indices, mix_bits

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Number of hash buckets for document frequencies, which bounds the broadcast size.
FREQUENCY_BUCKETS = 2**20
_COUNTS_PER_ROW = 2**14
# Terms that occur in more than this fraction of a shard's documents use dense posting lists.
_DENSE_FRACTION = 1 / 24


@dataclass(frozen=True)
class TermCounts:
    """The distinct ``terms`` of each document and their ``counts``, ordered by document."""

    documents: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words_per_document: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return self.documents.searchsorted(np.arange(len(self.words_per_document) + 1))


class TermReader:
    """Extracts terms directly from token ids, which avoids transferring the original text."""

    def __init__(self, starts_word: np.ndarray, ends_word: np.ndarray):
        self._starts_word = starts_word
        self._ends_word = ends_word
        self._hashes = mix_bits(
            np.arange(1, len(ends_word) + 1, dtype=np.uint64)
        ).astype(np.uint32)
        self.id_type = np.dtype("<u2" if len(ends_word) <= 2**16 else "<u4")

    def read(self, token_ids: np.ndarray, offsets: np.ndarray) -> TermCounts:
        """Count each document's words as 32-bit hashes. Documents must have at least one token."""
        is_word_start = self._starts_word.take(token_ids)
        is_word_start[1:] |= self._ends_word.take(token_ids[:-1])
        is_word_start[offsets[:-1]] = True
        word_starts = np.flatnonzero(is_word_start)
        hashes = self._hashes.take(token_ids)
        # Mix in the previous token's hash so that a word's hash depends on token order.
        hashes[1:] ^= (hashes[:-1] >> 1) * ~is_word_start[1:]
        prefix_sums = np.cumsum(hashes, dtype=np.uint32).take(
            np.append(word_starts[1:], len(token_ids)) - 1
        )
        word_hashes = np.diff(prefix_sums, prepend=np.uint32(0))
        word_offsets = word_starts.searchsorted(offsets)
        return TermCounts(
            *count_terms(parent_indices(word_offsets), word_hashes, 32),
            np.diff(word_offsets)
        )


class CorpusStatistics:
    """Corpus-wide statistics that keep term weights consistent across shards."""

    def __init__(self, tokenised_docs: DataFrame, reader: TermReader):
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(FREQUENCY_BUCKETS + 3, np.int64)
            for blobs in (
                batch["ids"][row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["ids"])
            ):
                token_ids, offsets = flatten_blobs(blobs, reader.id_type)
                term_counts = reader.read(token_ids, offsets)
                np.add.at(counts, term_counts.terms & (FREQUENCY_BUCKETS - 1), 1)
                counts[-3:] += (
                    len(blobs),
                    term_counts.words_per_document.sum(),
                    len(token_ids),
                )
            chunk_starts = np.arange(0, len(counts), _COUNTS_PER_ROW)
            chunks = as_blobs(counts, np.append(chunk_starts, len(counts)))
            yield pa.record_batch({"first": chunk_starts, "counts": chunks})

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                counts, _ = flatten_blobs(batch["counts"], np.int64)
                total += counts.reshape(len(batch), -1).sum(axis=0)
            yield pa.record_batch(
                {"first": batch["first"][:1], "counts": [total.tobytes()]}
            )

        schema = "first bigint, counts binary"
        partial_counts = tokenised_docs.select("ids").mapInArrow(
            count_partition, schema
        )
        totals = np.zeros(FREQUENCY_BUCKETS + 3, np.int64)
        for start, counts in (
            partial_counts.groupBy("first").applyInArrow(merge_counts, schema).collect()
        ):
            totals[start : start + _COUNTS_PER_ROW] = np.frombuffer(counts, np.int64)
        self._frequencies = totals[:-3].astype(np.float32)
        self.documents, self.words, self.tokens = totals[-3:].tolist()

    def frequencies(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's document frequency, which hash bucket collisions may inflate."""
        return np.minimum(
            self._frequencies.take(terms & (FREQUENCY_BUCKETS - 1)), self.documents
        )

    def weights(self, term_counts: TermCounts) -> np.ndarray:
        """Return the BM25 weight of each (document, term) pair."""
        doc_freqs = self.frequencies(term_counts.terms)
        term_freqs = term_counts.counts.astype(np.float32)
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_length = term_counts.words_per_document * (self.documents / self.words)
        length_norm = (
            (K1 * (1 - B + B * relative_length))
            .astype(np.float32)
            .take(term_counts.documents)
        )
        return idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)


class InvertedIndex:
    """Maps each term in a shard to the documents that contain it and its weight in each."""

    def __init__(self, term_counts: TermCounts, weights: np.ndarray):
        self._size = len(term_counts.words_per_document)
        self._offsets = term_counts.offsets
        sorted_keys = np.sort(term_counts.terms << 31 | np.arange(len(weights)))
        order = (sorted_keys & (2**31 - 1)).astype(np.int32)
        self._starts = np.flatnonzero(np.diff(sorted_keys >> 31, prepend=-1))
        self._lengths = np.diff(self._starts, append=len(order))
        self._holders = term_counts.documents.take(order)
        self._weights = weights.take(order)
        self._lists = np.empty_like(order)
        self._lists[order] = parent_indices(lengths_to_offsets(self._lengths))

        is_dense = self._lengths > max(1, self._size * _DENSE_FRACTION)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum() + 1, self._size), np.float32)
        # Postings for sparse terms are written to a dummy last row that is never read.
        self._dense[self._dense_rows.take(self._lists), term_counts.documents] = weights

    def scores(self, query_doc: int) -> np.ndarray:
        """Score all documents with BM25, using the distinct terms of ``query_doc`` as the query."""
        list_ids = self._lists[self._offsets[query_doc] : self._offsets[query_doc + 1]]
        dense_rows = self._dense_rows.take(list_ids)
        list_ids = list_ids[dense_rows < 0]
        dense_rows = dense_rows[dense_rows >= 0]
        postings = concat_ranges(
            self._starts.take(list_ids), self._lengths.take(list_ids)
        )
        sparse_scores = np.bincount(
            self._holders.take(postings), self._weights.take(postings), self._size
        )
        return sparse_scores + self._dense.take(dense_rows, axis=0).sum(axis=0)
