"""Pack lexically similar documents into fixed-length training sequences.

A model learns more when the documents in its context are related. Documents are tokenised once
and sharded by a sampled key term, so similar documents tend to be co-located. Within a shard, a
BM25 index retrieves the unused neighbours of each window's seed document.
"""

from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from qavault.llm.batches import (
    as_blobs,
    flatten_blobs,
    map_slices,
    lengths_to_offsets,
    sanitize_text,
)
from qavault.llm.bm25 import CorpusStatistics, InvertedIndex, TermReader, TermCounts
from qavault.llm.bpe import broadcast_tokenizer
from qavault.llm.bpe_model import CompiledMerges, load_model
from qavault.runtime import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, packed_ids binary"
)
# Per-document overhead in tokens when sizing shards, which also bounds the rows per shard.
_ROW_TOKENS = 256
# Maximum fraction of a shard that documents with the same key term should occupy.
_WORD_FRACTION = 1 / 8


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    window: int = 2048,
    end_id: int = 1,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Tokenise ``docs``, append ``end_id`` to each, and pack the token ids into sequences.

    Each output row is a piece of ``doc_id``: ``length`` of its ``doc_tokens`` ids, beginning at
    ``start`` and placed at ``offset`` in ``sequence_id``. ``packed_ids`` holds the ids as
    little-endian unsigned 32-bit integers. A neighbour that does not fit is split, and its
    remainder seeds the next window. Every sequence therefore has ``window`` ids, except the last
    in each shard. The target shard size is ``shard_tokens``.

    A null or empty text yields only ``end_id``. Every row is packed, including rows with null or
    duplicate ids. Ties between neighbours are broken by the smaller id.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    model = load_model(tokenizer_bc.value)
    if window < 1 or not 0 <= end_id < len(model.tokens):
        raise ValueError(
            "the window must be positive, and the end id must be in the vocabulary"
        )
    reader = TermReader(*model.word_edges())

    def tokenise(batch: pa.RecordBatch) -> dict:
        ids, offsets = load_model(tokenizer_bc.value, CompiledMerges).encode(
            batch["text"]
        )
        terminated_ids = np.insert(ids.astype(reader.id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return {"doc_id": batch["doc_id"], "ids": as_blobs(terminated_ids, offsets)}

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    tokenised = materialize(
        map_slices(texts, "text", tokenise, "doc_id bigint, ids binary")
    )
    stats = CorpusStatistics(tokenised, reader)
    num_shards = ceil((stats.tokens + _ROW_TOKENS * stats.documents) / shard_tokens)
    stats_bc = spark.sparkContext.broadcast(stats)

    def add_shard_keys(batch: pa.RecordBatch) -> dict:
        ids, offsets = flatten_blobs(batch["ids"], reader.id_type)
        key_terms = _sample_key_terms(reader.read(ids, offsets), stats_bc.value)
        estimated_tokens = stats_bc.value.frequencies(key_terms) * (
            np.diff(offsets) + _ROW_TOKENS
        )
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "word": key_terms,
            "spread": np.ceil(
                estimated_tokens / (shard_tokens * _WORD_FRACTION)
            ).astype(np.int64),
            "repeats_id": batch["doc_id"]
            .cast(pa.string())
            .to_pandas()
            .duplicated()
            .to_numpy(),
        }

    def get_packing_order(blobs: pa.ChunkedArray) -> list[int]:
        ids, offsets = flatten_blobs(blobs, reader.id_type)
        term_counts = reader.read(ids, offsets)
        index = InvertedIndex(term_counts, stats_bc.value.weights(term_counts))
        return fill_windows(index, np.diff(offsets), window)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        return _split_into_pieces(
            shard.take(get_packing_order(shard["ids"])), reader, window
        )

    schema = "doc_id bigint, ids binary, word bigint, spread bigint, repeats_id boolean"
    duplicate_row_id = when(col("repeats_id"), monotonically_increasing_id())
    salt = pmod(xxhash64("doc_id", duplicate_row_id), "spread")
    shard_id = pmod(xxhash64("word", salt), lit(max(num_shards, 1))).alias("shard")
    sharded = map_slices(tokenised, "ids", add_shard_keys, schema).select(
        "doc_id", "ids", shard_id
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def _sample_key_terms(term_counts: TermCounts, stats: CorpusStatistics) -> np.ndarray:
    """Sample one term per document using weighted MinHash with BM25 weights.

    The probability that two documents sample the same term approximates their weighted overlap.
    """
    uniform = (term_counts.terms.astype(np.float32) + 1) / (2**32 + 2**10)
    weighted_hashes = -np.log(uniform) / stats.weights(term_counts)
    min_hashes = np.minimum.reduceat(weighted_hashes, term_counts.offsets[:-1])
    min_idx = np.flatnonzero(weighted_hashes == min_hashes.take(term_counts.documents))
    return term_counts.terms[
        min_idx[np.diff(term_counts.documents[min_idx], prepend=-1) > 0]
    ]


def fill_windows(index: InvertedIndex, lengths: np.ndarray, window: int) -> list[int]:
    """Return the order in which to concatenate a shard's documents.

    The first document in a window is its seed. The seed's highest-scoring unused neighbours are
    appended until the window is full.
    """
    used_mask = np.zeros(len(lengths))
    order = []
    window_offset = 0
    scores = used_mask
    while len(order) < len(lengths):
        best_idx = int(scores.argmax())
        order.append(best_idx)
        used_mask[best_idx] = scores[best_idx] = -np.inf
        window_offset = (window_offset + lengths[best_idx]) % window
        if window_offset == 0:
            scores = used_mask
        elif window_offset <= lengths[best_idx]:
            scores = index.scores(best_idx) + used_mask
    return order


def _split_into_pieces(
    ordered_docs: pa.Table, reader: TermReader, window: int
) -> pa.Table:
    """Split a shard's token ids into pieces at document and window boundaries."""
    ids, offsets = flatten_blobs(ordered_docs["ids"], reader.id_type)
    starts = np.union1d(offsets[:-1], np.arange(0, len(ids), window))
    lengths = np.diff(starts, append=len(ids))
    rows = offsets.searchsorted(starts, "right") - 1
    return pa.table(
        {
            "doc_id": ordered_docs["doc_id"].take(rows),
            "start": starts - offsets[rows],
            "length": lengths,
            "doc_tokens": np.diff(offsets)[rows],
            "sequence_id": (ordered_docs["shard"][0].as_py() << 32) + starts // window,
            "offset": starts % window,
            "packed_ids": as_blobs(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )
