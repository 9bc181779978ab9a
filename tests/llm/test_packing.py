"""Test sequence packing against reference token IDs, and the index against reference BM25."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from qavault.llm import queries
from qavault.llm.batches import as_blobs, prepare_workers
from qavault.llm.bm25 import CorpusStatistics, InvertedIndex, TermReader
from qavault.llm.bpe_model import BytePairModel
from qavault.llm.packing import pack_documents
from qavault.llm.tables import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, digits_to_letters


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file(queries.WORD_TOKENIZER)


def reference_token_ids(tokenizer, texts: dict) -> dict:
    inputs = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_file(str(tokenizer)).encode_batch(
        inputs, add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)}


def validate_sequences(segments, ids: dict, window: int) -> dict:
    """Assert that segments cover documents and sequences exactly, and return sequence lengths."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.length > 0 and segment.start == doc_lengths[segment.doc_id]
        assert segment.doc_tokens == len(ids[segment.doc_id])
        doc_lengths[segment.doc_id] += segment.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def expected_bytes(segment, ids: dict) -> bytes:
    return struct.pack(
        f"<{segment.length}I", *ids[segment.doc_id][segment.start :][: segment.length]
    )


def test_query_packs_each_token_once_and_fills_sequences(
    spark, sample_dir, sample_texts, tokenizer
):
    segments = queries.retrieval_packing(spark, sample_dir).collect()
    ids = reference_token_ids(tokenizer, sample_texts)
    assert (
        sum(
            length < 2048 for length in validate_sequences(segments, ids, 2048).values()
        )
        <= 1
    )
    assert all(
        segment.ids_crc32 == zlib.crc32(expected_bytes(segment, ids))
        for segment in segments
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_edge_cases_across_shards_regardless_of_partitioning(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
        *(random_text(n, n) for n in range(60)),
    ]
    docs = documents(spark, texts, ids=1, shard="clash", start=2)
    settings = {
        "tokenizer": tokenizer_file(name),
        "window": 128,
        "shard_tokens": 20_000,
    }
    segments = pack_documents(docs, **settings).collect()
    ids = reference_token_ids(tokenizer_file(name), dict(enumerate(texts)))
    validate_sequences(segments, ids, 128)
    assert all(
        segment.packed_ids == expected_bytes(segment, ids) for segment in segments
    )
    assert sorted(pack_documents(docs.repartition(3), **settings).collect()) == sorted(
        segments
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer):
    docs = spark.createDataFrame(
        [(None, "a"), (1, "a"), (1, "a")], "doc_id bigint, text string"
    )
    segments = pack_documents(docs, tokenizer).collect()
    assert [(segment.doc_id, segment.offset) for segment in segments] == [
        (1, 0),
        (1, 2),
        (None, 4),
    ]
    assert pack_documents(docs.limit(0), tokenizer).collect() == []


def test_sequences_group_documents_by_seed_topic(spark, tokenizer):
    texts = [
        f"{random_text(n, 20, 30)} {random_text(n, 10, 15, 'topic' + digits_to_letters(n % 10))}"
        for n in range(400)
    ]
    topics = defaultdict(set)
    for segment in pack_documents(
        documents(spark, texts), tokenizer, window=256
    ).collect():
        topics[segment.sequence_id].add(segment.doc_id % 10)
    assert np.mean([len(topic_ids) == 1 for topic_ids in topics.values()]) > 0.8


@pytest.mark.parametrize(
    "doc_id", ["doc_id", "greatest(doc_id, 1499)"], ids=["own ids", "one id"]
)
def test_duplicate_documents_do_not_skew_shards(spark, tokenizer, doc_id):
    texts = [random_text(0, 50)] * 1500 + [random_text(n, 50) for n in range(1500)]
    docs = documents(spark, texts).selectExpr(f"{doc_id} AS doc_id", "text")
    segments = pack_documents(docs, tokenizer, shard_tokens=100_000)
    sizes = Counter(
        segment.sequence_id >> 32 for segment in segments.filter("start = 0").collect()
    )
    assert len(sizes) > 10 and max(sizes.values()) < 2.5 * len(texts) / len(sizes)


def test_index_scores_match_word_level_bm25(spark, tokenizer):
    prepare_workers(spark)
    texts = [
        f"{random_text(n, 5 + n, 20)} {random_text(n, 30, 2000)}" for n in range(100)
    ]
    model = BytePairModel(tokenizer.read_bytes())
    reader = TermReader(*model.word_edges())
    ids, offsets = model.encode(pa.array(texts))
    tokens_df = spark.createDataFrame(
        pa.table({"ids": as_blobs(ids.astype(reader.id_type), offsets)})
    )
    terms = reader.read(ids, offsets)
    index = InvertedIndex(
        terms, CorpusStatistics(tokens_df.repartition(3), reader).weights(terms)
    )

    bags = [Counter(text.split()) for text in texts]
    doc_freq = Counter(word for bag in bags for word in bag)
    avg_length = np.mean([bag.total() for bag in bags])

    def bm25_weight(word, bag):
        idf = math.log(1 + (len(bags) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        return (
            idf
            * bag[word]
            * 2.2
            / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / avg_length))
        )

    for seed in (0, 17, 99):
        expected = [sum(bm25_weight(word, bag) for word in bags[seed]) for bag in bags]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-4)
