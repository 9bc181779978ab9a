"""Test chunked token counts against counts from encoding the full text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from qavault.llm import queries
from qavault.llm.tables import tokenizer_file
from qavault.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import assert_rows

FRAGMENTS = [
    "a",
    "aaaaaaa",
    " ",
    "     ",
    "the",
    "ing",
    "\n",
    "----",
    "▁",
    "\U00013000",
    "<s>",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(model.read_bytes())


@pytest.fixture(scope="module")
def whole_count(model):
    encoder = SentencePieceProcessor(model_file=str(model))
    return lambda text: len(encoder.encode(text or ""))


@pytest.fixture
def chunk_lengths(counter, monkeypatch):
    lengths, encode = [], counter._encode

    def encode_spy(text, start, stop):
        lengths.append(len(text[start:stop]))
        return encode(text, start, stop)

    monkeypatch.setattr(counter, "_encode", encode_spy)
    return lengths


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(FRAGMENTS) | st.text(), st.integers(1, 30))
    ),
    chunk=st.integers(25, 90),
    overlap=st.integers(1, 24),
)
def test_count_is_independent_of_chunk_size(counter, whole_count, runs, chunk, overlap):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert counter.count(text, chunk, overlap) == whole_count(text)


def test_typical_text_is_encoded_in_bounded_chunks(counter, whole_count, chunk_lengths):
    text = random_text(0, 20_000)
    assert counter.count(text, 1000, 64) == whole_count(text)
    assert max(chunk_lengths) == 1064


def test_overlap_expands_past_long_character_run(counter, whole_count, chunk_lengths):
    text = random_text(0, 100) + "a" * 3001 + random_text(1, 10_000)
    assert counter.count(text, 1000, 64) == whole_count(text)
    assert 3000 < max(chunk_lengths) < 10_000


def test_count_tokens_handles_edge_cases(spark, model, whole_count):
    texts = [*EDGE_CASE_TEXTS, "word", random_text(2, 200_000)]
    limit = whole_count("word")
    counts_df = count_tokens(documents(spark, texts, n_tokens="clash"), model, limit)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            whole_count(text),
            whole_count(text) > limit,
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert count_tokens(documents(spark, []), model).collect() == []


def test_query_counts_tokens_for_every_document(
    spark, sample_dir, sample_texts, whole_count
):
    counts = {doc_id: whole_count(text) for doc_id, text in sample_texts.items()}
    expected = [
        (d, len(sample_texts[d].encode()), n, n > 4096) for d, n in counts.items()
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)
