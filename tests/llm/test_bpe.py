"""Tests for byte-pair encoding and decoding, with the tokenizers library as the reference."""

import hashlib
import json
import struct
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from qavault.llm import bpe, queries
from qavault.llm.bpe_model import BytePairModel, CompiledMerges, merge_symbols
from qavault.llm.tables import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.compare import assert_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def both_models(name):
    path = tokenizer_file(name)
    return BytePairModel(path.read_bytes()), Tokenizer.from_file(str(path))


def assert_same_ids(name, texts):
    model, reference = both_models(name)
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    a, b, aa, ab = range(4)
    ranks = [{b: 0, a: 1}, {}, {}, {}, {}]
    assert merge_symbols([a, a, b], ranks, [ab, aa]) == [a, ab]
    assert merge_symbols([a, a, a], ranks, [ab, aa]) == [aa, a]
    assert merge_symbols([b], ranks, [ab, aa]) == [b]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aAsS'tT \n.!1\xe9İ\xdf<|>"), max_size=4))
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    assert_same_ids(name, texts)


def test_preprocessing_matches_reference_for_all_latin_characters():
    assert_same_ids(
        TOKENIZER_FILES[0],
        [f"{c} a{c}B {c}{c}1 '{c} .{c}" for c in map(chr, range(0x400))],
    )


@cache
def compiled_model(name):
    return CompiledMerges(tokenizer_file(name).read_bytes())


def assert_same_compiled_ids(name, texts):
    ids, offsets = compiled_model(name).encode(pa.array(texts, pa.string()))
    expected = both_models(name)[1].encode_batch(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("aAsS'tT \n\xa0.!1\xbd\xe9İ\u023a\xdf<|>"), max_size=4)
)
def test_compiled_merges_match_reference_for_arbitrary_text(name, texts):
    assert_same_compiled_ids(name, texts)


def test_compiled_merges_handle_all_latin_characters_and_word_lengths():
    char_texts = [f"{c} a{c}B {c}{c}1 '{c} .{c}" for c in map(chr, range(0x400))]
    repeated_texts = [f"{'a' * n} {'!' * n} {'É' * n} x{'ha' * n}" for n in range(70)]
    assert_same_compiled_ids(
        TOKENIZER_FILES[0],
        [*char_texts, *repeated_texts, *filter(None, EDGE_CASE_TEXTS)],
    )


def test_unseen_latin_words_avoid_per_word_merging(monkeypatch):
    monkeypatch.setattr(
        CompiledMerges, "_merge", lambda self, part: pytest.fail(repr(part))
    )
    assert_same_compiled_ids(
        TOKENIZER_FILES[0], [random_text(7, 3000), "Größere Übungen, (déjà) 1234 fois!"]
    )


def test_full_cache_does_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr("qavault.llm.bpe_model.CACHED_WORDS", 50)
    for seed in range(3):
        assert_same_ids(TOKENIZER_FILES[0], [random_text(seed, 300, vocabulary=200)])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_round_trip_matches_reference(spark, name):
    path = tokenizer_file(name)
    reference = both_models(name)[1]
    texts = [*EDGE_CASE_TEXTS, "word", random_text(1, 100_000)]
    docs = documents(spark, texts, ids="clash", decoded=1)
    result = bpe.decode(bpe.encode(docs, path), path).orderBy("doc_id").collect()
    assert [row.text for row in result] == texts
    for row in result:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name != "byte_bpe_50k.json" or row.decoded == (row.text or "")


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    assert_rows(
        bpe.decode(df, tokenizer_file(TOKENIZER_FILES[0])).drop("ids"),
        [("",), ("",), ('! "',)],
    )


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(TOKENIZER_FILES[0])
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).collect() == []


def test_rejects_unsupported_tokenizer_settings():
    config = json.loads(tokenizer_file(TOKENIZER_FILES[0]).read_bytes())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairModel(json.dumps(config).encode())


def test_round_trip_query_digests_match_reference(spark, sample_dir, sample_texts):
    reference = both_models(TOKENIZER_FILES[0])[1]
    expected = []
    encodings = reference.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    for doc_id, ids in zip(sample_texts, (encoding.ids for encoding in encodings)):
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(content).hexdigest() for content in (packed, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, sample_dir), expected)
