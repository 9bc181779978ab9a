"""Test data and helpers for the training-data operator tests."""

import random
from itertools import combinations

from pyspark.sql.functions import lit

# Synthetic texts covering empty values, unusual whitespace, corrupted text and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "word",
    "  Hello,   World!  It's 2024; we'RE here...\n",
    "<|endoftext|>",
    "a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|> <s></s><unk> <0x41>",
    "İstanbul ΟΔΟΣ STRAẞE J̌ ǰ é Å ﬁ",
    "no\xa0break\x85next line　wide\x1cfile​zero ▁mark",
    "日本語 \U0001f600\U0001f3fd \U00013000 ٤٢ \xbd\xb2 \x00\x7f�",
    "a" * 5000,
    "ab" * 3000 + " " * 300 + "-" * 700,
]


def documents(spark, texts, **columns):
    """Build a documents DataFrame with sequential IDs from 0 and optional literal columns."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return with_literal_columns(df.coalesce(2), **columns)


def with_literal_columns(df, **columns):
    return df.select("*", *(lit(value).alias(name) for name, value in columns.items()))


def random_text(
    seed: int, num_words: int, vocabulary: int = 5000, prefix: str = "w"
) -> str:
    """Generate a reproducible text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        prefix + digits_to_letters(rng.randrange(vocabulary)) for _ in range(num_words)
    )


def digits_to_letters(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in str(number))


def brute_force_components(
    texts: dict, threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    """Return each document's ID, shingle count and component, by all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        overlap = (
            len(shingles[a] & shingles[b])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            if min_id != max_id:
                component_ids = {
                    d: min_id if c == max_id else c for d, c in component_ids.items()
                }
    return [(doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts]
