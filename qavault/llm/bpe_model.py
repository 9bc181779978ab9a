"""Byte-level byte-pair encoding (BPE) models loaded from a ``tokenizer.json`` file."""

import codecs
import json
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from qavault.llm.batches import (
    as_lists,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
)
from qavault.llm.merge_table import MergeTable
from qavault.llm.words import Words

# Limits of the per-worker token id cache: number of words, and characters per word.
CACHED_WORDS = 500_000
CACHED_WORD_LENGTH = 40
# Vectorized merging is O(n^2) for a word of n bytes, so it is only used for short words.
ARRAY_WORD_LENGTH = 48

# Preprocessing settings that allow word-by-word encoding: lowercase and drop whitespace.
WORD_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTER = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Text up to this code point is always NFC and has the same categories in all Unicode versions used.
LAST_LATIN = "\u024f"

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
# Vocabularies map printable bytes to themselves and other bytes to code points starting at U+0100.
_BYTE_TO_CHAR = {byte: 0x100 + i for i, byte in enumerate(_OTHER_BYTES)}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}
_BYTE_ALPHABET = "".join(chr(_BYTE_TO_CHAR.get(byte, byte)) for byte in range(256))

_split_word = regex.compile(WORD_PATTERN).findall
_REMOVED = -1
# Character classes of ``WORD_PATTERN`` by group number; ``_IRREGULAR`` means context-dependent.
_match_kind = regex.compile(r"(\s)|(\p{N})|(\p{L})|(.)").match
_IRREGULAR, _SPACE, _NUMBER = range(3)


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], results: list[int]
) -> list[int]:
    """Apply all merges to ``symbols``: lowest rank first, and leftmost first within a rank.

    ``ranks[a][b]`` is the rank of merging ``a`` with ``b``, and ``results[rank]`` is the merged
    token id. Symbols are stored in a doubly linked list and candidate merges in a heap. Stale
    heap entries are skipped when popped (lazy deletion), so a word of n symbols takes
    O(n log n) time.
    """
    count = len(symbols)
    # The sentinel follows the last symbol and, as index -1, also precedes the first.
    symbols = [*symbols, _REMOVED]
    prev_idx = list(range(-1, count))
    next_idx = list(range(1, count + 2))
    heap = [
        (rank, i)
        for i in range(count - 1)
        if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged = symbols[left] = results[rank]
        symbols[right] = _REMOVED
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := ranks[symbols[prev_idx[left]]].get(merged)) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := ranks[merged].get(symbols[successor])) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _REMOVED]


class BytePairModel:
    """Batch BPE encoder and decoder whose output matches the ``tokenizers`` library.

    Added tokens, such as ``<|endoftext|>``, are recognized anywhere in the text. No tokens are
    inserted, and nothing is truncated or padded. Raises ``ValueError`` for tokenizer settings
    that would produce different output.
    """

    def __init__(self, definition: bytes):
        settings = json.loads(definition)
        _check_supported(settings)
        model = settings["model"]
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]

        # The last entry stays empty so that lookups for ``_REMOVED`` (-1) find no merge.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(self.tokens) + 1)]
        self._results = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[left]][vocab[right]] = rank
            self._results.append(vocab[left + right])
        self._inner_ids = [vocab[char] for char in _BYTE_ALPHABET]
        self._final_ids = [vocab[char + self._suffix] for char in _BYTE_ALPHABET]

        longest_first = sorted(self._added, key=len, reverse=True)
        added_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self._split_added = regex.compile(f"({added_pattern})").split
        self._shortest_added = min(map(len, self._added), default=0)
        self._word_by_word = (
            (settings["normalizer"] or {}).get("normalizers") == WORD_NORMALIZER
            and settings["pre_tokenizer"].get("pretokenizers") == WORD_SPLITTER
            and not regex.search(r"\s", "".join(self._added))
        )
        empty_vocab_settings = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._preparation = Tokenizer.from_str(
            json.dumps(settings | empty_vocab_settings)
        )
        self._restores_bytes = settings["decoder"] is not None
        strings = self._token_bytes() if self._restores_bytes else self.tokens
        self._strings = pa.array(strings)
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets where each text's ids start."""
        if not self._word_by_word:
            ids, lengths = _concat_encoded(
                [self._encode_text(text) for text in to_python_list(texts)]
            )
            return ids, lengths_to_offsets(lengths)
        words = Words.of(texts)
        ids, starts, lengths = self._encode_words(words.vocabulary)
        lengths = lengths[words.codes]
        return (
            ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence by concatenating its token strings, skipping unknown ids.

        If no decoder is configured, the raw token strings are joined with spaces.
        """
        in_range = (ids >= 0) & (ids < len(self.tokens))
        strings = self._strings.take(pa.array(ids, mask=~in_range))
        unknown_idx = np.flatnonzero(strings.is_null())
        token_lists = as_lists(
            strings.drop_null(), offsets - np.searchsorted(unknown_idx, offsets)
        )
        if not self._restores_bytes:
            return pc.binary_join(token_lists, " ")
        joined = to_python_list(pc.binary_join(token_lists, b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks indexed by id: tokens that must start a word, and that must end one."""
        tokens = [token or "" for token in self.tokens]
        if self._suffix:
            ends_word = np.array([token.endswith(self._suffix) for token in tokens])
            return np.zeros_like(ends_word), ends_word
        first_bytes = [(token or b"")[:1] for token in self._token_bytes()]
        starts_word = np.array(
            [byte.isascii() and not byte.isalnum() for byte in first_bytes]
        )
        return starts_word, np.zeros_like(starts_word)

    def _token_bytes(self) -> list[bytes | None]:
        return [
            token
            and (token.encode() if token in self._added else _token_to_bytes(token))
            for token in self.tokens
        ]

    def _remembered(self, words: list[str], encode_fn) -> list[bytes]:
        """Look up each word in the cache, calling ``encode_fn`` on a cache miss."""
        if len(self._cache) > CACHED_WORDS:
            # Evict the newer half, since frequent words tend to be cached early.
            self._cache = dict(islice(self._cache.items(), CACHED_WORDS // 2))
        encoded = list(map(self._cache.get, words))
        for miss_idx in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[miss_idx]
            encoded[miss_idx] = encode_fn(word)
            if len(word) <= CACHED_WORD_LENGTH:
                self._cache[word] = encoded[miss_idx]
        return encoded

    def _encode_words(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        ids, lengths = _concat_encoded(self._remembered(words, self._encode_word))
        return ids, lengths_to_offsets(lengths)[:-1], lengths

    def _encode_word(self, word: str) -> bytes:
        """Encode a string that contains no ASCII whitespace, such as ``Hello,``."""
        has_added_token = (
            len(word) >= self._shortest_added and len(self._split_added(word)) > 1
        )
        if has_added_token or not (word.isascii() or max(word) <= LAST_LATIN):
            return self._encode_text(word)
        lower = word.lower()
        if lower.isalpha():
            return self._cache.get(lower) or self._merge(lower.encode())
        parts = _split_word(lower)
        return b"".join(
            [self._cache.get(part) or self._merge(part.encode()) for part in parts]
        )

    def _encode_text(self, text: str) -> bytes:
        """Encode any text; ``tokenizers`` normalizes and splits it with its own Unicode tables."""
        normalizer = self._preparation.normalizer
        splitter = self._preparation.pre_tokenizer
        encoded = []
        for i, segment in enumerate(self._split_added(text)):
            if i % 2:
                encoded.append(array("i", [self._added[segment]]).tobytes())
            elif segment:
                segment = normalizer.normalize_str(segment) if normalizer else segment
                parts = [
                    _token_to_bytes(part)
                    for part, _ in splitter.pre_tokenize_str(segment)
                ]
                encoded += self._remembered(parts, self._merge)
        return b"".join(encoded)

    def _merge(self, part: bytes) -> bytes:
        symbols = [self._inner_ids[byte] for byte in part]
        symbols[-1] = self._final_ids[part[-1]]
        return array("i", merge_symbols(symbols, self._ranks, self._results)).tobytes()


class CompiledMerges(BytePairModel):
    """A :class:`BytePairModel` with identical output and much less per-word Python overhead.

    Latin-script words are lowercased, split and merged with vectorized operations. Other words
    go through the cache and are merged by the ``tokenizers`` library.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._tokenize = Tokenizer.from_buffer(definition).model.tokenize
        self._merges = MergeTable(
            self._ranks, self._results, self._inner_ids, self._final_ids
        )
        # These characters are context-dependent: they may start a contraction or an added token.
        self._kinds, self._lower = _build_latin_tables(
            {"'", *(token[:1] for token in self._added)}
        )

    def _encode_words(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code_points = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), "<u4")
        bounds = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        classes = self._kinds.take(code_points, mode="clip")
        sizes = np.diff(bounds)
        use_fallback = sizes > ARRAY_WORD_LENGTH
        use_fallback[
            bounds.searchsorted(np.flatnonzero(classes == _IRREGULAR), "right") - 1
        ] = True
        classes[np.repeat(use_fallback, sizes)] = _SPACE

        keep_mask = classes != _SPACE
        is_part_start = keep_mask & (
            (classes != np.roll(classes, 1)) | (classes == _NUMBER)
        )
        lower = self._lower.take(code_points[keep_mask]).tobytes().decode("utf-32-le")
        utf8_bytes = np.frombuffer(lower.encode(), np.uint8)
        part_starts = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)[
            is_part_start[keep_mask]
        ]
        ids, counts = self._merges.apply(
            utf8_bytes, np.append(part_starts, len(utf8_bytes))
        )
        offsets = lengths_to_offsets(counts)[lengths_to_offsets(is_part_start)[bounds]]
        starts, lengths = offsets[:-1], np.diff(offsets)

        fallback_words = [words[i] for i in np.flatnonzero(use_fallback).tolist()]
        fallback_ids, fallback_starts, fallback_lengths = super()._encode_words(
            fallback_words
        )
        starts[use_fallback], lengths[use_fallback] = (
            len(ids) + fallback_starts,
            fallback_lengths,
        )
        return np.concatenate((ids, fallback_ids)), starts, lengths

    def _merge(self, part: bytes) -> bytes:
        tokens = self._tokenize(
            codecs.charmap_decode(part, "strict", _BYTE_ALPHABET)[0]
        )
        return array("i", [token.id for token in tokens]).tobytes()


@lru_cache(maxsize=1)
def load_model(
    definition: bytes, kind: type[BytePairModel] = BytePairModel
) -> BytePairModel:
    """Load a model from tokenizer JSON. Each worker reuses it and its word cache across tasks."""
    return kind(definition)


def _concat_encoded(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(bytearray().join(encoded), np.int32)
    return ids, np.fromiter(map(len, encoded), np.int64) // ids.itemsize


def _build_latin_tables(irregular_chars: set[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build Latin character class and lowercase lookup tables. The last entry is a catch-all."""
    size = ord(LAST_LATIN) + 2
    classes = np.full(size, _IRREGULAR, np.uint8)
    lowercase = np.zeros(size, "<u4")
    for code_point in range(size - 1):
        lower = chr(code_point).lower()
        if len(lower) == 1 and chr(code_point) not in irregular_chars:
            classes[code_point], lowercase[code_point] = _match_kind(
                lower
            ).lastindex, ord(lower)
    return classes, lowercase


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    steps = [step.get("type") for step in splitter.get("pretokenizers", [splitter])]
    if model.get("type", "BPE") != "BPE" or "ByteLevel" not in steps:
        raise ValueError("the tokenizer is not a byte-level byte-pair encoding")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ["single_word", "lstrip", "rstrip"]
    token_options += ["normalized"] if settings["normalizer"] else []
    unsupported = {key for key in model_options if model.get(key)}
    unsupported |= {
        key for tok in settings["added_tokens"] for key in token_options if tok[key]
    }
    unsupported |= (
        {settings["decoder"]["type"]} - {"ByteLevel"} if settings["decoder"] else set()
    )
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer settings: {', '.join(sorted(unsupported))}"
        )
