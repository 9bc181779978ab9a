"""Exact token counts for texts of any length, using overlap resynchronisation.

The encoder needs far more memory than its input, so very large texts are encoded in overlapping
chunks. Tokens near a chunk's edge may be wrong, so adjacent chunks are spliced inside their
overlap, at a shared token boundary that is provably stable.

Proof: every symbol that byte-pair encoding (BPE) forms is a vocabulary piece. If no piece that
occurs in the text spans a position, then no merge crosses it, and the two sides are tokenised
independently.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from qavault.llm.batches import to_python_list, sliced_udf, sanitize_text

# SentencePiece represents a space with this character.
SPACE_MARK = "\u2581"


def count_tokens(
    docs: DataFrame,
    model: str | Path,
    limit: int = 4096,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) to ``docs``.

    ``model`` is the path to a SentencePiece BPE model whose normalisation only affects spaces.
    BOS and EOS tokens are not counted, and a null or empty text has no tokens. The chunk and
    overlap sizes bound the encoder's memory use and never affect the counts.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    model_bytes = Path(model).read_bytes()
    load_counter(model_bytes)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def count_batch(texts: pa.Array) -> pa.Array:
        counter = load_counter(broadcast_model.value)
        counts = [
            counter.count(text, chunk_chars, overlap_chars)
            for text in to_python_list(texts)
        ]
        return pa.array(counts, pa.int64())

    with_counts = docs.withColumns(
        {
            "n_bytes": coalesce(octet_length(text_col), lit(0)).cast("bigint"),
            "n_tokens": sliced_udf(docs.sparkSession, count_batch, "bigint")(
                sanitize_text(text_col)
            ),
        }
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


@dataclass(frozen=True)
class Chunk:
    """The character range from ``start`` to ``stop``, with each token's offset in the full text."""

    start: int
    stop: int
    boundaries: list[int]

    def tokens_before(self, position: int) -> int:
        return bisect_left(self.boundaries, position)

    def has_boundary(self, position: int) -> bool:
        return self.tokens_before(position + 1) > self.tokens_before(position)


class TokenCounter:
    """Counts the tokens of one text at a time."""

    def __init__(self, model: bytes):
        self._encoder = encoder = SentencePieceProcessor(model_proto=model)
        piece_ids = range(encoder.get_piece_size())
        self._pieces = {
            encoder.id_to_piece(n) for n in piece_ids if not encoder.is_byte(n)
        }
        self._reach = max(map(len, self._pieces))
        probe = " A  \ufb01\te\u0301 "
        if not encoder.normalize(probe).endswith(probe.replace(" ", SPACE_MARK)):
            raise ValueError(
                "boundaries cannot be proven for a model that rewrites its input"
            )
        if len(self._pieces) == len(piece_ids):
            raise ValueError(
                "boundaries cannot be proven for a model without byte fallback"
            )

    def count(self, text: str, chunk_chars: int, overlap_chars: int) -> int:
        """Return the number of tokens that encoding ``text`` without chunking would produce."""
        if len(text) <= chunk_chars + overlap_chars:
            return len(self._encoder.encode(text))
        # `total` counts all tokens before `splice_pos`; later tokens come from `left`.
        total = splice_pos = 0
        left = self._encode(text, 0, chunk_chars + overlap_chars)
        while left.stop < len(text):
            left, right, boundary = self._resynchronise(
                text, left, chunk_chars, overlap_chars
            )
            if boundary is None:
                break
            total += left.tokens_before(boundary) - left.tokens_before(splice_pos)
            left, splice_pos = right, boundary
        return total + len(left.boundaries) - left.tokens_before(splice_pos)

    def _resynchronise(
        self, text: str, left: Chunk, chunk_chars: int, overlap: int
    ) -> tuple[Chunk, Chunk, int | None]:
        """Return ``left`` (possibly extended), the next chunk, and the boundary to splice them at.

        While the chunks do not align, as in a long run of one character, both are extended to
        double the overlap. The boundary is None if ``left`` reaches the end of the text first.
        """
        start = left.stop - overlap
        while True:
            right = self._encode(text, start, left.stop + chunk_chars)
            boundary = self._common_boundary(text, left, right)
            if boundary is not None or left.stop == len(text):
                return left, right, boundary
            overlap *= 2
            left = self._encode(text, left.start, start + overlap)

    def _encode(self, text: str, start: int, stop: int) -> Chunk:
        spans = self._encoder.encode(text[start:stop], return_type="offset_mapping")[
            "offsets"
        ]
        return Chunk(start, min(stop, len(text)), [start + begin for begin, _ in spans])

    def _common_boundary(self, text: str, left: Chunk, right: Chunk) -> int | None:
        # The encoder prepends a space to each chunk; skip the maximum piece length to get past it.
        for position in left.boundaries[
            left.tokens_before(right.start + self._reach) :
        ]:
            if right.has_boundary(position) and self._is_stable(text, position):
                return position
        return None

    def _is_stable(self, text: str, position: int) -> bool:
        """Return True if no vocabulary piece occurring in ``text`` spans ``position``."""
        max_piece_len = self._reach
        window = text[position - max_piece_len : position + max_piece_len].replace(
            " ", SPACE_MARK
        )
        return not any(
            window[start:stop] in self._pieces
            for start in range(max_piece_len - 1, 0, -1)
            for stop in range(
                max_piece_len + 1, min(start + max_piece_len, len(window)) + 1
            )
        )


@lru_cache(maxsize=1)
def load_counter(model: bytes) -> TokenCounter:
    """Return the counter for a serialised model, cached on each worker across tasks."""
    return TokenCounter(model)
