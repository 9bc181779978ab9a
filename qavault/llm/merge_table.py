"""Vectorized byte-pair merges for batches of short words."""

import numpy as np
import pandas as pd

from qavault.llm.batches import concat_ranges


class MergeTable:
    """An array-backed lookup table of a vocabulary's BPE merges.

    ``ranks[a][b]`` is the rank of merging ``a`` with ``b``, and ``results[rank]`` is the merged
    token id. A byte's initial id comes from ``inner_ids``, or ``final_ids`` at the end of a word.
    """

    def __init__(
        self,
        ranks: list[dict[int, int]],
        results: list[int],
        inner_ids: list[int],
        final_ids: list[int],
    ):
        self._size = np.int64(len(ranks))
        self._no_merge = len(results)
        pair_keys = [
            left * len(ranks) + right for left, row in enumerate(ranks) for right in row
        ]
        self._pairs = pd.Index(pair_keys, np.int64)
        # The index returns -1 for an unknown pair, which selects the trailing no-merge sentinel.
        pair_ranks = [rank for row in ranks for rank in row.values()]
        self._ranks = np.array([*pair_ranks, self._no_merge], np.int32)
        self._results = np.array(results, np.int32)
        self._byte_ids = np.array(inner_ids + final_ids, np.int32)
        self._byte_ranks = np.array(
            [self._rank(left, self._byte_ids) for left in inner_ids]
        )

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words, returning flat token ids and the token count of each word.

        ``offsets`` splits the bytes in ``data`` into non-empty words. Words of equal length form
        the rows of a matrix. Each step applies the lowest-ranked merge in each row (leftmost on
        ties), then stacks those rows with the words that are one symbol shorter.
        """
        codes = data.astype(np.int32)
        lengths = np.diff(offsets)
        codes[offsets[1:] - 1] += 256
        ids = self._byte_ids.take(codes)
        initial_ranks = self._byte_ranks[data, np.roll(codes, -1)]
        initial_ranks[offsets[1:] - 1] = self._no_merge

        counts = np.ones_like(lengths)
        max_length = lengths.max(initial=0)
        word_idx = np.empty(0, np.int64)
        symbols = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_word_idx = np.flatnonzero(lengths == width)
            positions = offsets[new_word_idx, None] + np.arange(width)
            word_idx = np.concatenate((word_idx, new_word_idx))
            symbols = np.concatenate((symbols, ids.take(positions)))
            ranks = np.concatenate((ranks, initial_ranks.take(positions)))
            best_idx = ranks.argmin(axis=1)
            active = ranks[np.arange(len(word_idx)), best_idx] != self._no_merge
            finished_idx = word_idx[~active]
            word_idx = word_idx[active]
            ids[offsets[finished_idx, None] + np.arange(width)] = symbols.compress(
                ~active, axis=0
            )
            counts[finished_idx] = width
            symbols, ranks = self._merge_at(
                symbols.compress(active, axis=0),
                ranks.compress(active, axis=0),
                best_idx[active],
            )
        return ids.take(concat_ranges(offsets[:-1], counts)), counts

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair starting at ``columns`` in each row and update the adjacent pair ranks."""
        num_rows, width = symbols.shape
        positions = np.arange(num_rows) * width + columns
        merged = self._results.take(ranks.take(positions))
        symbols = np.delete(symbols, positions)
        ranks = np.delete(ranks, positions)
        positions -= np.arange(num_rows)
        symbols[positions] = merged
        stale_idx = np.concatenate(
            (positions[columns > 0] - 1, positions[columns < width - 2])
        )
        ranks[stale_idx] = self._rank(
            symbols.take(stale_idx), symbols.take(stale_idx + 1)
        )
        return symbols.reshape(num_rows, width - 1), ranks.reshape(num_rows, width - 1)

    def _rank(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        return self._ranks.take(self._pairs.get_indexer(left * self._size + right))
