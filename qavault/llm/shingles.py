"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from qavault.llm.words import Words, hash_strings, ngram_hashes, mix_bits


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingle_hashes = mix_bits(ngram_hashes(hashes, width)).view(np.int64)
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            shingles = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(
                shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
            )
        else:
            sets.append(
                mix_bits(ngram_hashes(hashes[start:stop], stop - start)).view(np.int64)
            )
    return sets
