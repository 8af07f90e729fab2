"""Conversion of texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidewire.llm.arrays import mix, lengths_to_offsets, concat_ranges, run_offsets
from tidewire.llm.words import Words, followed_by


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text without words yields none.
    """
    words = Words.between_spaces(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + shingle_size - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    ngrams = padded_hashes
    for shift in range(1, shingle_size):
        ngrams = followed_by(ngrams[:-1], padded_hashes[shift:])

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = mix(ngrams[concat_ranges(padded_offsets[:-1], counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.zeros(len(hashes) + 1, bool)
    is_distinct[run_offsets(hashes)] = is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], lengths_to_offsets(is_distinct[:-1])[offsets]
