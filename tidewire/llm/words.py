"""Vectorized tokenization and word hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewire.llm.arrays import (
    sliding_uint64,
    mix,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

_SPACE, _LETTER, _PUNCTUATION = range(3)
_WORD_CLASSES = bytes(
    _SPACE if chr(byte) in string.whitespace else _LETTER for byte in range(256)
)
_TOKEN_CLASSES = bytes(
    _PUNCTUATION if chr(byte) in string.punctuation else _WORD_CLASSES[byte]
    for byte in range(256)
)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_BATCH = 1 << 15


class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, class_table: bytes):
        data, text_offsets = text_bytes(texts)
        lowered = data.tobytes().lower()
        byte_classes = np.frombuffer(lowered.translate(class_table), np.uint8)
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
        self._starts = boundaries[word_indices]
        self._lengths = boundaries[word_indices + 1] - self._starts
        self._bytes_at = sliding_uint64(np.frombuffer(lowered, np.uint8))
        self.offsets = np.searchsorted(self._starts, text_offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        return cls(texts, _WORD_CLASSES)

    @classmethod
    def and_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize valid UTF-8, treating each run of ASCII punctuation as a separate word."""
        return cls(pc.utf8_lower(texts), _TOKEN_CLASSES)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = np.empty(len(self._starts), np.uint64)
        for start in range(0, len(hashes), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            hashes[batch] = self._hash(self._starts[batch], self._lengths[batch])
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a hash of the first ``stem_bytes`` bytes (at most 8) of each word."""
        return mix(
            self._bytes_at[self._starts]
            & _PREFIX_MASKS[np.minimum(self._lengths, stem_bytes)]
        )

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix(self._bytes_at[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(lengths > 8)
        num_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, num_chunks)
        offsets = 8 * concat_ranges(1, num_chunks)
        chunks = (
            self._bytes_at[starts[word_ids] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix(chunks ^ mix(offsets.astype(np.uint64))),
            lengths_to_offsets(num_chunks)[:-1],
        )
        return hashes


def followed_by(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash in ``first`` with the word hash in ``second``. Finalize complete n-grams with ``mix``."""
    return (first ^ (first >> 29)) * _HASH_MULTIPLIER + second
