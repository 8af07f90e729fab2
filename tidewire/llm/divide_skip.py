"""T-occurrence search in an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import log2

import numpy as np

from tidewire.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Cost of a binary search probe relative to a heap operation, from the paper. Determines the number of long lists.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 1 << 18


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id found in at least ``threshold`` of the ascending posting lists.

    If the smallest id misses the threshold, so does every id below the ``threshold``-th smallest heap entry, so
    the preceding lists skip ahead to that entry.
    """
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists) if ids]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            next_id = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            next_id = heap[0][0]
        for _, list_idx, position in popped:
            ids = posting_lists[list_idx]
            if (position := bisect_left(ids, next_id, position)) < len(ids):
                heappush(heap, (ids[position], list_idx, position))


class InvertedIndex:
    """Maps each token that occurs in multiple sets to a sorted posting list of set ids."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        """Build the index from the concatenated ``tokens`` of all sets and the per-set ``sizes``."""
        _, token_ids, lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = lengths[token_ids] > 1
        token_ids = token_ids[is_shared]
        set_ids = segment_ids(sizes)[is_shared]
        self._sizes, self._sets = sizes, len(sizes)
        self._lengths = np.where(lengths > 1, lengths, 0)
        self._starts = lengths_to_offsets(self._lengths)
        # Store all posting lists in one sorted array so that binary searches can be vectorized.
        self._entries = np.sort(token_ids * self._sets + set_ids)
        self.shared_tokens = np.bincount(set_ids, minlength=self._sets)
        self._lists_of = np.split(token_ids, np.cumsum(self.shared_tokens)[:-1])

    def search(
        self, query_id: int, threshold: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of candidates sharing at least ``threshold`` tokens with set ``query_id``.

        Posting lists are split into long and short ones. Even a set in every long list must reach the remaining
        threshold in the short lists, so those are merged first and only their matches are probed in the long lists.
        """
        token_ids = self._lists_of[query_id]
        token_ids = token_ids[np.argsort(-self._lengths[token_ids], kind="stable")]
        max_length = self._lengths[token_ids].max(initial=1)
        long_lists, short_lists = np.split(
            token_ids,
            [min(int(threshold / (_PROBE_COST * log2(max_length) + 1)), threshold - 1)],
        )

        merged = merge_skip(
            self._read(short_lists, candidate_mask), threshold - len(long_lists)
        )
        set_ids, counts = np.array(list(merged), np.int64).reshape(-1, 2).T
        batch_size = max(_PROBE_BATCH_SIZE // max(len(set_ids), 1), 1)
        for start in range(0, len(long_lists) if len(set_ids) else 0, batch_size):
            probes = (
                np.sort(long_lists[start : start + batch_size])[:, None] * self._sets
                + set_ids
            )
            counts += (
                self._entries.take(np.searchsorted(self._entries, probes), mode="clip")
                == probes
            ).sum(axis=0)
        return set_ids[counts >= threshold], counts[counts >= threshold]

    def similar(
        self, query_id: int, threshold_pct: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of candidates at least ``threshold_pct`` percent similar to ``query_id``.

        Uses Jaccard similarity and only considers ids greater than ``query_id``.
        """
        min_overlaps = -(
            -threshold_pct
            * (self._sizes[query_id] + self._sizes)
            // (100 + threshold_pct)
        )
        candidate_mask = candidate_mask & (
            np.minimum(self.shared_tokens, self.shared_tokens[query_id]) >= min_overlaps
        )
        candidate_mask[: query_id + 1] = False
        if not candidate_mask.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        set_ids, overlaps = self.search(
            query_id, int(min_overlaps[candidate_mask].min()), candidate_mask
        )
        is_similar = overlaps >= min_overlaps[set_ids]
        return set_ids[is_similar], overlaps[is_similar]

    def _read(
        self, token_ids: np.ndarray, candidate_mask: np.ndarray
    ) -> list[list[int]]:
        set_ids = (
            self._entries[
                concat_ranges(self._starts[token_ids], self._lengths[token_ids])
            ]
            % self._sets
        )
        is_candidate = candidate_mask[set_ids]
        offsets, set_ids = (
            lengths_to_offsets(is_candidate)[
                lengths_to_offsets(self._lengths[token_ids])
            ].tolist(),
            set_ids[is_candidate].tolist(),
        )
        return [set_ids[start:end] for start, end in pairwise(offsets)]


def find_spanning_edges(
    tokens: np.ndarray, sizes: np.ndarray, components: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between sets with a Jaccard similarity of at least ``threshold_pct`` percent.

    Sets with the same label in ``components`` are treated as already connected. Each set is compared only with
    later sets in other components, so a large cluster of near duplicates takes a few searches, not one per set.
    """
    index = InvertedIndex(tokens, sizes)
    components = components.copy()
    for query_id in range(len(sizes) - 1):
        match_ids, _ = index.similar(
            query_id, threshold_pct, components != components[query_id]
        )
        if len(match_ids):
            matched_components, first_indices = np.unique(
                components[match_ids], return_index=True
            )
            components[np.isin(components, matched_components)] = components[query_id]
            yield from (
                (query_id, match_id) for match_id in match_ids[first_indices].tolist()
            )
