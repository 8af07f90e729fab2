"""A double-array trie (Aoe, 1989) with matching vectorized across start positions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

_ALPHABET = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions to ``t = base[s] + b`` on byte ``b`` if ``check[t] == s``. State 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, mapping: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * _ALPHABET + bytes(2 * _ALPHABET))
        first_free = _ALPHABET
        stack = [(0, 0, sorted(mapping))] if mapping else []
        while stack:
            state, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                value[state] = mapping[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            slot = first_free = occupied.find(0, first_free)
            min_byte = min(children)
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            base[state] = slot - min_byte
            occupied.extend(bytes(max(0, slot + 3 * _ALPHABET - len(occupied))))
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def matches(self, data: np.ndarray, end_limits: np.ndarray) -> np.ndarray:
        """Return all key matches in ``data`` as an array with three rows: start, end and value.

        A match must end at or before ``end_limits[start]``. Shorter matches come first.
        """
        ends = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        results, length = [np.empty((3, 0), np.int32)], 0
        while len(ends):
            next_states = self.base.take(states) + data.take(ends)
            active = np.flatnonzero(self.check.take(next_states) == states)
            states = next_states.take(active)
            ends = ends.take(active) + 1
            length = length + 1
            values = self.value.take(states)
            results.append(
                np.stack([ends - length, ends, values]).compress(values >= 0, axis=1)
            )
            active = np.flatnonzero(ends < end_limits.take(ends - 1))
            states = states.take(active)
            ends = ends.take(active)
        return np.concatenate(results, axis=1)
