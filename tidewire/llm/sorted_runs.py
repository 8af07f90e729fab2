"""Sorted runs of byte strings, with front coding and a longest common prefix (LCP) aware loser tree merge.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<4q"
_EXHAUSTED = (-1, b"")


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, between each row of a matrix and the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )


@dataclass(frozen=True)
class Run:
    """Fixed-width ``strings`` in ascending order, with their LCP array (``shared``) and integer ``fields``."""

    strings: np.ndarray
    shared: np.ndarray
    fields: np.ndarray

    @classmethod
    def of_rows(
        cls, strings: np.ndarray, fields: np.ndarray, row_indices: np.ndarray
    ) -> "Run":
        """Build a run from the rows at ``row_indices``, which must select the strings in ascending order."""
        strings = strings.take(row_indices, axis=0)
        return cls(
            strings, common_prefix_lengths(strings), fields.take(row_indices, axis=0)
        )

    def pack(self) -> bytes:
        """Front-code the run, dropping each string's common prefix with the previous one, then compress it."""
        suffixes = self.strings[
            np.arange(self.strings.shape[1], dtype=np.int16)
            >= self.shared[:, None].astype(np.int16)
        ]
        body = (
            self.fields.T.astype("<i8").tobytes()
            + self.shared.astype("<i2").tobytes()
            + suffixes.tobytes()
        )
        compressed = pa.Codec("zstd", compression_level=1).compress(body, asbytes=True)
        return (
            struct.pack(
                _HEADER_FORMAT, len(body), *self.strings.shape, self.fields.shape[1]
            )
            + compressed
        )

    @classmethod
    def merge(cls, packed_runs: Sequence[bytes]) -> "Run":
        """Merge packed runs into one. The LCP array of the result is a by-product of the merge."""
        runs, fields, widths = zip(*map(_unpack_run, packed_runs))
        run_indices, lcps, strings = [], [], bytearray()
        for run_idx, lcp, string in merge_with_loser_tree(runs, widths[0]):
            run_indices.append(run_idx)
            lcps.append(lcp)
            strings += string
        input_fields = np.concatenate(fields)
        merged_fields = np.empty_like(input_fields)
        merged_fields[np.argsort(run_indices, kind="stable")] = input_fields
        return cls(
            np.frombuffer(strings, np.uint8).reshape(-1, widths[0]),
            np.array(lcps),
            merged_fields,
        )


def merge_with_loser_tree(
    runs: Sequence[Iterator[tuple[int, bytes]]], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge runs of (LCP with the previous string, string), yielding (run index, LCP, string).

    Each node stores the loser of its last comparison and its LCP with the winner. On the path from the last emitted
    run to the root, all LCPs are relative to the same string, so the longer LCP wins without a byte comparison.
    Bytes are compared only when the LCPs are equal, starting after the common prefix.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    # Nodes start with a sentinel that wins every comparison. Inserting a run evicts one sentinel at the root.
    losers = [0] * num_runs
    loser_lcps = [width + 1] * num_runs
    pending_runs = iter(range(num_runs))
    run_idx = next(pending_runs)
    while True:
        lcp, heads[run_idx] = next(runs[run_idx], _EXHAUSTED)
        node = (num_runs + run_idx) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run_idx, lcp = (
                    run_idx,
                    lcp,
                    losers[node],
                    other_lcp,
                )
            elif other_lcp == lcp and 0 <= lcp < width:
                current = heads[run_idx]
                other = heads[losers[node]]
                pos = lcp
                if current[pos] == other[pos]:
                    diff_bits = int.from_bytes(current[pos + 1 :]) ^ int.from_bytes(
                        other[pos + 1 :]
                    )
                    pos = width - (diff_bits.bit_length() + 7) // 8
                loser_lcps[node] = pos
                if pos < width and other[pos] < current[pos]:
                    losers[node], run_idx = run_idx, losers[node]
            node >>= 1
        if lcp < 0:
            return
        if lcp > width:
            run_idx = next(pending_runs)
        else:
            yield run_idx, lcp, heads[run_idx]


def _unpack_run(packed: bytes) -> tuple[Iterator[tuple[int, bytes]], np.ndarray, int]:
    body_size, num_rows, width, num_fields = struct.unpack_from(_HEADER_FORMAT, packed)
    body = pa.Codec("zstd").decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], body_size, asbytes=True
    )
    fields = (
        np.frombuffer(body, "<i8", num_rows * num_fields)
        .reshape(num_fields, num_rows)
        .T
    )
    lcps = np.frombuffer(body, "<i2", num_rows, fields.nbytes)

    def decode_strings() -> Iterator[tuple[int, bytes]]:
        string, end = b"", fields.nbytes + lcps.nbytes
        for lcp in lcps.tolist():
            start, end = end, end + width - lcp
            string = string[:lcp] + body[start:end]
            yield lcp, string

    return decode_strings(), fields, width
