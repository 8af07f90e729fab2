"""Distributed merge sort of anchored suffixes, used to find duplicate spans from longest common prefixes (LCP)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tidewire.llm.anchors import Anchors, find_anchors, gram_lengths
from tidewire.llm.arrays import mix, segment_ids, run_offsets
from tidewire.llm.frames import Columns, map_batches, map_groups
from tidewire.llm.sorted_runs import Run, common_prefix_lengths, argsort_strings

_ID, _VARIANT, _POSITION, _PART = range(4)
_LENGTH_BYTES = 4
_MESSAGE_SCHEMA = "part long, run binary, spans binary"
_SPAN_SCHEMA = "id long, variant long, start long, end long"


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (document key ..., start, end) rows and merge adjacent or overlapping spans within each document."""
    spans = spans[np.lexsort(spans.T[-2::-1])]
    doc_offsets = segment_ids(np.diff(run_offsets(*spans.T[:-2]))) << 32
    max_end = np.maximum.accumulate(doc_offsets + spans[:, -1])
    is_group_start = np.ones(len(spans), bool)
    is_group_start[1:] = (doc_offsets + spans[:, -2])[1:] > max_end[:-1]
    merged = spans[is_group_start]
    merged[:, -1] = (max_end - doc_offsets)[np.roll(is_group_start, -1)]
    return merged


@dataclass(frozen=True)
class SuffixSort:
    """Sorts the suffixes of candidate passages into ``parts`` partitions, each small enough for one task.

    A suffix's sort key consists of its text up to the end of its windows, the extent of those windows on both sides,
    and the preceding text reversed. Suffixes are hash-partitioned by their first n-gram, which co-locates potential
    matches without sampling or broadcasting range boundaries. Tasks sort ``run_size`` suffixes at a time and shuffle
    them as front-coded runs. A run is split at most ``fan_out`` ways, so higher partition counts need intermediate
    merge-and-split stages.
    """

    window: int
    parts: int
    run_size: int
    fan_out: int

    def repeated_spans(self, passages: DataFrame) -> DataFrame:
        """Return possibly overlapping byte spans that cover exactly the windows with an earlier occurrence."""
        strides = [1]
        while strides[0] * self.fan_out < self.parts:
            strides.insert(0, strides[0] * self.fan_out)
        messages = map_batches(
            passages, partial(self._sort_locally, strides[0]), _MESSAGE_SCHEMA
        )
        for stride, next_stride in pairwise(strides):
            messages = self._exchange(
                messages, stride, partial(self._pass_on, next_stride), _MESSAGE_SCHEMA
            )
        return self._exchange(messages, 1, self._finish, _SPAN_SCHEMA)

    def _exchange(
        self, messages: DataFrame, stride: int, reducer, schema: str
    ) -> DataFrame:
        """Shuffle and reduce messages, salting each range of ``stride`` partitions into partition-sized groups."""
        salted = messages.withColumn(
            "lane", pmod(xxhash64("run", "spans"), lit(stride))
        )

        def reduce_groups(
            batch: pa.RecordBatch, offsets: np.ndarray
        ) -> Iterator[Columns]:
            for start, end in pairwise(offsets):
                runs, spans = (
                    batch[name][start:end].drop_null().to_pylist()
                    for name in ("run", "spans")
                )
                yield from reducer(
                    runs, np.frombuffer(b"".join(spans), np.int64).reshape(-1, 4)
                )

        return map_groups(
            salted.repartition(self.parts, "part", "lane"),
            ["part", "lane"],
            reduce_groups,
            schema,
        )

    def _sort_locally(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for strings, fields in _coalesce_batches(
            self._suffixes(batches), self.run_size
        ):
            yield from self._send(
                Run.of_rows(strings, fields, argsort_strings(strings)), stride
            )

    def _pass_on(
        self, stride: int, runs: list[bytes], spans: np.ndarray
    ) -> Iterator[Columns]:
        yield from self._send_spans(spans, stride)
        if runs:
            yield from self._send(Run.merge(runs), stride)

    def _finish(self, runs: list[bytes], spans: np.ndarray) -> Iterator[Columns]:
        if runs:
            distinct, duplicate_spans = self._drop_copies(Run.merge(runs))
            spans = np.concatenate(
                [spans, duplicate_spans, self._partial_repeats(distinct)]
            )
        yield list(merge_spans(spans).T.copy())

    def _send(self, run: Run, stride: int) -> Iterator[Columns]:
        run, duplicate_spans = self._drop_copies(run)
        yield from self._send_spans(duplicate_spans, stride)
        targets = run.fields[:, _PART] // stride
        order = np.argsort(targets, kind="stable")
        offsets = run_offsets(targets[order])
        packed = [
            Run.of_rows(run.strings, run.fields, order[start:end]).pack()
            for start, end in pairwise(offsets)
        ]
        yield targets[order[offsets[:-1]]], packed, [None] * len(packed)

    def _send_spans(self, spans: np.ndarray, stride: int) -> Iterator[Columns]:
        """Forward spans already known to be duplicates to an arbitrary partition."""
        if len(spans):
            yield [int(spans.sum()) % self.parts // stride], [None], [
                merge_spans(spans).tobytes()
            ]

    def _suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for gram in batch["gram"].unique():
                passages = batch.filter(pc.equal(batch["gram"], gram))
                ids = passages["id"].to_numpy()
                variants = passages["variant"].to_numpy()
                for anchors in find_anchors(passages, self.window, gram.as_py()):
                    partition_ids = (
                        mix(anchors.key.view(np.uint64)) % self.parts
                    ).view(np.int64)
                    fields = (
                        ids[anchors.row],
                        variants[anchors.row],
                        anchors.at + anchors.shift,
                        partition_ids,
                    )
                    yield self._strings(anchors), np.stack(fields, axis=1)

    def _strings(self, anchors: Anchors) -> np.ndarray:
        def slice_and_pad(
            data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
        ) -> np.ndarray:
            mask = np.arange(width, dtype=np.int16) < lengths[:, None].astype(np.int16)
            return sliding_window_view(np.pad(data, (0, width)), width)[starts] * mask

        data = anchors.data
        after = anchors.end - anchors.at
        before = anchors.at - anchors.start
        forward = slice_and_pad(data, anchors.at, after, self.window)
        backward = slice_and_pad(
            data[::-1],
            len(data) - anchors.at,
            before,
            self.window - gram_lengths(self.window)[0],
        )
        return np.hstack(
            [
                forward,
                np.stack([after, before], axis=1).astype(">u2").view(np.uint8),
                backward,
            ]
        )

    def _reach(self, run: Run, rows: np.ndarray) -> np.ndarray:
        """Return how many bytes each suffix's windows extend after and before its start."""
        return (
            run.strings[rows, self.window : self.window + _LENGTH_BYTES]
            .view(">u2")
            .astype(np.int64)
            .T
        )

    def _drop_copies(self, run: Run) -> tuple[Run, np.ndarray]:
        """Deduplicate by sort key, keeping the earliest suffix. Also return spans covering all dropped windows."""
        is_new_key = run.shared < run.strings.shape[1]
        group_ids = np.cumsum(is_new_key) - 1
        ranks = _rank_by_corpus_position(run.fields)
        is_dup = (
            ranks > np.minimum.reduceat(ranks, np.flatnonzero(is_new_key))[group_ids]
        )
        earliest = run.fields[is_new_key]
        earliest[group_ids[~is_dup]] = run.fields[~is_dup]
        after, before = self._reach(run, np.flatnonzero(is_dup))
        return Run(
            run.strings[is_new_key], run.shared[is_new_key], earliest
        ), _build_spans(run.fields[is_dup], before, after)

    def _partial_repeats(self, run: Run) -> np.ndarray:
        """Find duplicate spans among suffixes that match in only some windows, e.g. at the ends of a copied passage.

        Two windows that start ``shift`` bytes before their suffixes are equal if the preceding ``shift`` bytes match
        and the suffixes share the rest. In either sort order, matches form a contiguous range with long enough LCPs.
        """
        matches_previous = run.shared >= gram_lengths(self.window)[0]
        rows = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        (after, before), lcp, ranks = (
            self._reach(run, rows),
            run.shared[rows],
            _rank_by_corpus_position(run.fields[rows]),
        )
        backward = run.strings[rows, self.window + _LENGTH_BYTES :]
        order = argsort_strings(backward)
        backward_lcp = common_prefix_lengths(backward[order])
        inverse_order = np.argsort(order)

        min_shift = np.full(len(rows), self.window)
        max_shift = np.full(len(rows), -1)
        for shift in range(backward.shape[1] + 1):
            eligible = np.flatnonzero(
                (before >= shift) & (after >= self.window - shift)
            )
            right_ids = np.cumsum(lcp < self.window - shift)
            left_ids = np.cumsum(backward_lcp < shift)[inverse_order]
            _, window_ids = np.unique(
                (right_ids * (len(rows) + 1) + left_ids)[eligible], return_inverse=True
            )
            min_rank = np.full(len(eligible), len(rows))
            np.minimum.at(min_rank, window_ids, ranks[eligible])
            duplicates = eligible[ranks[eligible] > min_rank[window_ids]]
            min_shift[duplicates], max_shift[duplicates] = (
                np.minimum(min_shift[duplicates], shift),
                shift,
            )
        return _build_spans(run.fields[rows], max_shift, self.window - min_shift)[
            max_shift >= 0
        ]


def _rank_by_corpus_position(fields: np.ndarray) -> np.ndarray:
    """Dense-rank suffixes by document and position. Suffixes from duplicate rows get equal ranks."""
    sort_keys = fields[:, [_POSITION, _VARIANT, _ID]].T
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = segment_ids(np.diff(run_offsets(*sort_keys[:, order])))
    return ranks


def _build_spans(
    fields: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    positions = fields[:, _POSITION]
    return np.stack(
        [fields[:, _ID], fields[:, _VARIANT], positions - before, positions + after],
        axis=1,
    )


def _coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[Iterable[np.ndarray]]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            combined, buffer, num_rows = (
                [np.concatenate(arrays) for arrays in zip(*buffer)],
                [],
                0,
            )
            yield combined
    if buffer:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]
