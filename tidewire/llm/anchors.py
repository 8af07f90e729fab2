"""Select the candidate suffixes that must be sorted to find every repeated window in a corpus.

A window's anchor is its n-gram with the lowest hash (a minimizer). It depends only on the window's bytes, so equal
windows have equal anchors at the same relative offset, and adjacent windows usually share one. It is therefore
enough to sort the suffixes that start at an anchor whose n-gram occurs more than once.

A passage is a span of a document: ``id`` and ``variant`` identify the document, and ``text`` starts at ``offset``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, lit, when, xxhash64

from tidewire.llm.arrays import (
    sliding_uint64,
    flatten_lists,
    mix,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    run_offsets,
    text_bytes,
)
from tidewire.llm.frames import Columns, map_batches
from tidewire.llm.words import followed_by
from tidewire.workspace import materialize, materialize_result

_PASSAGE_SCHEMA = (
    "id long, variant long, offset long, text binary, suffixes long, hot boolean"
)
_CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class Anchors:
    """The anchors found in one chunk of text.

    The windows between ``start`` and ``end`` in ``data`` share the anchor at position ``at``, whose n-gram hashes to
    ``key``. ``row`` is the passage's row index, and adding ``shift`` converts a chunk position to a document offset.
    """

    data: np.ndarray
    start: np.ndarray
    at: np.ndarray
    end: np.ndarray
    key: np.ndarray
    row: np.ndarray
    shift: np.ndarray


def find_anchors(
    passages: pa.RecordBatch, window: int, gram_length: int
) -> Iterator[Anchors]:
    """Yield the anchors of all windows in the passages, one bounded chunk of text at a time."""
    data, offsets = text_bytes(passages["text"])
    segment_counts = -(-np.maximum(np.diff(offsets) - window + 1, 0) // _CHUNK_BYTES)
    rows = segment_ids(segment_counts)
    relative_offsets = _CHUNK_BYTES * concat_ranges(0, segment_counts)
    starts = offsets[rows] + relative_offsets
    doc_offsets = passages["offset"].to_numpy()[rows] + relative_offsets
    ends = np.minimum(starts + _CHUNK_BYTES + window - 1, offsets[rows + 1])

    for chunk_slice in chunk_slices(lengths_to_offsets(ends - starts), _CHUNK_BYTES):
        chunk = np.concatenate(
            [
                data[start:end]
                for start, end in zip(starts[chunk_slice], ends[chunk_slice])
            ]
        )
        boundaries = lengths_to_offsets(ends[chunk_slice] - starts[chunk_slice])
        prefixes = sliding_uint64(chunk) & np.uint64((1 << 8 * min(gram_length, 8)) - 1)
        hashes = mix(
            _rolling_reduce(prefixes, 8, gram_length, followed_by)[
                : len(chunk) - gram_length + 1
            ]
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = (
            _rolling_reduce(sort_keys, 1, window - gram_length + 1, np.minimum)
            & _POSITION_MASK
        ).view(np.int64)
        minimizers[boundaries[1:-1, None] - np.arange(1, window)] = -1

        runs = run_offsets(minimizers)
        is_valid = minimizers[runs[:-1]] >= 0
        first, end = runs[:-1][is_valid], runs[1:][is_valid] + window - 1
        positions = minimizers[first]
        segments = np.searchsorted(boundaries, first, "right") - 1
        shift = doc_offsets[chunk_slice][segments] - boundaries[segments]
        yield Anchors(
            chunk,
            first,
            positions,
            end,
            hashes[positions].view(np.int64),
            rows[chunk_slice][segments],
            shift,
        )


def find_candidate_passages(
    passages: DataFrame, window: int, hot_threshold: int
) -> DataFrame:
    """Return passages covering every window that may repeat, with their ``gram`` length and number of ``suffixes``.

    All suffixes with the same n-gram are shuffled to one task. To limit skew, windows whose n-gram occurs more than
    ``hot_threshold`` times are re-anchored on a longer n-gram, and finally on the whole window, whose duplicates
    are merged as they are encountered.
    """
    results = []
    for gram_length in gram_lengths(window)[:-1]:
        candidates = materialize_result(
            lambda: _with_repeated_anchors(passages, window, gram_length, hot_threshold)
        )
        results.append(
            candidates.where(~col("hot")).withColumn("gram", lit(gram_length))
        )
        passages = candidates.where("hot")
        if passages.isEmpty():
            break
    results.append(
        passages.withColumns(
            {"suffixes": length("text") - window + 1, "gram": lit(window)}
        )
    )
    return reduce(DataFrame.unionByName, results).drop("hot")


def gram_lengths(window: int) -> list[int]:
    return [max(window // 3, 1), window * 4 // 5, window]


def _with_repeated_anchors(
    passages: DataFrame, window: int, gram_length: int, hot_threshold: int
) -> DataFrame:
    """Return the spans of ``passages`` whose anchors occur more than once.

    A hash collision only adds a false positive, which the later byte comparison removes.
    """

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for anchors in find_anchors(batch, window, gram_length):
                runs = run_offsets(anchors.row, anchors.key)
                yield batch["passage"].take(anchors.row[runs[:-1]]), anchors.key[
                    runs[:-1]
                ], np.diff(runs)

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for anchors in find_anchors(batch, window, gram_length):
                chunk_rows = batch[anchors.row[0] : anchors.row[-1] + 1]
                is_repeated, is_hot = (
                    np.isin(anchors.key, flatten_lists(chunk_rows[name])[0])
                    for name in ("repeated", "hot")
                )
                runs = run_offsets(anchors.row, anchors.shift, is_repeated, is_hot)
                first, last = (
                    runs[:-1][is_repeated[runs[:-1]]],
                    runs[1:][is_repeated[runs[:-1]]] - 1,
                )
                starts, rows = anchors.start[first], anchors.row[first]
                texts = [
                    anchors.data[start:end].tobytes()
                    for start, end in zip(starts, anchors.end[last])
                ]
                locations = (
                    batch["id"].take(rows),
                    batch["variant"].take(rows),
                    starts + anchors.shift[first],
                )
                yield *locations, texts, last - first + 1, is_hot[first]

    keyed_passages = passages.select(
        "id",
        "variant",
        "offset",
        "text",
        xxhash64("id", "variant", "offset").alias("passage"),
    )

    def find_repeated_keys() -> DataFrame:
        keys = materialize(
            map_batches(keyed_passages, count_keys, "passage long, key long, n int")
        )
        repeated_keys = materialize(
            keys.groupBy("key").agg(F.sum("n").alias("total")).where(col("total") > 1)
        )
        hot_keys = collect_set(when(col("total") > hot_threshold, col("key"))).alias(
            "hot"
        )
        return (
            keys.join(repeated_keys, "key")
            .groupBy("passage")
            .agg(collect_set("key").alias("repeated"), hot_keys)
        )

    return map_batches(
        keyed_passages.join(materialize_result(find_repeated_keys), "passage"),
        extract_candidates,
        _PASSAGE_SCHEMA,
    )


def _rolling_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
