"""Parallel, splittable WARC reader that ignores records embedded in payloads.

A task starting mid-file can't distinguish top-level records from embedded ones. Each task therefore emits candidates
with the offset of the next record, and a candidate is valid only if it is reachable from the start of the file.
"""

from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, zeroifnull

from tidewire.llm.arrays import find_roots
from tidewire.llm.frames import PORTION_BYTES, Columns, map_batches, stored
from tidewire.llm.warc_records import WarcFile
from tidewire.workspace import materialize

_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, payload binary"


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read all WARC records at ``path`` as ``file``, ``offset``, ``headers`` (lowercase keys) and ``payload``.

    Empty files and directories produce no rows. A corrupt or truncated file fails the read if ``strict`` is set;
    otherwise, its records are returned up to the first invalid one.
    """
    listing = spark.read.format("binaryFile").load(path).where(col("length") > 0)
    files = listing.select(col("_metadata.file_path").alias("file"), "length")
    splits = _find_split_starts(files, split_bytes)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file, offset, end in _rows(batches):
            with closing(WarcFile(file)) as archive:
                rows, buffered_bytes = [], 0
                while offset < end and (record := archive.record_at(offset)):
                    rows.append(
                        (file, offset, list(record.headers.items()), record.payload)
                    )
                    offset, buffered_bytes = record.successor, buffered_bytes + len(
                        record.block
                    )
                    if buffered_bytes >= PORTION_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            if strict and offset < end:
                raise ValueError(f"{file} has no whole WARC record at byte {offset}")
            yield list(zip(*rows))

    return map_batches(
        splits.repartition(max(splits.count(), 1)), read_splits, _RECORD_SCHEMA
    )


@stored
def _find_split_starts(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return ``file``, first record ``offset`` and split ``end`` for each split in which a top-level record starts.

    Uses pointer jumping across splits. Each iteration follows the pointers from all offsets known to be reachable,
    then replaces each pointer with its target's target, so a file with n splits takes log n iterations.
    """
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = materialize(files.select("file", start, "length"))
    num_splits, last_start = splits.agg(count("*"), zeroifnull(F.max("start"))).first()

    def find_pointers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file, split_start, length in _rows(batches):
            with closing(WarcFile(file)) as archive:
                offsets, exits = _find_exit_offsets(
                    list(
                        archive.candidates(
                            split_start, min(split_start + split_bytes, length)
                        )
                    )
                )
            valid = (exits >= split_start + split_bytes) & (exits < length)
            yield [file] * valid.sum(), np.full(valid.sum(), length), offsets[
                valid
            ], exits[valid]

    schema = "file string, length long, offset long, target long"
    pointers = map_batches(
        splits.repartition(max(num_splits, 1)), find_pointers, schema
    )
    reachable = splits.where(col("start") == 0).select(
        "file", "length", col("start").alias("offset")
    )
    for _ in range((last_start // split_bytes).bit_length()):
        pointers = materialize(pointers)
        reachable = materialize(
            reachable.union(reachable.join(pointers, reachable.columns).drop("offset"))
        )
        next_hops = pointers.toDF("file", "length", "target", "further")
        two_hops = pointers.join(next_hops, ["file", "length", "target"])
        pointers = two_hops.select(
            "file", "length", "offset", col("further").alias("target")
        )
    end = least(col("offset") - col("offset") % split_bytes + split_bytes, "length")
    return reachable.select("file", "offset", end.alias("end"))


def _find_exit_offsets(
    candidates: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's offset and the offset where its chain exits the split or breaks. Needs no shuffle."""
    offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
    next_indices = np.searchsorted(offsets, successors)
    has_next = offsets.take(next_indices, mode="clip") == successors
    return (
        offsets,
        successors[
            find_roots(np.where(has_next, next_indices, np.arange(len(offsets))))
        ],
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())
