"""Exact substring deduplication: remove passages that repeat earlier corpus text byte for byte (Lee et al., 2022)."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    shiftleft,
    size,
    when,
    xxhash64,
)

from tidewire.llm.anchors import find_candidate_passages
from tidewire.llm.arrays import to_list_array, flatten_lists, segment_ids
from tidewire.llm.frames import Columns, add_columns, temp_column_name, stored
from tidewire.llm.suffix_sort import SuffixSort, merge_spans

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class RepeatSearch:
    """Search settings. ``window`` is the minimum repeat length in bytes. The others affect only performance."""

    window: int = 100
    run_size: int = 120_000
    hot_count: int = 100_000
    fan_out: int = 256

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 10_000 or self.fan_out < 2:
            raise ValueError(
                "The window must have 2 to 10,000 bytes, and the fan-out must be at least 2"
            )


def mark_repeats(
    documents: DataFrame, config: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Add ``repeats``, the maximal byte spans of ``text`` to remove, and ``kept``, the bytes that remain.

    A byte is removed if it lies in a window that also occurs earlier, under a smaller ``doc_id`` or in the same
    text. Windows may overlap, never cross documents, and are matched against the original input. The result is exact.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and all get the same result. Other columns pass through
    unless an output column has the same name.
    """
    return _remove_spans(
        _join_repeats(documents, config, "repeats"),
        "repeats",
        "kept",
        whole_characters=False,
    )


def remove_repeats(
    documents: DataFrame, config: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove the spans that ``mark_repeats`` finds from ``text``, and drop documents that become empty.

    A character that partly overlaps a span is removed entirely. Texts that were already null or empty are unchanged.
    """
    repeats = temp_column_name()
    output_col = temp_column_name()
    deduped_df = _remove_spans(
        _join_repeats(documents, config, repeats),
        repeats,
        output_col,
        whole_characters=True,
    )
    unchanged = size(repeats) == 0
    text = when(unchanged, col("text")).otherwise(col(output_col).cast("string"))
    return (
        deduped_df.where(unchanged | (length(output_col) > 0))
        .withColumn("text", text)
        .drop(repeats, output_col)
    )


def _document_key() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID)), xxhash64("text")


@stored
def _find_repeats(documents: DataFrame, config: RepeatSearch) -> DataFrame:
    texts = documents.where(octet_length("text") >= config.window)
    texts = texts.select(
        *_document_key(), lit(0).cast("long"), col("text").cast("binary")
    )
    passages = find_candidate_passages(
        texts.toDF("id", "variant", "offset", "text"), config.window, config.hot_count
    )
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    suffix_sort = SuffixSort(
        config.window,
        num_suffixes // config.run_size + 1,
        config.run_size,
        config.fan_out,
    )

    def merge_packed_spans(packed_spans: pa.Array) -> Columns:
        values, offsets = flatten_lists(packed_spans)
        rows, starts, ends = merge_spans(
            np.stack([segment_ids(np.diff(offsets)), *divmod(values, 1 << 32)], axis=1)
        ).T
        spans = pa.StructArray.from_arrays(
            [starts.copy(), ends.copy()], ["start", "end"]
        )
        return [to_list_array(spans, np.searchsorted(rows, np.arange(len(offsets))))]

    # A document has at most a few spans per anchor, so the collected set is bounded by the document's length.
    packed_spans = collect_set(shiftleft("start", 32) + col("end")).alias("spans")
    spans_df = (
        suffix_sort.repeated_spans(passages).groupBy("id", "variant").agg(packed_spans)
    )
    return add_columns(
        spans_df, merge_packed_spans, f"spans {_SPANS_TYPE}", col("spans")
    )


def _join_repeats(
    documents: DataFrame, config: RepeatSearch, output_col: str
) -> DataFrame:
    id_col = temp_column_name()
    hash_col = temp_column_name()
    spans_col = temp_column_name()
    spans_df = _find_repeats(documents, config).toDF(id_col, hash_col, spans_col)
    doc_id, text_hash = _document_key()
    joined_df = documents.join(
        spans_df, [doc_id == col(id_col), text_hash == col(hash_col)], "left"
    )
    return joined_df.withColumn(
        output_col, coalesce(spans_col, array().cast(_SPANS_TYPE))
    ).drop(*spans_df.columns)


def _remove_spans(
    documents: DataFrame, repeats: str, output_col: str, whole_characters: bool
) -> DataFrame:
    """Add ``output_col``, the text without the ``repeats`` spans. Only texts that have spans are sent to Python."""
    text = col("text").cast("binary")
    batch_func = partial(_remove_spans_batch, whole_characters)
    deduped_df = add_columns(
        documents,
        batch_func,
        f"{output_col} binary",
        when(size(repeats) > 0, text),
        col(repeats),
    )
    return deduped_df.withColumn(output_col, coalesce(output_col, text, lit(b"")))


def _remove_spans_batch(
    whole_characters: bool, texts: pa.Array, repeats: pa.Array
) -> Columns:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(boundary for span in spans for boundary in span.values()),
            len(text),
        ]
        chunks = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            chunk.decode(errors="ignore").encode() if whole_characters else chunk
            for chunk in chunks
        )

    return [
        [
            text and strip_spans(text, spans)
            for text, spans in zip(texts.to_pylist(), repeats.to_pylist())
        ]
    ]
