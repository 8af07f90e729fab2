"""Split files into records. Each parser returns ``file_id``, a 1-based ``position`` and the text as ``piece``."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import islice
from typing import TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    get,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewire.functions.binding import expand_struct
from tidewire.functions.csv_text import (
    parse_csv_header,
    split_csv_records,
    ends_inside_quotes,
)
from tidewire.functions.json_arrays import element_texts, scan_block_structure
from tidewire.operators.sequences import KeyOrder, number_in_blocks, total
from tidewire.workspace import broadcast_if_small, materialize

_PIECE_SCHEMA = "file_id bigint, position bigint, piece string"
_BLOCK_SUMMARY_SCHEMA = "file_id bigint, block bigint, quotes int, shapes array<struct<change int, depth int, comma int>>"
_PIECES_PER_BATCH = 2000


def flat_map_rows(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    per_batch: int = _PIECES_PER_BATCH,
) -> DataFrame:
    """Flat-map ``func`` over each row's values, buffering at most ``per_batch`` output rows at a time."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(*row.values())
        )
        while output_rows := list(islice(results, per_batch)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return rows.mapInArrow(map_batches, schema)


def cut(
    files: DataFrame,
    array_column: Column,
    num_partitions: int | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode ``array_column`` into one row per element, repartitioning only if ``num_partitions`` is set."""
    rows = files.select(
        "file_id", *keep, posexplode(array_column).alias("position", "piece")
    )
    rows = rows.withColumn("position", col("position") + 1)
    return rows.repartition(num_partitions) if num_partitions else rows


def parse_json_arrays(
    files: DataFrame, open_text: Callable[[str], TextIO], num_partitions: int | None
) -> DataFrame:
    """Return one row per array element, or one row of nulls for a file that is not a single JSON array.

    ``files`` holds the file id and the argument for ``open_text``. Each file is streamed twice, first to validate
    it, so it never has to fit in memory and a malformed file produces no partial output.
    """

    def parse_file(file_id: int, source: str) -> Iterator[tuple]:
        try:
            with open_text(source) as file:
                all(element_texts(file))
        except ValueError:
            yield file_id, None, None
        else:
            with open_text(source) as file:
                yield from (
                    (file_id, *element)
                    for element in enumerate(element_texts(file), start=1)
                )

    rows = flat_map_rows(files, parse_file, _PIECE_SCHEMA)
    return rows.repartition(num_partitions) if num_partitions else rows


def compute_array_splits(
    blocks: DataFrame, read_block: Callable[..., bytes]
) -> DataFrame:
    """Split each JSON file into element-aligned byte ranges, ``start`` to ``end``. The last ``end`` is null.

    ``blocks`` holds the file id, block offset and remaining ``read_block`` arguments. Windows over one row per block
    track the quote state and bracket depth, and each block's first comma between two elements starts a split.
    """
    summaries = flat_map_rows(
        blocks,
        lambda file_id, *args: [
            (file_id, args[0], *scan_block_structure(read_block(*args)))
        ],
        _BLOCK_SUMMARY_SCHEMA,
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_string = (zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int")
    block_structures = summaries.withColumn("shape", get("shapes", in_string)).select(
        "file_id", "block", "shape.*"
    )
    depths = block_structures.withColumn(
        "depth", zeroifnull(F.sum("change").over(preceding_window)) + col("depth")
    )
    comma_offset = when(col("depth") == 1, col("block") + col("comma"))
    start = explode(array(when(col("block") == 0, col("block")), comma_offset)).alias(
        "start"
    )
    split_starts = depths.select("file_id", start).dropna()
    return split_starts.withColumn(
        "end", lead("start").over(Window.partitionBy("file_id").orderBy("start"))
    )


def parse_array_splits(
    splits: DataFrame, open_text: Callable[..., AbstractContextManager[TextIO]]
) -> DataFrame:
    """Like ``parse_json_arrays``, but takes ``compute_array_splits`` output plus the other ``open_text`` arguments.

    A file is a single array if and only if all its splits are valid, so each split is parsed once, independently.
    """

    def parse_split(
        file_id: int, start: int, end: int | None, *source_args
    ) -> Iterator[tuple]:
        try:
            with open_text(start, end, *source_args) as file:
                yield from (
                    (file_id, start, text)
                    for text in element_texts(file, first=not start, last=end is None)
                )
        except ValueError:
            yield file_id, start, None

    elements = flat_map_rows(
        splits, parse_split, "file_id bigint, block bigint, piece string"
    )
    numbered = number_in_blocks(elements, ["file_id"], "block", "position").select(
        "file_id", "position", "piece"
    )
    malformed_files = broadcast_if_small(
        numbered.where(col("piece").isNull()).select("file_id").distinct()
    )
    return numbered.join(malformed_files, "file_id", "left_anti").unionByName(
        malformed_files, allowMissingColumns=True
    )


def parse_csv_files(files: DataFrame, num_partitions: int | None) -> DataFrame:
    """Split each ``file_text`` into CSV data records, attaching the parsed header as ``columns``."""
    records = expand_struct(
        struct(split_csv_records(col("file_text")).alias("records"))
    )
    with_header = files.select("file_id", records).withColumn(
        "columns", parse_csv_header(get("records", 0))
    )
    return cut(
        with_header,
        F.slice("records", 2, size("records")),
        num_partitions,
        keep=["columns"],
    )


def parse_csv_lines(file_lines: DataFrame) -> DataFrame:
    """Like ``parse_csv_files``, for numbered lines. A line starting in a quoted field continues the previous record."""
    by_line = KeyOrder(["file_id"], ["position"])
    line = col("piece")
    is_continuation = col("continues")
    flagged_lines = by_line.look_back_switch(
        by_line.split(file_lines),
        "continues",
        if_off=ends_inside_quotes(line),
        if_on=ends_inside_quotes(concat(lit('"'), line)),
    )
    with_record_count = by_line.look_back(
        flagged_lines.where(is_continuation | (line != "")),
        begun=total((~is_continuation).cast("int")),
    )
    sorted_lines = sort_array(collect_list(struct("position", "piece")))
    records = materialize(
        with_record_count.groupBy(
            "file_id", (col("begun") - is_continuation.cast("int")).alias("position")
        ).agg(array_join(sorted_lines["piece"], "\n").alias("piece"))
    )
    headers = records.where(col("position") == 0).select(
        "file_id", parse_csv_header(line).alias("columns")
    )
    # Headers can be wide, so let Spark decide whether to broadcast them based on their size in bytes.
    return records.where(col("position") > 0).join(materialize(headers), "file_id")
