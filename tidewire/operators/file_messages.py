"""Convert files to message payloads.

Messages have ``file_id``, ``position`` and ``payload``. A row with a null position marks a rejected file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, to_json, when, zeroifnull

from tidewire.functions.avro import encode_fields
from tidewire.functions.csv_text import csv_record_to_map
from tidewire.functions.json_values import encode_json
from tidewire.functions.text import strip
from tidewire.sources.files import FileSet
from tidewire.sources.schemas import NUMBERED_LINE_SCHEMA

LINE_FIELDS = ({"name": "line", "type": "int"}, {"name": "text", "type": "string"})
FILE_REPORT_SCHEMA = "file_id bigint, file_name string, file_format string, messages bigint, file_size bigint, rejected boolean"

# Up to this size, processing a file in a single task is faster than repartitioning it.
_SMALL_FILE_BYTES = 512 << 10


@dataclass(frozen=True)
class FileSummary:
    """Input file statistics. ``tasks`` is set if one file is large enough to cause skew and need repartitioning."""

    total_bytes: int
    formats: frozenset[str]
    tasks: int | None


def summarize_files(files: DataFrame) -> FileSummary:
    total_bytes, max_file_bytes, formats = files.agg(
        zeroifnull(F.sum("file_size")),
        zeroifnull(F.max("file_size")),
        collect_set(infer_file_format()),
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    is_skewed = max_file_bytes > max(_SMALL_FILE_BYTES, total_bytes / (4 * parallelism))
    return FileSummary(
        total_bytes, frozenset(formats), parallelism if is_skewed else None
    )


def infer_file_format() -> Column:
    """Infer the format from the ``file_name`` extension: csv or json, defaulting to text."""
    file_name = col("file_name")
    return (
        when(file_name.endswith(".csv"), "csv")
        .when(file_name.endswith(".json"), "json")
        .otherwise("text")
    )


def text_messages(file_lines: DataFrame) -> DataFrame:
    """Convert each stripped line to a message. Blank lines produce empty messages."""
    return _to_messages(file_lines, strip(col("piece")))


def numbered_json_messages(file_lines: DataFrame) -> DataFrame:
    """Encode each line as the JSON object ``{line, text}``."""
    return _to_messages(
        _with_line_fields(file_lines), encode_json(*NUMBERED_LINE_SCHEMA.names)
    )


def numbered_avro_messages(
    files: FileSet, num_partitions: int | None, fields: Sequence[dict] = LINE_FIELDS
) -> DataFrame:
    """Encode each line as an Avro record with the given ``fields``. All but ``line`` and ``text`` are null."""
    payload = encode_fields(
        fields, strings={"text": col("text")}, integers={"line": col("line")}
    )
    return _to_messages(_with_line_fields(files.lines(num_partitions)), payload)


def csv_messages(rows: DataFrame) -> DataFrame:
    """Encode each CSV row as a JSON object of strings, keyed by its file's header."""
    return _to_messages(rows, to_json(csv_record_to_map(col("columns"), col("piece"))))


def json_array_messages(elements: DataFrame) -> DataFrame:
    """Convert each JSON array element to a message, preserving its source text."""
    return _to_messages(elements, col("piece"))


def mixed_messages(files: FileSet) -> DataFrame:
    """Read messages from each file using the format inferred from its extension."""
    summary = summarize_files(files.rows)
    readers = {
        "text": lambda file_set: text_messages(file_set.lines(summary.tasks)),
        "csv": lambda file_set: csv_messages(file_set.csv_rows(summary.tasks)),
        "json": lambda file_set: json_array_messages(
            file_set.json_elements(summary.tasks)
        ),
    }
    formats = sorted(summary.formats) or ["text"]
    return reduce(
        DataFrame.union,
        (readers[fmt](files.where(infer_file_format() == fmt)) for fmt in formats),
    )


def file_report(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Report the message count for each file. A JSON file that is not an array is marked ``rejected``."""
    counts = messages.groupBy("file_id").agg(count("position").alias("messages"))
    return files.join(counts, "file_id", "left").select(
        "file_id",
        "file_name",
        infer_file_format().alias("file_format"),
        zeroifnull("messages").alias("messages"),
        "file_size",
        col("messages").eqNullSafe(0).alias("rejected"),
    )


def _with_line_fields(file_lines: DataFrame) -> DataFrame:
    return file_lines.withColumns(
        {"line": col("position"), "text": strip(col("piece"))}
    )


def _to_messages(records: DataFrame, payload: Column) -> DataFrame:
    return records.select(
        "file_id",
        col("position").cast("bigint"),
        payload.cast("binary").alias("payload"),
    )
