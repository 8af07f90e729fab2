"""Load files into a topic."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidewire.functions.avro import avro_schema
from tidewire.functions.headers import make_headers
from tidewire.operators import file_messages
from tidewire.sources.files import FileSource, FileSet
from tidewire.sources.topics import Topic
from tidewire.workspace import checkpoint, empty, materialize, temporary_tables

logger = logging.getLogger(__name__)

MESSAGE_FORMATS = ("text", "json", "csv", "avro")

_MAX_LOGGED_NAMES = 20


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``rejected`` lists the JSON files that could not be parsed as a single array."""

    messages: int
    file_bytes: int
    rejected: DataFrame
    avro_schema: dict | None = None


@temporary_tables()
def load_files(
    topic: Topic,
    files: FileSource,
    message_format: str = "text",
    wanted: Column | None = None,
    fields: Sequence[dict] = file_messages.LINE_FIELDS,
) -> LoadReport:
    """Publish the contents of ``files`` as keyless messages. ``wanted`` is an optional filter on ``file_name``.

    ``text`` sends each stripped line. ``avro`` sends each line with its line number, using the schema in ``fields``.
    ``csv`` sends each row as an object. ``json`` sends the array elements of ``.json`` files and the numbered lines
    of all other files.
    """
    selected_files = files.current().where(lit(True) if wanted is None else wanted)
    summary = file_messages.summarize_files(selected_files.rows)
    rejected = empty(files.spark, "file_id bigint, file_name string")
    match message_format:
        case "text":
            messages = file_messages.text_messages(selected_files.lines(summary.tasks))
        case "avro":
            messages = file_messages.numbered_avro_messages(
                selected_files, summary.tasks, fields
            )
        case "csv":
            messages = file_messages.csv_messages(
                selected_files.csv_rows(summary.tasks)
            )
        case "json" if "json" not in summary.formats:
            messages = file_messages.numbered_json_messages(
                selected_files.lines(summary.tasks)
            )
        case "json":
            is_json_file = file_messages.infer_file_format() == "json"
            messages, rejected = _split_json_arrays(
                selected_files.where(is_json_file), summary.tasks
            )
            if summary.formats != {"json"}:
                lines = selected_files.where(~is_json_file).lines(summary.tasks)
                messages = messages.union(file_messages.numbered_json_messages(lines))
        case _:
            raise ValueError(
                f"Unknown format {message_format!r}; expected one of {', '.join(MESSAGE_FORMATS)}"
            )

    report = LoadReport(
        messages=publish_file_messages(topic, messages),
        file_bytes=summary.total_bytes,
        rejected=rejected,
        avro_schema=(
            avro_schema(topic.name, fields) if message_format == "avro" else None
        ),
    )
    logger.info(
        "Sent %d messages from %d bytes of files to %s",
        report.messages,
        report.file_bytes,
        topic.name,
    )
    return report


def publish_file_messages(
    topic: Topic, messages: DataFrame, label: str | None = None
) -> int:
    """Publish payloads with headers identifying the source file and the position within it."""
    valid_messages = messages.where(col("position").isNotNull())
    return topic.publish(
        valid_messages.select("payload", make_headers("file_id", "position")), label
    )


def _split_json_arrays(
    json_files: FileSet, num_tasks: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split JSON array files into messages. Return the messages and the rejected files, which are also logged."""
    messages = materialize(
        file_messages.json_array_messages(json_files.json_elements(num_tasks))
    )
    invalid_messages = messages.where(col("position").isNull())
    rejected = checkpoint(
        json_files.rows.select("file_id", "file_name").join(
            invalid_messages, "file_id", "left_semi"
        )
    )
    if count := rejected.count():
        names = [row.file_name for row in rejected.take(_MAX_LOGGED_NAMES)]
        logger.warning(
            "Skipped %d files that aren't exactly one JSON array, such as %s",
            count,
            ", ".join(names),
        )
    return messages, rejected
