"""Streaming ingestion from a topic into a lake table or a file archive."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tidewire.operators.decode import decode_binary, decode_json
from tidewire.operators.lake import STAGING
from tidewire.sources import schemas
from tidewire.sources.schemas import OFFSET_COLUMNS
from tidewire.sources.topics import Topic
from tidewire.streaming.progress import ProgressLog
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.streaming.sinks import start_file_sink
from tidewire.tables.branched import BranchedTable
from tidewire.tables.iceberg import IcebergTable
from tidewire.tables.named import ICEBERG_PREFIX


class SchemaFormat(NamedTuple):
    parse: Callable[[Mapping | list], StructType]
    decode: Callable[[DataFrame, StructType, Sequence[str]], DataFrame]
    stored_as: str


# "avro" uses a field list schema and stores the table as Avro, but still expects JSON payloads.
SCHEMA_FORMATS = {
    "json": SchemaFormat(schemas.from_json_types, decode_json, "parquet"),
    "ddl": SchemaFormat(schemas.from_ddl_types, decode_json, "parquet"),
    "avro": SchemaFormat(schemas.from_field_list, decode_json, "avro"),
    "avro-binary": SchemaFormat(schemas.from_field_list, decode_binary, "avro"),
}


def start_lake_ingest(
    topic: Topic,
    declared_schema: Mapping | list,
    schema_format: str,
    output: str,
    settings: StreamSettings,
    with_coordinates: bool = False,
    progress: ProgressLog | None = None,
) -> RunningJob:
    """Decode ``topic`` using ``declared_schema`` and commit each batch to the ``staging`` branch of ``output``.

    ``output`` is a directory or ``iceberg:catalog.namespace.table``, and is created if it does not exist. To add
    columns to a directory-based table, restart the job from its checkpoint with the extended schema.
    ``with_coordinates`` prepends each record's partition and offset to its fields.
    """
    if schema_format not in SCHEMA_FORMATS:
        raise ValueError(
            f"Unknown schema format {schema_format!r}; expected one of {', '.join(SCHEMA_FORMATS)}"
        )
    format_spec = SCHEMA_FORMATS[schema_format]
    offset_columns = OFFSET_COLUMNS if with_coordinates else ()
    payload_schema = format_spec.parse(declared_schema)
    table_schema = StructType(
        [*(StructField(name, LongType()) for name in offset_columns), *payload_schema]
    )
    table_cls = IcebergTable if output.startswith(ICEBERG_PREFIX) else BranchedTable
    table = table_cls(
        topic.spark,
        output.removeprefix(ICEBERG_PREFIX),
        table_schema,
        format_spec.stored_as,
    ).create()

    def stage_batch(batch_df: DataFrame, label: str) -> None:
        table.stage(format_spec.decode(batch_df, payload_schema, offset_columns), label)

    query = settings.batch_writer(
        topic.stream(settings),
        progress.recording(stage_batch) if progress else stage_batch,
    ).start()
    return RunningJob(query, lambda: table.read(STAGING))


def start_archive(
    topic: Topic,
    path: str,
    stored_as: str,
    settings: StreamSettings,
    schema: StructType | None = None,
) -> RunningJob:
    """Append ``topic`` to files in ``path`` as raw records, or as decoded fields if ``schema`` is given."""
    records_df = topic.stream(settings)
    output_df = (
        records_df
        if schema is None
        else decode_json(records_df, schema, OFFSET_COLUMNS)
    )
    return start_file_sink(output_df, path, settings, stored_as)
