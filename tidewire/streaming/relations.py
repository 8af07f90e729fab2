"""Register topics as typed SQL views and export views to files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewire.operators.decode import decode_typed
from tidewire.sources.schemas import OFFSET_COLUMNS, from_sql_types, identifier
from tidewire.sources.topics import open_topic
from tidewire.streaming.runtime import RunningJob, StreamSettings, stop_query
from tidewire.streaming.sinks import start_file_sink
from tidewire.tables.loads import write_latest_version


def create_source(
    spark: SparkSession,
    topic: str,
    column_types: Mapping[str, str],
    source_type: str,
    location: str,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Create or replace a temporary view named after ``topic`` and return it.

    The view has the declared columns plus each record's partition, offset, ``kafka_timestamp`` and ``kafka_header``.
    It reads from the earliest offset: as a batch for ad hoc queries, or as a stream if ``settings`` is given.
    """
    schema = from_sql_types(column_types)
    source = open_topic(spark, source_type, identifier(topic), location)
    metadata_columns = [
        *OFFSET_COLUMNS,
        col("record_time").alias("kafka_timestamp"),
        col("headers").alias("kafka_header"),
    ]
    records_df = source.read() if settings is None else source.stream(settings)
    decode_typed(records_df, schema, metadata_columns).createOrReplaceTempView(topic)
    return spark.table(topic)


def drop_source(spark: SparkSession, topic: str) -> None:
    """Drop the topic's temporary view if it exists. The topic itself is unaffected."""
    spark.catalog.dropTempView(identifier(topic))


def create_sink(
    spark: SparkSession,
    source: str,
    sink: str,
    path: str,
    settings: StreamSettings,
    stored_as: str = "json",
) -> RunningJob:
    """Export the streaming view ``source`` to append-only files. This is a no-op if ``sink`` is already running."""
    query_name = _sink_query_name(sink)
    return start_file_sink(
        spark.table(identifier(source)), path, settings, stored_as, name=query_name
    )


def drop_sink(spark: SparkSession, sink: str) -> None:
    """Stop a sink. Its files and checkpoint are retained, so recreating it resumes the export."""
    stop_query(spark, _sink_query_name(sink))


def export_snapshot(
    spark: SparkSession, source: str, path: str, stored_as: str = "json"
) -> DataFrame:
    """Export a snapshot of a materialized view, since updated rows can't be appended. Earlier exports are retained."""
    return write_latest_version(spark.table(identifier(source)), path, stored_as)


def _sink_query_name(sink: str) -> str:
    return f"sink_{identifier(sink)}"
