"""Streaming jobs that validate, deduplicate and route records by lateness or change type."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_millis, when

from tidewire.functions.times import UNIT_MS
from tidewire.operators.changes import route_changes
from tidewire.operators.decode import (
    validate_messages,
    decode_avro_lines,
    valid_messages,
)
from tidewire.operators.volume import delay_ms
from tidewire.sources.schemas import ARRIVAL_ORDER_COLUMNS, MESSAGE_SCHEMA
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings, start_update_query
from tidewire.streaming.sinks import start_file_sink
from tidewire.tables.loads import LoadFolder


def start_validation(topic: Topic, path: str, settings: StreamSettings) -> RunningJob:
    """Write valid records as typed messages under ``status=valid``, and quarantine the rest by failure reason.

    A quarantined record keeps its raw payload, partition and offset, so it can be repaired and republished.
    """
    is_valid = col("status") == "valid"
    validated_df = validate_messages(topic.stream(settings)).withColumns(
        {name: when(is_valid, col(name)) for name in MESSAGE_SCHEMA.names}
        | {"payload": when(~is_valid, col("payload"))}
    )
    return start_file_sink(validated_df, path, settings, partition_by=["status"])


def start_late_split(
    topic: Topic,
    path: str,
    settings: StreamSettings,
    tolerance_ms: int = UNIT_MS["minute"],
) -> RunningJob:
    """Write committed messages partitioned by ``route``: late, ahead or on_time relative to their record time."""
    record_time_ms = unix_millis("record_time")
    route = (
        when(col("created_at") < record_time_ms - tolerance_ms, "late")
        .when(col("created_at") > record_time_ms + tolerance_ms, "ahead")
        .otherwise("on_time")
    )
    messages_df = valid_messages(
        topic.stream(settings, committed_only=True), keep=ARRIVAL_ORDER_COLUMNS
    )
    routed_df = messages_df.withColumns({"delay_ms": delay_ms(), "route": route})
    return start_file_sink(routed_df, path, settings, partition_by=["route"])


def start_change_routing(
    topic: Topic, path: str, settings: StreamSettings
) -> RunningJob:
    """Write the records of a CDC topic partitioned by ``route``: inserts, deletions or other."""
    return start_file_sink(
        route_changes(topic.stream(settings)), path, settings, partition_by=["route"]
    )


def start_line_decoding(
    topic: Topic, path: str, settings: StreamSettings
) -> RunningJob:
    """Decode a topic of Avro-encoded lines and write them to files, flagging corrupt records."""
    return start_file_sink(decode_avro_lines(topic.stream(settings)), path, settings)


def start_deduplication(
    topic: Topic, path: str, settings: StreamSettings
) -> RunningJob:
    """Append each distinct committed message once, deduplicating across partitions with no time limit.

    ``dropDuplicates`` would shuffle every copy of a message to one task. Partial aggregation combines duplicates
    before the shuffle instead. A message is new if its first and last batch timestamps are equal.
    """
    messages_df = valid_messages(topic.stream(settings, committed_only=True))
    batch_times_df = (
        messages_df.withColumn("batch_time", current_timestamp())
        .groupBy(*MESSAGE_SCHEMA.names)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    new_messages_df = batch_times_df.where(
        col("first_batch") == col("last_batch")
    ).select(MESSAGE_SCHEMA.names)
    table = LoadFolder(topic.spark, path, MESSAGE_SCHEMA)
    return RunningJob(
        start_update_query(new_messages_df, settings, table.append), table.read
    )
