"""Audit a topic's contents, offset gaps and consumer lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    max_by,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructType

from tidewire.functions.json_values import json_type, parse_json_value
from tidewire.functions.text import utf8_text
from tidewire.functions.times import floor_to, from_epoch_ms, micros_to_millis
from tidewire.operators.decode import decode_json, with_payload_text
from tidewire.operators.sequences import KeyOrder, running_max, latest
from tidewire.sources.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    OFFSET_COLUMNS,
    MESSAGE_SCHEMA,
    select_fields,
)
from tidewire.workspace import broadcast_if_small

_LOG_ORDER = KeyOrder(["partition_id"], ["record_offset"])


def decode_records_as_text(records: DataFrame) -> DataFrame:
    """Decode each record's key and payload as text."""
    return with_payload_text(records).select(
        "topic",
        *OFFSET_COLUMNS,
        "record_time",
        utf8_text(col("record_key")).alias("key_text"),
        "payload_text",
        length("payload").alias("payload_bytes"),
    )


def head_and_tail(records: DataFrame, head: int = 10, tail: int = 5) -> DataFrame:
    """Return the first ``head`` and last ``tail`` records by arrival order. The tail is numbered in reverse."""

    def take_records(side: str, order: list[Column], limit: int) -> DataFrame:
        return with_payload_text(records.orderBy(order).limit(limit)).select(
            lit(side).alias("side"),
            row_number().over(Window.orderBy(order)).alias("place"),
            *OFFSET_COLUMNS,
            "record_time",
            "payload_text",
        )

    head_records = take_records(
        "head", [asc(name) for name in ARRIVAL_ORDER_COLUMNS], head
    )
    return head_records.unionByName(
        take_records("tail", [desc(name) for name in ARRIVAL_ORDER_COLUMNS], tail)
    )


def topic_depths(records: DataFrame) -> DataFrame:
    """Return each topic's partition count, record count and ``depth`` (total offset span, including gaps)."""
    partition_stats = records.groupBy("topic", "partition_id").agg(
        count("*").alias("records"),
        (F.max("record_offset") - F.min("record_offset") + 1).alias("depth"),
    )
    return partition_stats.groupBy("topic").agg(
        count("*").alias("partitions"),
        F.sum("records").alias("records"),
        F.sum("depth").alias("depth"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive records in each partition."""
    sliced = _LOG_ORDER.split(records.select(*ARRIVAL_ORDER_COLUMNS))
    with_previous = _LOG_ORDER.look_back(
        sliced, previous=latest(struct("record_offset", "record_time"))
    )
    return with_previous.select(
        "partition_id",
        (col("previous.record_offset") + 1).alias("first_missing"),
        (col("record_offset") - 1).alias("last_missing"),
        (col("record_offset") - col("previous.record_offset") - 1).alias("missing"),
        col("previous.record_time").alias("time_before"),
        col("record_time").alias("time_after"),
    ).where(col("missing") > 0)


def watermark_audit(records: DataFrame) -> DataFrame:
    """Return each record's watermark (the maximum preceding record time in its partition) and its lag behind it."""
    sliced = _LOG_ORDER.split(records.select(*OFFSET_COLUMNS, "record_time"))
    watermarked = _LOG_ORDER.look_back(
        sliced, watermark=running_max(col("record_time"))
    )
    lag_ms = micros_to_millis(unix_micros("watermark") - unix_micros("record_time"))
    return watermarked.select(
        *OFFSET_COLUMNS,
        "record_time",
        "watermark",
        greatest(lag_ms, lit(0)).alias("behind_ms"),
    )


def distinct_seconds(records: DataFrame) -> DataFrame:
    """Return the sorted distinct seconds that contain messages, by both ``record`` time and ``event`` time."""
    decoded = decode_json(
        records, select_fields(MESSAGE_SCHEMA, "created_at"), keep=["record_time"]
    )
    seconds = decoded.select(
        floor_to(col("record_time"), "second").alias("record"),
        floor_to(from_epoch_ms(col("created_at")), "second").alias("event"),
    )
    unpivoted = seconds.unpivot([], ["record", "event"], "clock", "second_start")
    return unpivoted.distinct().orderBy("clock", asc_nulls_last("second_start"))


def profile_schema(records: DataFrame, declared_schema: StructType) -> DataFrame:
    """Profile the top-level payload fields by JSON type.

    Reports each field and type's record count, first and last seen times, and whether ``declared_schema`` has it.
    """
    payload_map = parse_json_value(col("payload_text")).try_cast("map<string,variant>")
    fields = with_payload_text(records).select(
        "record_time", explode(payload_map).alias("field_name", "value")
    )
    field_stats = fields.groupBy(
        "field_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("records"),
        F.min("record_time").alias("first_seen"),
        F.max("record_time").alias("last_seen"),
    )
    expected_fields = [
        lit(
            [
                field.name,
                (
                    "number"
                    if isinstance(field.dataType, NumericType)
                    else field.dataType.typeName()
                ),
            ]
        )
        for field in declared_schema
    ]
    return field_stats.withColumn(
        "declared", array("field_name", "json_type").isin(*expected_fields)
    )


def get_current_offsets(saved_offsets: DataFrame) -> DataFrame:
    """Return the last saved ``next_offset`` per consumer and partition, even if an earlier one was higher."""
    return saved_offsets.groupBy("consumer", "partition_id").agg(
        max_by("next_offset", "save_id").alias("next_offset")
    )


def consumer_lag(records: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Count unread records and offsets that expired before being read, per consumer and partition."""
    current_offsets = broadcast_if_small(get_current_offsets(saved_offsets))
    unread_stats = (
        records.join(current_offsets, "partition_id")
        .where(col("record_offset") >= col("next_offset"))
        .groupBy("consumer", "partition_id")
        .agg(count("*").alias("unread"), F.min("record_time").alias("oldest_unread"))
    )
    partition_stats = records.groupBy("partition_id").agg(
        F.min("record_offset").alias("start_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
        F.min("record_time").alias("oldest"),
    )
    # Consumers are exploded per partition, not per record, so the fan-out is bounded by the report size.
    consumers = saved_offsets.agg(collect_set("consumer")).scalar()
    has_no_offset = col("next_offset").isNull()
    return (
        partition_stats.withColumn("consumer", explode(consumers))
        .join(current_offsets, ["consumer", "partition_id"], "left")
        .join(unread_stats, ["consumer", "partition_id"], "left")
        .select(
            "consumer",
            "partition_id",
            "next_offset",
            "end_offset",
            when(has_no_offset, col("records"))
            .otherwise(zeroifnull("unread"))
            .alias("unread_records"),
            when(has_no_offset, col("oldest"))
            .otherwise(col("oldest_unread"))
            .alias("oldest_unread"),
            greatest(col("start_offset") - col("next_offset"), lit(0)).alias(
                "lost_offsets"
            ),
        )
    )
