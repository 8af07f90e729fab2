"""Decode topic records into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidewire.functions.avro import decode_avro
from tidewire.functions.binding import expand_struct, bind
from tidewire.functions.emotions import EMOTIONS
from tidewire.functions.json_values import (
    encode_json,
    exact_object,
    parse_json_value,
    leading_object,
)
from tidewire.functions.text import utf8_text
from tidewire.functions.times import from_epoch_ms
from tidewire.operators.keys import first_per_key
from tidewire.sources.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    OFFSET_COLUMNS,
    EMOTION_RESULT_SCHEMA,
    MESSAGE_SCHEMA,
    NUMBERED_LINE_SCHEMA,
    select_fields,
)

PassthroughColumns = Sequence[Column | str]

_PAYLOAD_TEXT_COLUMN = "payload_text"


def with_payload_text(records: DataFrame) -> DataFrame:
    """Add a ``payload_text`` column containing the payload decoded as UTF-8."""
    return records.withColumn(_PAYLOAD_TEXT_COLUMN, utf8_text(col("payload")))


def encode_json_records(rows: DataFrame) -> DataFrame:
    """Encode each row as a keyless record whose payload is a JSON object of all its columns."""
    return rows.select(encode_json("*").alias("payload"))


def decode_json(
    records: DataFrame, schema: StructType, keep: PassthroughColumns = ()
) -> DataFrame:
    """Parse each JSON payload with ``schema``, passing through the ``keep`` columns. Unparseable fields are null."""
    return with_payload_text(records).select(
        *keep, expand_struct(leading_object(col(_PAYLOAD_TEXT_COLUMN), schema))
    )


def decode_typed(
    records: DataFrame, schema: StructType, keep: PassthroughColumns = ()
) -> DataFrame:
    """Like ``decode_json``, but timestamp fields are parsed from epoch milliseconds."""
    timestamp_fields = [
        field.name for field in schema if isinstance(field.dataType, TimestampType)
    ]
    wire_schema = StructType(
        [
            StructField(f.name, LongType()) if f.name in timestamp_fields else f
            for f in schema
        ]
    )
    return decode_json(records, wire_schema, keep).withColumns(
        {name: from_epoch_ms(col(name)) for name in timestamp_fields}
    )


def decode_strict(
    records: DataFrame, schema: StructType, keep: PassthroughColumns = ()
) -> DataFrame:
    """Like ``decode_json``, but the payload must be a single JSON object and values must match their declared types."""
    return with_payload_text(records).select(
        *keep, expand_struct(exact_object(col(_PAYLOAD_TEXT_COLUMN), schema))
    )


def decode_binary(
    records: DataFrame, schema: StructType, keep: PassthroughColumns = ()
) -> DataFrame:
    """Like ``decode_json``, but for raw Avro payloads. All decoded fields are null for a corrupt record."""
    return records.select(*keep, expand_struct(decode_avro(col("payload"), schema)))


def valid_messages(records: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Return the decoded messages whose four fields are all present and correctly typed."""
    return decode_strict(records, MESSAGE_SCHEMA, keep).dropna(
        subset=MESSAGE_SCHEMA.names
    )


def extract_new_messages(records: DataFrame, known: DataFrame) -> DataFrame:
    """Return the first valid message for each ``event_id`` that is not in ``known``.

    Known ids are unioned in with a null arrival time, so they rank first for their key. This removes
    duplicates and known events in a single shuffle, with both inputs reduced map-side.
    """
    messages = valid_messages(records, keep=ARRIVAL_ORDER_COLUMNS)
    candidates = messages.unionByName(
        known.select("event_id").dropna(), allowMissingColumns=True
    )
    deduplicated = first_per_key(candidates, ["event_id"], ARRIVAL_ORDER_COLUMNS)
    return deduplicated.where(col("record_time").isNotNull()).select(
        MESSAGE_SCHEMA.names
    )


def decode_emotion_results(
    records: DataFrame, keep: PassthroughColumns = ()
) -> DataFrame:
    """Decode emotion results, keeping those with a valid message and one of the seven emotion labels."""
    results = decode_strict(records, EMOTION_RESULT_SCHEMA, keep).dropna(
        subset=MESSAGE_SCHEMA.names
    )
    return results.where(col("emotion").isin(*EMOTIONS))


def extract_labelled_events(records: DataFrame) -> DataFrame:
    """Return the first emotion result to arrive for each ``event_id``, with its ``record_time``."""
    results = decode_emotion_results(records, keep=ARRIVAL_ORDER_COLUMNS)
    return first_per_key(results, ["event_id"], ARRIVAL_ORDER_COLUMNS).drop(
        *OFFSET_COLUMNS
    )


def extract_response_ids(
    records: DataFrame, keep: PassthroughColumns = ()
) -> DataFrame:
    """Return the ``event_id`` of every record that has one, without validating its other fields."""
    return decode_strict(
        records, select_fields(MESSAGE_SCHEMA, "event_id"), keep
    ).dropna(subset=["event_id"])


def validate_messages(records: DataFrame, keep: PassthroughColumns = ()) -> DataFrame:
    """Return every record with its message fields, validation ``status`` and the names of any invalid fields.

    The status is the first match among null_payload, not_json, not_object, bad_fields and valid.
    """
    payload_text = col(_PAYLOAD_TEXT_COLUMN)

    def validate_fields(fields: Column) -> Column:
        bad_fields = concat_ws(
            ",",
            *(
                when(fields[name].isNull(), name)
                for name in sorted(MESSAGE_SCHEMA.names)
            ),
        )
        status = (
            when(bad_fields == "", "valid")
            .when(fields.isNotNull(), "bad_fields")
            .when(payload_text.isNull(), "null_payload")
            .when(parse_json_value(payload_text).isNull(), "not_json")
            .otherwise("not_object")
        )
        return struct(
            status.alias("status"),
            when(fields.isNotNull() & (bad_fields != ""), bad_fields).alias(
                "bad_fields"
            ),
            *(fields[name].alias(name) for name in MESSAGE_SCHEMA.names),
        )

    validation_result = expand_struct(
        bind(exact_object(payload_text, MESSAGE_SCHEMA), validate_fields)
    )
    return with_payload_text(records).select(
        *OFFSET_COLUMNS, *keep, "payload", validation_result
    )


def decode_avro_lines(records: DataFrame) -> DataFrame:
    """Decode each record's ``line`` and ``text``. For a corrupt record, both are null and ``decoded`` is false."""
    lines = decode_binary(records, NUMBERED_LINE_SCHEMA, OFFSET_COLUMNS)
    return lines.select(
        *OFFSET_COLUMNS, col("line").isNotNull().alias("decoded"), "line", "text"
    )
