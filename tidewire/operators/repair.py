"""Recover messages from records that fail validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_parse_json,
    unix_millis,
    when,
)

from tidewire.functions.binding import expand_struct, bind
from tidewire.functions.json_values import get_json_string, leading_object
from tidewire.functions.text import utf8_text
from tidewire.operators.decode import validate_messages
from tidewire.operators.keys import find_matching_keys, first_per_key
from tidewire.sources.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    OFFSET_COLUMNS,
    MESSAGE_SCHEMA,
    select_fields,
)
from tidewire.workspace import materialize

REJECTED = "rejected"
DUPLICATE = "duplicate"
REPLAYED = "replayed"
UNKNOWN_ORIGIN = "unknown"

OUTCOMES_SCHEMA = (
    "partition_id bigint, record_offset bigint, outcome string, message string, created_at bigint, event_id string, "
    "origin_id string, status string, bad_fields string, payload binary"
)


def repair_invalid(records: DataFrame, processed: DataFrame) -> DataFrame:
    """Repair invalid records not already in ``processed`` and return their outcomes as ``OUTCOMES_SCHEMA`` rows.

    A record is rejected, with its payload retained, if its message or event id cannot be recovered. It is a
    duplicate if its event arrived in a valid record or was repaired earlier. All others are marked for replay.
    """
    is_valid = col("status") == "valid"
    payload = when(~is_valid, col("payload")).alias("payload")
    validated = validate_messages(records, keep=["record_time"])
    validated = materialize(
        validated.select(
            *ARRIVAL_ORDER_COLUMNS, "status", "bad_fields", "event_id", payload
        )
    )
    invalid = (
        validated.where(~is_valid)
        .drop("event_id")
        .join(processed, list(OFFSET_COLUMNS), "left_anti")
    )
    invalid = materialize(
        invalid.select("*", expand_struct(_repair_message(utf8_text(col("payload")))))
    )

    existing_ids = (
        validated.where(is_valid).select("event_id").union(processed.select("event_id"))
    )
    deduplicated = first_per_key(
        invalid.dropna(subset=["event_id"]), ["event_id"], ARRIVAL_ORDER_COLUMNS
    )
    to_replay = deduplicated.join(
        find_matching_keys(existing_ids, invalid, "event_id"), "event_id", "left_anti"
    )
    flagged = invalid.join(
        to_replay.select(*OFFSET_COLUMNS, lit(REPLAYED).alias("outcome")),
        list(OFFSET_COLUMNS),
        "left",
    )
    is_rejected = col("event_id").isNull()
    outcome = coalesce(
        "outcome", when(is_rejected, REJECTED).otherwise(DUPLICATE)
    ).alias("outcome")
    rejected_payload = when(is_rejected, col("payload")).alias("payload")
    return flagged.select(
        *OFFSET_COLUMNS,
        outcome,
        *MESSAGE_SCHEMA.names,
        "status",
        "bad_fields",
        rejected_payload
    )


def _repair_message(text: Column) -> Column:
    """Parse a message from the leading JSON object in ``text``, using fallbacks for missing or invalid fields."""

    def build_message(parsed: Column) -> Column:
        message = get_json_string(parsed, "$.message")
        raw_created_at = get_json_string(parsed, "$.created_at")
        event_id = coalesce(
            get_json_string(parsed, "$.event_id"), get_json_string(parsed, "$.id")
        )
        created_at = coalesce(
            leading_object(text, select_fields(MESSAGE_SCHEMA, "created_at"))[
                "created_at"
            ],
            when(
                raw_created_at.rlike(r"\A[0-9]{1,18}\z"),
                raw_created_at.try_cast("bigint"),
            ),
            unix_millis("record_time"),
        )
        origin_id = coalesce(
            get_json_string(parsed, "$.origin_id"), lit(UNKNOWN_ORIGIN)
        )
        repaired = struct(message, created_at, event_id, origin_id).cast(MESSAGE_SCHEMA)
        return when(message.isNotNull() & event_id.isNotNull(), repaired)

    return bind(try_parse_json(text), build_message)
