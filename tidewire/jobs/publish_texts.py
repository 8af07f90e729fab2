"""Publish a text column as message events."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, md5, unix_millis

from tidewire.functions.headers import make_headers
from tidewire.functions.json_values import encode_json
from tidewire.functions.times import fixed_or_current_timestamp
from tidewire.sources.topics import Topic


def publish_texts(
    topic: Topic,
    rows: DataFrame,
    text: str,
    key: str,
    clock: datetime | None = None,
    origin_id: str | None = None,
) -> str:
    """Publish one message per row and return the producer ID, which is generated unless ``origin_id`` is given.

    Each event ID is a hash of the producer ID and the row's unique ``key``, so Spark task retries and reruns
    with the same ``origin_id`` produce the same IDs. The key itself is sent as a header.
    """
    origin_id = origin_id or uuid.uuid4().hex
    payload = encode_json(
        col(text).alias("message"),
        unix_millis(fixed_or_current_timestamp(clock)).alias("created_at"),
        md5(concat_ws(":", lit(origin_id), col(key).cast("string"))).alias("event_id"),
        lit(origin_id).alias("origin_id"),
    )
    topic.publish(rows.select(payload.alias("payload"), make_headers(key)))
    return origin_id
