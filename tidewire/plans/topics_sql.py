"""DuckDB reference queries for the topic plans."""

from tidewire.plans.shared_sql import (
    ARRIVAL_ORDER,
    COMMITTED_MESSAGES,
    decoded,
    from_epoch_ms,
    to_naive_timestamp,
    integer_at,
    records,
    string_at,
    text_of,
)

_CURRENT_OFFSETS = """(
    SELECT consumer, partition_id, arg_max(next_offset, save_id) AS next_offset FROM saved_offsets GROUP BY ALL
)"""
_RECORD_OFFSETS = f"(SELECT partition_id, record_offset, {to_naive_timestamp('record_time')} AS record_time FROM message_topic)"

TOPIC_BATCH_REPLAY = f"""
SELECT topic, partition_id, record_offset, record_time, {text_of("record_key")} AS key_text, payload_text,
       octet_length(payload)::INT AS payload_bytes
FROM {records("message_topic")}
"""

TOPIC_HEAD_TAIL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS n, count(*) OVER () AS size FROM {records("emotion_topic")}
)
SELECT 'head' AS side, n::INT AS place, partition_id, record_offset, record_time, payload_text
FROM numbered WHERE n <= 10
UNION ALL
SELECT 'tail', (size - n + 1)::INT, partition_id, record_offset, record_time, payload_text
FROM numbered WHERE n > size - 5
"""

TOPIC_DEPTH = """
SELECT topic, count(*) AS partitions, sum(records)::BIGINT AS records, sum(depth)::BIGINT AS depth
FROM (
    SELECT topic, count(*) AS records, max(record_offset) - min(record_offset) + 1 AS depth
    FROM (
        FROM message_topic UNION ALL BY NAME FROM emotion_topic
        UNION ALL BY NAME FROM change_topic UNION ALL BY NAME FROM line_topic
    )
    GROUP BY topic, partition_id
)
GROUP BY topic
"""

TOPIC_OFFSET_GAPS = f"""
SELECT partition_id, lag(record_offset) OVER log + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - lag(record_offset) OVER log - 1 AS missing,
       lag(record_time) OVER log AS time_before, record_time AS time_after
FROM {_RECORD_OFFSETS}
WINDOW log AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing > 0
"""

TOPIC_WATERMARK_AUDIT = f"""
SELECT *, greatest((epoch_us(watermark) - epoch_us(record_time)) // 1000, 0) AS behind_ms
FROM (
    SELECT *, max(record_time) OVER (
        PARTITION BY partition_id ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark
    FROM {_RECORD_OFFSETS}
)
"""

DISTINCT_SECONDS = f"""
SELECT 'record' AS clock, date_trunc('second', record_time) AS second_start FROM {_RECORD_OFFSETS}
UNION
SELECT 'event', date_trunc('second', {from_epoch_ms("created_at")}) FROM {decoded("message_topic")}
"""

PAYLOAD_SCHEMA_PROFILE = f"""
SELECT field_name, json_type, count(*) AS records, min(record_time) AS first_seen, max(record_time) AS last_seen,
       (json_type = 'string' AND field_name IN ('message', 'event_id', 'origin_id'))
       OR (json_type = 'number' AND field_name = 'created_at') AS declared
FROM (
    SELECT record_time, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM (SELECT * FROM {records("message_topic")} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS field
)
GROUP BY field_name, json_type
"""

CONSUMER_LAG = f"""
SELECT consumer, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (unread) AS unread_records, min(record_time) FILTER (unread) AS oldest_unread,
       greatest(min(record_offset) - next_offset, 0) AS lost_offsets
FROM (
    SELECT *, coalesce(record_offset >= next_offset, true) AS unread
    FROM (SELECT *, unnest((SELECT list(DISTINCT consumer) FROM saved_offsets)) AS consumer FROM {_RECORD_OFFSETS})
    LEFT JOIN {_CURRENT_OFFSETS} USING (consumer, partition_id)
)
GROUP BY consumer, partition_id, next_offset
"""

TOPIC_RESUME_FROM_OFFSETS = f"""
SELECT partition_id, record_offset, record_time, payload_text
FROM {records("message_topic")} LEFT JOIN (FROM {_CURRENT_OFFSETS} WHERE consumer = 'lake') USING (partition_id)
WHERE coalesce(record_offset >= next_offset, true)
"""

VALIDATE_MESSAGES = f"""
SELECT partition_id, record_offset,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' WHEN failing <> '' THEN 'bad_fields'
            ELSE 'valid' END AS status,
       if(status = 'bad_fields', failing, NULL) AS bad_fields
FROM (
    SELECT *, concat_ws(',',
        if({integer_at("created_at")} IS NULL, 'created_at', NULL),
        if({string_at("event_id")} IS NULL, 'event_id', NULL),
        if({string_at("message")} IS NULL, 'message', NULL),
        if({string_at("origin_id")} IS NULL, 'origin_id', NULL)
    ) AS failing
    FROM {records("message_topic")}
)
"""

TOPIC_ARCHIVE_RAW = f"""
SELECT unnest(['json', 'avro']) AS file_format, partition_id, record_offset, topic,
       {to_naive_timestamp("record_time")} AS record_time, record_key, payload, headers
FROM message_topic
"""

TOPIC_EXPORT_CSV = f"""
SELECT partition_id, record_offset, message, created_at, event_id, origin_id FROM {decoded("message_topic")}
"""

QUARANTINE_REPAIR_REPLAY = f"""
WITH intact AS MATERIALIZED (FROM {COMMITTED_MESSAGES}),
invalid AS (
    SELECT partition_id, record_offset, record_time, head AS doc
    FROM {decoded("message_topic")} ANTI JOIN intact USING (partition_id, record_offset) WHERE NOT aborted
),
repaired AS (
    SELECT partition_id, record_offset, record_time, {string_at("message")} AS message,
           coalesce(
               {integer_at("created_at")},
               try_cast(regexp_extract({string_at("created_at")}, '^[0-9]{{1,18}}$') AS BIGINT),
               epoch_us(record_time) // 1000
           ) AS created_at,
           coalesce({string_at("event_id")}, {string_at("id")}) AS event_id,
           coalesce({string_at("origin_id")}, 'unknown') AS origin_id
    FROM invalid WHERE message IS NOT NULL AND event_id IS NOT NULL
),
judged AS (
    SELECT *, event_id IN (SELECT event_id FROM intact)
              OR row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) > 1 AS known
    FROM repaired
)
SELECT partition_id, record_offset,
       CASE WHEN known THEN 'duplicate' WHEN NOT known THEN 'replayed' ELSE 'rejected' END AS outcome,
       message, created_at, event_id, origin_id
FROM invalid LEFT JOIN judged USING (partition_id, record_offset)
"""
