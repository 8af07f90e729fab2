"""DuckDB reference queries for the relation and view plans."""

from tidewire.plans.shared_sql import (
    RESPONSES,
    ARRIVAL_ORDER,
    COMMITTED_MESSAGES,
    EMOTION_RESULTS,
    decoded,
    from_epoch_ms,
    sentiment,
)

_EVENT_TIME = from_epoch_ms("created_at")

TYPED_MESSAGE_SOURCE = f"""
SELECT partition_id, record_offset, record_time AS kafka_timestamp, headers AS kafka_header,
       {_EVENT_TIME} AS created_at, message, id, event_id
FROM {decoded("message_topic")}
"""

VIEW_JSON_EXPORT = f"""
SELECT partition_id, record_offset, record_time, origin_id, event_id, {_EVENT_TIME} AS created_at, message, emotion
FROM {decoded("emotion_topic")}
"""

MESSAGES_PER_SECOND_VIEW = f"""
SELECT date_trunc('second', {_EVENT_TIME}) AS window_start, sum(length(message))::BIGINT AS total_characters,
       count(*) AS total_messages
FROM {decoded("message_topic")} GROUP BY window_start
"""

STREAM_SLIDING_SENTIMENT = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) FILTER (label = 'Positive') AS positive, count(*) FILTER (label = 'Negative') AS negative,
       count(*) FILTER (label = 'Neutral') AS neutral, negative / count(*) AS negative_share
FROM (
    SELECT date_trunc('minute', {_EVENT_TIME}) - to_minutes(unnest(range(5))) AS window_start,
           {sentiment("message")} AS label
    FROM {COMMITTED_MESSAGES}
)
WHERE window_start IS NOT NULL GROUP BY window_start
"""

STREAM_EMOTION_MINUTE_VIEW = f"""
SELECT *, messages / sum(messages) OVER (PARTITION BY minute_start) AS share,
       row_number() OVER (PARTITION BY minute_start ORDER BY messages DESC, emotion) = 1 AS is_top
FROM (
    SELECT date_trunc('minute', {_EVENT_TIME}) AS minute_start, emotion, count(*) AS messages
    FROM {EMOTION_RESULTS} GROUP BY ALL
)
"""

STREAM_ORIGIN_STATUS = f"""
SELECT origin_id, count(*) AS messages, min(record_time) AS first_seen, max(record_time) AS last_seen,
       last(event_id ORDER BY {ARRIVAL_ORDER}) AS last_event_id, last(message ORDER BY {ARRIVAL_ORDER}) AS last_message,
       max(record_time) < max(max(record_time)) OVER () - INTERVAL 1 HOUR AS silent
FROM {COMMITTED_MESSAGES} GROUP BY origin_id
"""

STREAM_ORIGIN_SESSIONS = f"""
SELECT origin_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages,
       sum(length(message))::BIGINT AS total_characters
FROM (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY origin_id ORDER BY created_at) AS session_no
    FROM (
        SELECT *, created_at::HUGEINT - lag(created_at) OVER (PARTITION BY origin_id ORDER BY created_at) AS gap
        FROM {COMMITTED_MESSAGES}
    )
)
GROUP BY origin_id, session_no
"""

# Assumes the topic is read in a single micro-batch, so no records are late.
STREAM_WATERMARKED_SECOND_VIEW = f"""
SELECT date_trunc('second', {_EVENT_TIME}) AS window_start, count(*) AS total_messages
FROM {COMMITTED_MESSAGES} WHERE created_at <= epoch_us(record_time) // 1000 + 60000
GROUP BY window_start
QUALIFY epoch_ms(window_start) + 1000 <= max(max(created_at)) OVER () - 600000
"""

STREAM_DEDUP_EVENTS = f"SELECT DISTINCT message, created_at, event_id, origin_id FROM {COMMITTED_MESSAGES}"

STREAM_LATE_SPLIT = f"""
SELECT partition_id, record_offset, event_id, try_cast(delay AS BIGINT) AS delay_ms,
       CASE WHEN delay > 60000 THEN 'late' WHEN delay < -60000 THEN 'ahead' ELSE 'on_time' END AS route
FROM (SELECT *, epoch_us(record_time) // 1000 - created_at::HUGEINT AS delay FROM {COMMITTED_MESSAGES})
"""

STREAM_RESULT_JOIN = f"""
SELECT partition_id, record_offset, sent.event_id, count(answer.event_id) AS answers,
       min(epoch_us(answer.record_time) - epoch_us(sent.record_time)) // 1000 AS latency_ms
FROM {COMMITTED_MESSAGES} AS sent
LEFT JOIN {RESPONSES} AS answer ON answer.event_id = sent.event_id
    AND answer.record_time BETWEEN sent.record_time AND sent.record_time + INTERVAL 10 MINUTE
GROUP BY ALL
"""
