"""DuckDB reference queries for the keyed table and CDC plans."""

from tidewire.plans.shared_sql import from_epoch_ms, integer_at, records, string_at

_TEXT_COLUMNS = ("event_id", "origin_id", "message")
_TIMESTAMP_COLUMNS = ("created_at", "inserted_at", "updated_at")


def _timestamp_at(path: str) -> str:
    iso_pattern = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$"
    return f"try_cast(regexp_extract({string_at(path)}, '{iso_pattern}') AS TIMESTAMP)"


def _row_image(name: str) -> str:
    text_fields = [
        f"{field} := {string_at(f'{name}.{field}')}" for field in _TEXT_COLUMNS
    ]
    timestamp_fields = [
        f"{field} := {_timestamp_at(f'{name}.{field}')}" for field in _TIMESTAMP_COLUMNS
    ]
    return f"struct_pack({', '.join(text_fields + timestamp_fields)})"


def _flatten_images(fields: tuple[str, ...]) -> str:
    return ", ".join(
        f"{image}.{field} AS {image}_{field}"
        for image in ("before", "after")
        for field in fields
    )


_ROW = f"struct_pack({', '.join(_TEXT_COLUMNS + _TIMESTAMP_COLUMNS)})"

_EVENTS = f"""(
    SELECT partition_id, record_offset, record_time, payload_text,
           {string_at("action")} AS action, {integer_at("seq")} AS seq,
           {_timestamp_at("committed_at")} AS committed_at, {_row_image("before")} AS before, {_row_image("after")} AS after
    FROM {records("change_topic")}
)"""

CHANGES = f"""(
    SELECT *, if(action = 'delete', before.event_id, after.event_id) AS event_id
    FROM {_EVENTS}
    WHERE seq IS NOT NULL AND action IN ('insert', 'update', 'read', 'delete') AND event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, seq ORDER BY partition_id, record_offset) = 1
)"""

# Union of the snapshot rows (null seq) and the changes, each with its resulting row state.
_CHANGE_LOG = f"""(
    SELECT event_id, {_ROW} AS state FROM db_messages
    UNION ALL BY NAME
    SELECT *, if(action = 'delete', NULL, after) AS state FROM {CHANGES}
)"""


def _table_after(condition: str) -> str:
    return f"""
    SELECT state.* FROM (
        FROM {_CHANGE_LOG} WHERE seq IS NULL OR {condition}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC NULLS LAST) = 1
    )
    WHERE state IS NOT NULL
    """


# Apply the writes sequentially. Step 0 of each key is its existing row, if any.
_WRITE_STEPS = f"""
WITH RECURSIVE writes AS (
    SELECT * REPLACE (if({from_epoch_ms("created_at")} IS NULL, NULL, {from_epoch_ms("created_at // 1000 * 1000")}) AS created_at),
           row_number() OVER (PARTITION BY event_id ORDER BY write_id) AS step
    FROM db_writes WHERE NOT rolled_back AND event_id IS NOT NULL
),
steps AS (
    SELECT event_id, 0::BIGINT AS step, state
    FROM (SELECT DISTINCT event_id FROM writes)
    FULL JOIN (SELECT event_id, {_ROW} AS state FROM db_messages) USING (event_id)
    UNION ALL
    SELECT w.event_id, w.step, struct_pack(
        event_id := w.event_id,
        origin_id := if('origin_id' IN supplied, w.origin_id, state.origin_id),
        message := if('message' IN supplied, w.message, state.message),
        created_at := if('created_at' IN supplied, w.created_at, state.created_at),
        inserted_at := if(state IS NULL, written_at, state.inserted_at),
        updated_at := CASE WHEN 'updated_at' IN supplied
                           THEN if(w.updated_at = state.updated_at, written_at, w.updated_at)
                           WHEN state IS NULL OR state.updated_at IS NOT NULL THEN written_at END
    )
    FROM steps s JOIN writes w ON w.event_id = s.event_id AND w.step = s.step + 1
)"""

KEYED_UPSERT = (
    f"{_WRITE_STEPS} SELECT unnest(arg_max(state, step)) FROM steps GROUP BY event_id"
)

CHANGE_CAPTURE_FEED = f"""{_WRITE_STEPS}
SELECT write_id AS seq, if(before IS NULL, 'insert', 'update') AS action, written_at AS committed_at, event_id,
       {_flatten_images(_TEXT_COLUMNS[1:] + _TIMESTAMP_COLUMNS)}
FROM (SELECT *, lag(state) OVER (PARTITION BY event_id ORDER BY step) AS before, state AS after FROM steps)
JOIN writes USING (event_id, step)
"""

CHANGE_BACKFILL = """
SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, event_id) AS row_no, (row_no - 1) // 10 + 1 AS batch_no,
       'read' AS action, *
FROM db_messages
"""

DECODE_CHANGES = f"""
SELECT partition_id, record_offset, action, seq, committed_at, {_flatten_images(_TEXT_COLUMNS + _TIMESTAMP_COLUMNS)} FROM {_EVENTS}
"""

CHANGE_COUNTS = f"""
SELECT count(*) AS records, count(*) FILTER (action = 'insert') AS insertions,
       count(*) FILTER (action = 'delete') AS deletions,
       (
           SELECT coalesce(sum(span), 0)::BIGINT
           FROM (SELECT max(record_offset) - min(record_offset) + 1 AS span FROM change_topic GROUP BY partition_id)
       ) AS topic_depth,
       (SELECT count(*) FROM db_messages) AS table_rows
FROM {_EVENTS}
"""

CHANGE_DELIVERY_REPORT = f"""
SELECT date_trunc('hour', record_time) AS hour_start,
       count(*) FILTER (kind = 'insert') AS inserts, count(*) FILTER (kind = 'update') AS updates,
       count(*) FILTER (kind = 'delete') AS deletes, count(*) FILTER (kind = 'read') AS reads,
       count(*) FILTER (kind IS NULL) AS unusable, avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms
FROM (
    SELECT record_time,
           CASE WHEN seq IS NOT NULL AND action IN ('insert', 'update', 'read', 'delete')
                AND if(action = 'delete', before.event_id, after.event_id) IS NOT NULL THEN action END AS kind,
           if(kind IS NULL, NULL, (epoch_us(record_time) - epoch_us(committed_at)) // 1000) AS lag_ms
    FROM {_EVENTS}
)
GROUP BY hour_start
"""

CHANGE_ROUTING = f"""
SELECT partition_id, record_offset,
       CASE action WHEN 'insert' THEN 'inserts' WHEN 'delete' THEN 'deletions' ELSE 'other' END AS route,
       action, payload_text
FROM {_EVENTS}
"""

CHANGE_APPLY_REPLICA = _table_after("true")

KEYED_TABLE_AS_OF = _table_after("committed_at <= TIMESTAMP '2024-01-31 12:00:00'")

CHANGE_MAINTAINED_VIEW = f"""
SELECT origin_id, count(*) AS total_messages, sum(length(message))::BIGINT AS total_characters
FROM ({CHANGE_APPLY_REPLICA}) GROUP BY origin_id
"""

SNAPSHOT_DIFF = f"""
WITH replica AS ({CHANGE_APPLY_REPLICA})
SELECT event_id, CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS action,
       {_flatten_images(_TEXT_COLUMNS[1:] + _TIMESTAMP_COLUMNS)}
FROM (SELECT event_id, {_ROW} AS before FROM db_messages)
FULL JOIN (SELECT event_id, {_ROW} AS after FROM replica) USING (event_id)
WHERE before IS DISTINCT FROM after
"""

CHANGE_HISTORY_VERSIONS = f"""
SELECT event_id, seq AS from_seq, lead(seq) OVER versions AS to_seq, committed_at AS valid_from,
       lead(committed_at) OVER versions AS valid_to, to_seq IS NULL AS is_current,
       state.origin_id, state.message, state.created_at, state.inserted_at, state.updated_at
FROM {_CHANGE_LOG}
WINDOW versions AS (PARTITION BY event_id ORDER BY seq NULLS FIRST)
QUALIFY state IS NOT NULL
"""

CHANGE_CHAIN_AUDIT = f"""
SELECT event_id, seq, action,
       CASE WHEN action = 'insert' THEN if(earlier IS NULL, NULL, 'already_present')
            WHEN earlier IS NULL THEN 'missing_row'
            WHEN earlier IS DISTINCT FROM if(action = 'read', after, before) THEN 'image_mismatch' END AS problem
FROM (SELECT *, lag(state) OVER (PARTITION BY event_id ORDER BY seq NULLS FIRST) AS earlier FROM {_CHANGE_LOG})
WHERE seq IS NOT NULL AND problem IS NOT NULL
"""
