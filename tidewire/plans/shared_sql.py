"""DuckDB SQL fragments shared by the ``*_sql`` modules. Timestamps are returned as timezone-naive UTC."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
EMOTION_LIST = "['anger', 'disgust', 'fear', 'joy', 'neutral', 'sadness', 'surprise']"
POSITIVE_LIST = "['happy', 'joyful', 'love', 'good', 'great', 'excellent']"
NEGATIVE_LIST = "['sad', 'angry', 'hate', 'bad', 'terrible', 'awful']"
ARRIVAL_ORDER = "record_time, partition_id, record_offset"

# Matches hex-encoded, well-formed UTF-8 sequences, falling back to any single byte.
_UTF8_OR_BYTE = (
    "(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).[89AB]."
    "|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].|.."
)


def text_of(blob: str) -> str:
    hex_sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_OR_BYTE}')"
    sanitized_sequences = f"[if(length(piece) = 2 AND piece >= '80', 'EFBFBD', piece) FOR piece IN {hex_sequences}]"
    return f"coalesce(try(decode({blob})), decode(unhex(array_to_string({sanitized_sequences}, ''))))"


def is_json(text: str) -> str:
    """Build a strict JSON check that rejects unquoted trailing commas, NaN and Infinity, which DuckDB accepts."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({text}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def string_at(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', NULL)"


def integer_at(path: str, json_column: str = "doc") -> str:
    return f"if(json_type({json_column}, '$.{path}') LIKE '%BIGINT', try_cast({json_column} ->> '$.{path}' AS BIGINT), NULL)"


def to_naive_timestamp(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def from_epoch_ms(column: str) -> str:
    return f"epoch_ms(if({column} BETWEEN -62135596800000 AND 253402300799999, {column}, NULL))"


def tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[^{WHITESPACE_CHARS}]+')"


def sentiment(text: str) -> str:
    return f"""CASE WHEN list_has_any({tokens(text)}, {NEGATIVE_LIST}) THEN 'Negative'
                    WHEN list_has_any({tokens(text)}, {POSITIVE_LIST}) THEN 'Positive'
                    WHEN {text} IS NOT NULL THEN 'Neutral' END"""


def records(topic: str) -> str:
    """Build a topic subquery that adds ``payload_text`` and, if that text is exactly one JSON value, ``doc``."""
    return f"""(
        SELECT *, if({is_json("payload_text")}, payload_text, NULL) AS doc
        FROM (
            SELECT * REPLACE ({to_naive_timestamp("record_time")} AS record_time), {text_of("payload")} AS payload_text
            FROM {topic}
        )
    )"""


def decoded(topic: str) -> str:
    """Build a topic subquery that extracts the fields of each payload's leading JSON object."""
    prefixes = "[array_to_string(parts[:n], '}') || '}' FOR n IN range(1, len(parts))]"
    return f"""(
        SELECT *, head ->> '$.message' AS message, head ->> '$.event_id' AS event_id, head ->> '$.id' AS id,
               head ->> '$.origin_id' AS origin_id, head ->> '$.emotion' AS emotion,
               {integer_at("created_at", "head")} AS created_at
        FROM (
            SELECT *, coalesce(doc, [start FOR start IN {prefixes} IF {is_json("start")}][1]) AS head
            FROM (SELECT *, string_split(payload_text, '}}') AS parts FROM {records(topic)})
        )
    )"""


def valid_messages(topic: str = "message_topic") -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, {string_at("message")} AS message, {integer_at("created_at")} AS created_at,
                   {string_at("event_id")} AS event_id, {string_at("origin_id")} AS origin_id
            FROM {records(topic)}
        )
        WHERE message IS NOT NULL AND created_at IS NOT NULL AND event_id IS NOT NULL AND origin_id IS NOT NULL
    )"""


def first_per_event(relation: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}) = 1)"


def with_predictions(relation: str) -> str:
    """Build a subquery that adds each message's ``logits`` and ``predicted`` emotion to ``relation``."""
    return f"""(
        WITH unscored AS MATERIALIZED (SELECT * FROM {relation}),
        words AS (
            SELECT message, unnest(list_append({tokens("message")}[:512], '')) AS token
            FROM (SELECT DISTINCT message FROM unscored)
        ),
        sums AS (
            SELECT message, [
                coalesce(logit, 0)::BIGINT FOR logit IN
                [sum(anger), sum(disgust), sum(fear), sum(joy), sum(neutral), sum(sadness), sum(surprise)]
            ] AS logits
            FROM words LEFT JOIN emotion_weights USING (token) GROUP BY message
        )
        SELECT *, {EMOTION_LIST}[list_position(logits, list_max(logits))] AS predicted
        FROM unscored JOIN sums USING (message)
    )"""


COMMITTED_MESSAGES = f"(SELECT * FROM {valid_messages()} WHERE NOT aborted)"

EMOTION_RESULTS = f"""(
    SELECT * FROM (SELECT *, {string_at("emotion")} AS emotion FROM {valid_messages("emotion_topic")})
    WHERE list_contains({EMOTION_LIST}, emotion)
)"""

RESPONSES = f"(SELECT record_time, {string_at('event_id')} AS event_id FROM {records('emotion_topic')})"

FILE_LINES = rf"""(
    SELECT file_id, file_name, line::INT AS line, regexp_replace(piece, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS text
    FROM (
        SELECT file_id, file_name, len(pieces) AS last, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line
        FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS pieces FROM source_files)
    )
    WHERE line < last OR piece <> ''
)"""
