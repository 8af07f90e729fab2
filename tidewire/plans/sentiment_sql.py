"""DuckDB reference queries for the sentiment plans."""

from tidewire.plans.changes_sql import CHANGES
from tidewire.plans.shared_sql import (
    NEGATIVE_LIST,
    POSITIVE_LIST,
    from_epoch_ms,
    records,
    sentiment,
    string_at,
    tokens,
)

SENTIMENT_ROLLING_TEXT = f"""
SELECT message,
       if(payload IS NULL OR json_type(doc) <> 'OBJECT' OR json_type(doc, '$.message') <> 'VARCHAR',
          'Error', {sentiment("message")}) AS sentiment
FROM (SELECT *, coalesce({string_at("message")}, payload_text, 'None') AS message FROM {records("message_topic")})
"""

SENTIMENT_STREAM = f"""
SELECT *, 1706745600000 AS "timestamp", '2024-02-01 00:00:00' AS processed_at FROM ({SENTIMENT_ROLLING_TEXT})
"""

SENTIMENT_LAKE_APPEND = f"""
SELECT sentiment, count(*) AS messages, sum(length(message))::BIGINT AS total_characters
FROM ({SENTIMENT_ROLLING_TEXT}) GROUP BY sentiment
"""

SENTIMENT_BY_ORIGIN_DAY = f"""
SELECT origin_id, event_day, count(*) FILTER (label = 'Positive') AS positive,
       count(*) FILTER (label = 'Negative') AS negative, count(*) FILTER (label = 'Neutral') AS neutral,
       count(*) FILTER (label IS NULL) AS unscored, (positive - negative) / nullif(count(label), 0) AS net_sentiment
FROM (SELECT origin_id, {from_epoch_ms("created_at")}::DATE AS event_day, {sentiment("message")} AS label FROM lake_messages)
GROUP BY origin_id, event_day
"""

SENTIMENT_KEYWORD_REPORT = f"""
WITH keywords AS (
    SELECT unnest({POSITIVE_LIST}) AS keyword, 'Positive' AS polarity, {NEGATIVE_LIST} AS opposite
    UNION ALL
    SELECT unnest({NEGATIVE_LIST}), 'Negative', {POSITIVE_LIST}
),
sightings AS (
    SELECT words,
           unnest(list_distinct([regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') FOR w IN words])) AS keyword
    FROM (SELECT {tokens("message")} AS words FROM lake_messages)
)
SELECT keyword, polarity, count(*) FILTER (keyword IN words) AS matched,
       count(*) FILTER (keyword IN words AND list_has_any(words, opposite)) AS mixed,
       count(*) FILTER (keyword NOT IN words) AS missed
FROM keywords LEFT JOIN sightings USING (keyword)
GROUP BY keyword, polarity
"""

SENTIMENT_NEGATIVE_STREAKS = f"""
WITH flagged AS (
    SELECT DISTINCT origin_id, created_at, event_id, message, {sentiment("message")} = 'Negative' AS negative
    FROM lake_messages
    WHERE origin_id IS NOT NULL AND created_at IS NOT NULL AND event_id IS NOT NULL AND message IS NOT NULL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY origin_id ORDER BY created_at, event_id, message)
            - row_number() OVER (PARTITION BY origin_id, negative ORDER BY created_at, event_id, message) AS run
    FROM flagged
)
SELECT origin_id, row_number() OVER (PARTITION BY origin_id ORDER BY run) AS streak_no,
       min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS messages
FROM runs WHERE negative
GROUP BY origin_id, run HAVING count(*) >= 3
"""

SENTIMENT_EDIT_FLIPS = f"""
SELECT {sentiment("before.message")} AS before_sentiment, {sentiment("after.message")} AS after_sentiment,
       count(*) AS edits, count(DISTINCT event_id) AS events
FROM {CHANGES} WHERE action = 'update' AND before.message <> after.message
GROUP BY ALL
"""

_IS_KEYWORD = f"list_contains({POSITIVE_LIST} || {NEGATIVE_LIST}, token)"


def _propagation_step(number: int) -> str:
    return f"""
    scores_{number} AS MATERIALIZED (
        SELECT token, count(*) AS texts,
               if({_IS_KEYWORD}, any_value(positive), avg(text_positive)) AS positive,
               if({_IS_KEYWORD}, any_value(negative), avg(text_negative)) AS negative
        FROM (
            SELECT *, avg(positive) OVER (PARTITION BY text_id) AS text_positive,
                   avg(negative) OVER (PARTITION BY text_id) AS text_negative
            FROM links JOIN scores_{number - 1} USING (token)
        )
        GROUP BY token
    )"""


SENTIMENT_LEXICON_SPREAD = f"""
WITH links AS MATERIALIZED (
    SELECT text_id, unnest(list_distinct({tokens("message")})) AS token
    FROM (SELECT message, row_number() OVER () AS text_id FROM (SELECT DISTINCT message FROM lake_messages))
),
scores_0 AS (
    SELECT DISTINCT token, (token IN {POSITIVE_LIST})::DOUBLE AS positive,
                    (token IN {NEGATIVE_LIST})::DOUBLE AS negative
    FROM links
),
{",".join(map(_propagation_step, range(1, 6)))}
SELECT * FROM scores_5 WHERE NOT {_IS_KEYWORD}
"""
