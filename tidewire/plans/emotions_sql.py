"""DuckDB reference queries for the emotion plans."""

from tidewire.plans.shared_sql import (
    RESPONSES,
    COMMITTED_MESSAGES,
    EMOTION_LIST,
    EMOTION_RESULTS,
    FILE_LINES,
    decoded,
    first_per_event,
    with_predictions,
    sentiment,
    tokens,
)

_EVENTS = first_per_event(EMOTION_RESULTS)

EMOTION_INFERENCE_STREAM = f"""
SELECT origin_id, event_id, created_at, message, predicted AS emotion FROM {with_predictions(COMMITTED_MESSAGES)}
"""

STREAM_ENRICH_FANOUT = f"""
SELECT partition_id, record_offset, message, created_at, event_id, origin_id, {sentiment("message")} AS sentiment,
       predicted AS emotion
FROM {with_predictions(COMMITTED_MESSAGES)}
"""

EMOTION_BACKFILL_MISSING = f"""
SELECT origin_id, event_id, created_at, message, predicted AS emotion
FROM {with_predictions(first_per_event(COMMITTED_MESSAGES))} ANTI JOIN {RESPONSES} USING (event_id)
"""

EMOTION_SCORE_LAKE = f"""
SELECT commit_id, event_id, predicted AS emotion, logits,
       1 / list_sum([exp(logit - list_max(logits)) FOR logit IN logits]) AS confidence,
       len({tokens("message")}) > 512 AS truncated
FROM {with_predictions("lake_messages")}
"""

FILE_EMOTIONS_TO_LAKE = f"""
SELECT file_id, line, message, predicted AS emotion
FROM {with_predictions(f"(SELECT *, text AS message FROM {FILE_LINES})")}
WHERE file_name NOT LIKE '%.csv' AND file_name NOT LIKE '%.json'
"""

EMOTION_COUNTS = f"""
SELECT emotion, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM {decoded("emotion_topic")} GROUP BY emotion
"""

SENTIMENT_EMOTION_CROSSTAB = f"""
SELECT emotion, {sentiment("message")} AS sentiment, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY emotion) AS share
FROM {_EVENTS} GROUP BY 1, 2
"""

EMOTION_MODEL_AGREEMENT = f"""
SELECT emotion AS published, predicted, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY emotion) AS share_of_published,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted) AS share_of_predicted
FROM {with_predictions(_EVENTS)} GROUP BY emotion, predicted
"""

EMOTION_TRANSITIONS = f"""
SELECT emotion AS from_emotion, to_emotion, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY emotion) AS probability
FROM (
    SELECT emotion, lead(emotion) OVER (PARTITION BY origin_id ORDER BY created_at, event_id) AS to_emotion
    FROM {_EVENTS}
)
WHERE to_emotion IS NOT NULL GROUP BY emotion, to_emotion
"""

EMOTION_TOP_TERMS = f"""
SELECT emotion, (row_number() OVER (PARTITION BY emotion ORDER BY score DESC, token))::INT AS place, token, events,
       all_events, score
FROM (
    SELECT emotion, token, count(*) AS events, (sum(count(*)) OVER (PARTITION BY token))::BIGINT AS all_events,
           events / (all_events + 10) AS score
    FROM (SELECT emotion, unnest(list_distinct({tokens("message")})) AS token FROM {_EVENTS})
    GROUP BY emotion, token
)
QUALIFY place <= 20
"""

EMOTION_TOKEN_MODEL = f"""
WITH labelled AS MATERIALIZED (SELECT emotion, {tokens("message")} AS words FROM {_EVENTS}),
classes AS (SELECT emotion, count(*) AS size, sum(len(words)) AS total FROM labelled GROUP BY emotion),
counts AS (
    SELECT token, emotion, count(*) AS seen FROM (SELECT emotion, unnest(words) AS token FROM labelled) GROUP BY ALL
),
vocabulary AS (SELECT DISTINCT token FROM counts)
SELECT token, emotion, coalesce(seen, 0) AS occurrences,
       ln((coalesce(seen, 0) + 1) / (total + (SELECT count(*) FROM vocabulary))) AS weight
FROM (SELECT token, unnest((SELECT list(emotion) FROM classes)) AS emotion FROM vocabulary)
JOIN classes USING (emotion) LEFT JOIN counts USING (token, emotion)
UNION ALL
SELECT '', emotion, size, ln(size / sum(size) OVER ()) FROM classes
"""

# A null hour_start marks the historical baseline rows.
_HOURS_AND_HISTORY = f"""(
    SELECT date_trunc('hour', record_time) AS hour_start, message FROM {COMMITTED_MESSAGES}
    UNION ALL
    SELECT NULL, message FROM lake_messages WHERE message IS NOT NULL
)"""

EMOTION_DRIFT_MONITOR = f"""
WITH labelled AS MATERIALIZED (FROM {with_predictions(_HOURS_AND_HISTORY)}),
unknown AS (
    SELECT hour_start, avg((anger IS NULL)::INT) AS share
    FROM (SELECT hour_start, unnest({tokens("message")}[:512]) AS token FROM labelled)
    LEFT JOIN emotion_weights USING (token) GROUP BY hour_start
),
mixes AS (
    SELECT hour_start, sum(n)::BIGINT AS messages, map(list(predicted), list(n)) AS counts
    FROM (SELECT hour_start, predicted, count(*) AS n FROM labelled GROUP BY ALL) GROUP BY hour_start
)
SELECT own.hour_start, own.messages, share AS unknown_share,
       (SELECT share FROM unknown WHERE hour_start IS NULL) AS baseline_unknown_share,
       list_sum([
           abs(coalesce(own.counts[name], 0) / own.messages - coalesce(usual.counts[name], 0) / usual.messages)
           FOR name IN {EMOTION_LIST}
       ]) / 2 AS drift
FROM mixes AS own LEFT JOIN unknown USING (hour_start) LEFT JOIN mixes AS usual ON usual.hour_start IS NULL
WHERE own.hour_start IS NOT NULL
"""
