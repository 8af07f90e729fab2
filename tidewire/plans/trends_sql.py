"""DuckDB reference queries for the exact volume and term frequency plans."""

from tidewire.plans.shared_sql import from_epoch_ms, tokens

_EVENT_TIME = from_epoch_ms("created_at")

VOLUME_ROLLUP = f"""
SELECT grain, date_trunc(grain, {_EVENT_TIME}) AS window_start, count(*) AS total_messages,
       sum(length(message))::BIGINT AS total_characters, count(DISTINCT origin_id) AS origins
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM lake_messages)
GROUP BY grain, window_start
UNION ALL
SELECT 'all', NULL, count(*), sum(length(message))::BIGINT, count(DISTINCT origin_id) FROM lake_messages
"""

VOLUME_SPIKE_SCORES = f"""
WITH minutes AS (
    SELECT date_trunc('minute', {_EVENT_TIME}) AS minute_start, count(*) AS messages
    FROM lake_messages WHERE minute_start IS NOT NULL GROUP BY minute_start
),
baselines AS (
    SELECT minute_start, messages, coalesce(earlier_messages, 0) AS earlier
    FROM (SELECT *, minute_start - to_minutes(unnest(range(1, 61))) AS earlier_start FROM minutes)
    LEFT JOIN minutes AS others (earlier_start, earlier_messages) USING (earlier_start)
)
SELECT minute_start, messages, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev,
       if(min(earlier) = max(earlier), NULL, (messages - baseline_mean) / baseline_stddev) AS z_score
FROM baselines GROUP BY minute_start, messages
"""

TRENDING_TERMS_HOURLY = f"""
WITH hourly AS (
    SELECT hour_start, token, count(*) AS messages
    FROM (
        SELECT date_trunc('hour', {_EVENT_TIME}) AS hour_start, unnest(list_distinct({tokens("message")})) AS token
        FROM lake_messages
    )
    WHERE hour_start IS NOT NULL GROUP BY hour_start, token
),
compared AS (
    SELECT hourly.*, coalesce(earlier.messages, 0) AS previous_messages,
           (hourly.messages + 5) / (previous_messages + 5) AS growth
    FROM hourly LEFT JOIN hourly AS earlier
        ON earlier.token = hourly.token AND earlier.hour_start = hourly.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, token))::INT AS place, token,
       messages, previous_messages, growth
FROM compared WHERE messages > previous_messages QUALIFY place <= 10
"""
