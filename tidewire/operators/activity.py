"""Aggregations for the live views.

Each has two stages. The first is a streaming aggregation that can be updated incrementally in any arrival order.
The second transforms its small result into the view served to readers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lag,
    length,
    lit,
    row_number,
    struct,
    try_subtract,
    unix_micros,
    when,
    window,
)

from tidewire.functions.sentiment import sentiment, sentiment_counts
from tidewire.functions.times import floor_to, from_epoch_ms
from tidewire.operators.keys import share_of_key_total
from tidewire.sources.schemas import ARRIVAL_ORDER_COLUMNS


def sliding_sentiment(
    messages: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count messages per sentiment in sliding event-time windows and compute each window's negative share."""
    labelled = messages.select(
        from_epoch_ms(col("created_at")).alias("time"),
        sentiment(col("message")).alias("label"),
    )
    counts = labelled.groupBy(window("time", window_duration, slide_duration)).agg(
        *sentiment_counts(col("label"))
    )
    positive, negative, neutral = map(col, ("positive", "negative", "neutral"))
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        positive,
        negative,
        neutral,
        (negative / (positive + negative + neutral)).alias("negative_share"),
    )


def emotions_per_minute(results: DataFrame) -> DataFrame:
    """Count results by event-time minute and emotion."""
    minute = floor_to(from_epoch_ms(col("created_at")), "minute")
    return results.groupBy(minute.alias("minute_start"), "emotion").agg(
        count("*").alias("messages")
    )


def emotion_mix(minute_counts: DataFrame) -> DataFrame:
    """Add each emotion's share to the ``emotions_per_minute`` output and flag the most frequent emotion per minute."""
    rank_window = Window.partitionBy("minute_start").orderBy(
        desc("messages"), "emotion"
    )
    return minute_counts.withColumns(
        {
            "share": share_of_key_total("messages", "minute_start"),
            "is_top": row_number().over(rank_window) == 1,
        }
    )


def origin_activity(messages: DataFrame) -> DataFrame:
    """Return each producer's message count, first-seen and last-seen times, and latest message."""
    origins = messages.groupBy("origin_id").agg(
        count("*").alias("messages"),
        F.min("record_time").alias("first_seen"),
        F.max(struct(*ARRIVAL_ORDER_COLUMNS, "event_id", "message")).alias("last"),
    )
    return origins.select(
        "origin_id",
        "messages",
        "first_seen",
        col("last.record_time").alias("last_seen"),
        col("last.event_id").alias("last_event_id"),
        col("last.message").alias("last_message"),
    )


def flag_silent(origins: DataFrame, silence_ms: int) -> DataFrame:
    """Flag producers in ``origin_activity`` whose ``last_seen`` lags the latest one by more than ``silence_ms``."""
    max_last_seen = origins.agg(F.max("last_seen")).scalar()
    return origins.withColumn(
        "silent",
        unix_micros(max_last_seen) - unix_micros("last_seen") > silence_ms * 1000,
    )


def aggregate_partial_sessions(messages: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate each producer's activity into time buckets of ``gap_ms``, which are too short to hold a session gap."""
    event_time = col("created_at")
    bucket = call_function("div", event_time, lit(gap_ms)) - (
        event_time % gap_ms < 0
    ).cast("int")
    return messages.groupBy("origin_id", bucket.alias("stretch")).agg(
        F.min(event_time).alias("first_at"),
        F.max(event_time).alias("last_at"),
        count("*").alias("messages"),
        F.sum(length("message")).alias("total_characters"),
    )


def sessions(partial_sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Merge rows from ``aggregate_partial_sessions`` that are at most ``gap_ms`` apart into sessions.

    The window processes one row per time bucket, regardless of how many messages a producer sends.
    """
    origin_window = Window.partitionBy("origin_id").orderBy("stretch")
    is_same_session = (
        try_subtract(col("first_at"), lag("last_at").over(origin_window)) <= gap_ms
    )
    return (
        partial_sessions.withColumn(
            "starts", when(is_same_session, None).otherwise(col("first_at"))
        )
        .withColumn("session_start", F.max("starts").over(origin_window))
        .groupBy("origin_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.sum("total_characters").alias("total_characters"),
        )
    )
