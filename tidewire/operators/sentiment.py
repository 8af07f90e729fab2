"""Sentiment scoring for topic records and sentiment reports for stored messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    try_variant_get,
    unix_millis,
    when,
)

from tidewire.functions.binding import bind
from tidewire.functions.json_values import json_type, parse_json_value
from tidewire.functions.sentiment import (
    ERROR,
    NEGATIVE,
    NEGATIVE_WORDS,
    POSITIVE,
    POSITIVE_WORDS,
    sentiment,
    sentiment_counts,
)
from tidewire.functions.text import strip_punctuation, find_keyword_tokens
from tidewire.functions.times import (
    fixed_or_current_timestamp,
    from_epoch_ms,
    utc_date,
    to_utc_ntz,
)
from tidewire.operators.decode import decode_strict
from tidewire.operators.sequences import KeyOrder, total
from tidewire.sources.schemas import MESSAGE_SCHEMA, select_fields
from tidewire.workspace import materialize

# Placeholder message for records with a null payload.
_NULL_PAYLOAD_TEXT = "None"


def processing_time_columns(clock: datetime | None) -> list[Column]:
    """Return the processing time as ``timestamp`` (epoch milliseconds) and ``processed_at`` (UTC string)."""
    now = fixed_or_current_timestamp(clock)
    return [
        unix_millis(now).alias("timestamp"),
        date_format(to_utc_ntz(now), "yyyy-MM-dd HH:mm:ss").alias("processed_at"),
    ]


def sentiment_results(records: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Return one sentiment result per record, including records with invalid payloads.

    Scores the ``message`` field of a JSON object, falling back to the whole payload if it is not JSON or lacks
    that field. Null payloads, non-object JSON and non-string messages are labelled Error.
    """
    text = col("payload_text")

    def is_unusable(value: Column) -> Column:
        return (json_type(value) != "object") | try_variant_get(
            value, "$.message", "variant"
        ).isNotNull()

    # Only the few payloads without a string message are parsed a second time to classify them.
    messages = decode_strict(
        records, select_fields(MESSAGE_SCHEMA, "message"), keep=["payload_text"]
    ).select(
        coalesce("message", text, lit(_NULL_PAYLOAD_TEXT)).alias("message"),
        when(
            col("message").isNull(),
            text.isNull() | bind(parse_json_value(text), is_unusable),
        ).alias("unusable"),
    )
    label = when(col("unusable"), ERROR).otherwise(sentiment(col("message")))
    return messages.select(
        "message", label.alias("sentiment"), *processing_time_columns(clock)
    )


def with_sentiment(messages: DataFrame) -> DataFrame:
    """Add a ``sentiment`` column computed from ``message``."""
    return messages.withColumn("sentiment", sentiment(col("message")))


def sentiment_distribution(labelled: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's row count per ``sentiment`` label, unscored row count and net sentiment."""
    label = col("sentiment")
    counts = labelled.groupBy(*keys).agg(
        *sentiment_counts(label), count_if(label.isNull()).alias("unscored")
    )
    positive, negative, neutral = map(col, ("positive", "negative", "neutral"))
    return counts.withColumn(
        "net_sentiment", try_divide(positive - negative, positive + negative + neutral)
    )


def daily_sentiment_distribution(messages: DataFrame) -> DataFrame:
    """Compute the ``sentiment_distribution`` per producer and UTC day."""
    event_day = utc_date(from_epoch_ms(col("created_at"))).alias("event_day")
    return sentiment_distribution(with_sentiment(messages), "origin_id", event_day)


def keyword_report(messages: DataFrame) -> DataFrame:
    """Count the matched, mixed and missed messages for each keyword.

    A matched message is mixed if it also matches a keyword of the opposite polarity. A message is missed if it
    contains the keyword only with punctuation attached.
    """
    keywords = [*POSITIVE_WORDS, *NEGATIVE_WORDS]

    def classify_hits(hits: Column) -> Column:
        is_mixed = arrays_overlap(hits, lit([*POSITIVE_WORDS])) & arrays_overlap(
            hits, lit([*NEGATIVE_WORDS])
        )
        return transform(
            array_distinct(transform(hits, strip_punctuation)),
            lambda word: struct(
                word.alias("keyword"),
                array_contains(hits, word).alias("matches"),
                is_mixed.alias("both_lists"),
            ),
        )

    keyword_hits = messages.select(
        inline(bind(find_keyword_tokens(col("message"), keywords), classify_hits))
    )
    all_keywords = messages.sparkSession.range(1).select(
        explode(lit(keywords)).alias("keyword")
    )
    polarity = when(col("keyword").isin(*POSITIVE_WORDS), POSITIVE).otherwise(NEGATIVE)
    return (
        keyword_hits.unionByName(all_keywords, allowMissingColumns=True)
        .groupBy("keyword", polarity.alias("polarity"))
        .agg(
            count_if(col("matches")).alias("matched"),
            count_if(col("matches") & col("both_lists")).alias("mixed"),
            count_if(~col("matches")).alias("missed"),
        )
    )


def find_negative_streaks(messages: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each producer's streaks of at least ``min_length`` consecutive negative messages.

    Incomplete and duplicate rows are dropped first.
    """
    by_time = KeyOrder(["origin_id"], ["created_at", "event_id", "message"])
    deduplicated = messages.select(*by_time.keys, *by_time.order).dropna().distinct()
    flagged = materialize(
        deduplicated.withColumn("negative", sentiment(col("message")) == NEGATIVE)
    )

    # Gaps and islands: messages in the same streak share a count of preceding non-negative messages.
    runs = by_time.look_back(
        by_time.split(flagged), run=total((~col("negative")).cast("int"))
    )
    streaks = (
        runs.where("negative")
        .groupBy("origin_id", "run")
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("messages"),
        )
        .where(col("messages") >= min_length)
    )
    by_run = KeyOrder(["origin_id"], ["run"])
    numbered = by_run.look_back(
        by_run.split(materialize(streaks)), earlier=total(lit(1))
    )
    return numbered.select(
        "origin_id",
        (col("earlier") + 1).alias("streak_no"),
        "first_at",
        "last_at",
        "messages",
    )


def count_sentiment_transitions(changes: DataFrame) -> DataFrame:
    """Count message text updates by their sentiment before and after the change."""
    before = col("before.message")
    after = col("after.message")
    return (
        changes.where((col("action") == "update") & (before != after))
        .groupBy(
            sentiment(before).alias("before_sentiment"),
            sentiment(after).alias("after_sentiment"),
        )
        .agg(count("*").alias("edits"), count_distinct("event_id").alias("events"))
    )
