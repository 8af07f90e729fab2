"""Token frequencies in messages: overall, by hour and by emotion."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lit,
    posexplode,
    unix_millis,
    when,
)

from tidewire.functions.emotions import EMOTIONS
from tidewire.functions.text import (
    is_blank,
    split_sentences,
    tokens,
    tokenize_with_punctuation,
)
from tidewire.functions.times import UNIT_MS, floor_to, from_epoch_ms
from tidewire.operators.keys import task_group, top_per_key

# The error of a frequent-items sketch that tracks k items is bounded by this factor times N / k.
_SKETCH_ERROR_FACTOR = 3.5


def tokenize_sentences(
    documents: DataFrame, keep: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Split each document into one row per sentence, numbered from 1, with its word and punctuation tokens."""
    # Sentences end in punctuation, so only the last segment can be blank and dropping it leaves no numbering gap.
    sentences = documents.select(
        *keep, posexplode(split_sentences(col(text_col))).alias("position", "sentence")
    )
    return sentences.where(~is_blank(col("sentence"))).select(
        *keep,
        (col("position") + 1).alias("sentence_no"),
        tokenize_with_punctuation(col("sentence")).alias("tokens")
    )


def counts_by_emotion(events: DataFrame, terms: Column) -> DataFrame:
    """Return one row per ``token`` in the ``terms`` array, with a count column for each emotion."""
    return (
        events.select("emotion", explode(terms).alias("token"))
        .groupBy("token")
        .agg(
            *(
                count_if(col("emotion") == emotion).alias(emotion)
                for emotion in EMOTIONS
            )
        )
    )


def top_terms_by_emotion(
    events: DataFrame, top_n: int = 20, smoothing: int = 10
) -> DataFrame:
    """Return the top tokens per emotion, ranked by the fraction of each token's events that have that emotion.

    ``smoothing`` is added to the denominator to down-weight rare tokens.
    """
    scored = (
        counts_by_emotion(events, array_distinct(tokens(col("message"))))
        .withColumn("all_events", sum(map(col, EMOTIONS)))
        .unpivot(["token", "all_events"], list(EMOTIONS), "emotion", "events")
        .where(col("events") > 0)
        .withColumn("score", col("events") / (col("all_events") + smoothing))
    )
    top_terms = top_per_key(scored, ["emotion"], [desc("score"), "token"], top_n)
    return top_terms.select(
        "emotion", "place", "token", "events", "all_events", "score"
    )


def trending_terms(
    messages: DataFrame, top_n: int = 10, smoothing: int = 5
) -> DataFrame:
    """Return the top tokens per hour, ranked by hour-over-hour growth in message count."""
    hourly = (
        messages.select(
            "message",
            floor_to(from_epoch_ms(col("created_at")), "hour").alias("hour_start"),
        )
        .dropna()
        .select(
            "hour_start", explode(array_distinct(tokens(col("message")))).alias("token")
        )
        .groupBy("hour_start", "token")
        .agg(count("*").alias("messages"))
    )
    # Each token has at most one row per hour here, so frequent tokens don't skew the window.
    by_hour = Window.partitionBy("token").orderBy("hour_start")
    is_consecutive = (
        unix_millis("hour_start") - unix_millis(lag("hour_start").over(by_hour))
        == UNIT_MS["hour"]
    )
    trending = (
        hourly.withColumn(
            "previous_messages",
            when(is_consecutive, lag("messages").over(by_hour)).otherwise(0),
        )
        .where(col("messages") > col("previous_messages"))
        .withColumn(
            "growth",
            (col("messages") + smoothing) / (col("previous_messages") + smoothing),
        )
    )
    top_terms = top_per_key(trending, ["hour_start"], [desc("growth"), "token"], top_n)
    return top_terms.select(
        "hour_start", "place", "token", "messages", "previous_messages", "growth"
    )


def frequent_tokens(
    messages: DataFrame, min_share: float = 0.0015, max_error: float = 0.0004
) -> DataFrame:
    """Return the tokens estimated to make up at least ``min_share`` of all token occurrences.

    ``max_error`` bounds each estimate's error as a fraction of all occurrences. Each task builds one fixed-size
    sketch, so the long tail of rare tokens is never shuffled.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and below min_share")
    max_items_tracked = lit(math.ceil(_SKETCH_ERROR_FACTOR / max_error))
    num_candidates = lit(math.ceil(1 / (min_share - max_error)))
    merged = (
        messages.select(explode(tokens(col("message"))).alias("token"))
        .groupBy(task_group())
        .agg(
            call_function(
                "approx_top_k_accumulate", col("token"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("total"),
        )
        # Group by a constant so input without tokens yields no row. Spark can't combine an empty set of sketches.
        .groupBy(lit("all"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("total").alias("total"),
        )
    )
    return (
        merged.select(
            "total",
            inline(
                call_function("approx_top_k_estimate", col("sketch"), num_candidates)
            ),
        )
        .where(col("count") >= min_share * col("total"))
        .select(col("item").alias("token"), col("count").alias("occurrences"))
    )
