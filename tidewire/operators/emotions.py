"""Reports on emotion labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, try_divide, when

from tidewire.functions.sentiment import sentiment
from tidewire.operators.keys import share_of_key_total
from tidewire.operators.sequences import KeyOrder, latest
from tidewire.workspace import materialize


def emotion_counts(results: DataFrame) -> DataFrame:
    """Return the row count per ``emotion`` and the overall total, sorted by label."""
    counts = results.groupBy("emotion").agg(count("*").alias("messages"))
    total_messages = counts.agg(F.sum("messages")).scalar()
    return counts.withColumn("total_messages", total_messages).orderBy(
        asc_nulls_last("emotion")
    )


def sentiment_crosstab(events: DataFrame) -> DataFrame:
    """Return the distribution of keyword-based sentiment within each emotion."""
    grouped = events.groupBy("emotion", sentiment(col("message")).alias("sentiment"))
    return grouped.agg(count("*").alias("events")).withColumn(
        "share", share_of_key_total("events", "emotion")
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute emotion transition counts and probabilities between consecutive events from the same producer."""
    by_time = KeyOrder(["origin_id"], ["created_at", "event_id"])
    split_events = by_time.split(
        materialize(events.select(*by_time.keys, *by_time.order, "emotion"))
    )
    return (
        by_time.look_back(split_events, from_emotion=latest(col("emotion")))
        .dropna(subset=["from_emotion"])
        .groupBy("from_emotion", col("emotion").alias("to_emotion"))
        .agg(count("*").alias("transitions"))
        .withColumn("probability", share_of_key_total("transitions", "from_emotion"))
    )


def confusion(predictions: DataFrame) -> DataFrame:
    """Build the confusion matrix of ``published`` and ``predicted``, with each cell's share of each label's total."""
    pair_counts = predictions.groupBy("published", "predicted").agg(
        count("*").alias("events")
    )
    return pair_counts.withColumns(
        {
            f"share_of_{side}": share_of_key_total("events", side)
            for side in ("published", "predicted")
        }
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-emotion precision and recall, and overall accuracy, of ``predicted`` against ``published``."""
    pair_counts = predictions.groupBy("published", "predicted").agg(
        count("*").alias("events")
    )
    pair_counts = pair_counts.withColumn(
        "correct",
        when(col("published") == col("predicted"), col("events")).otherwise(0),
    )
    unpivoted = pair_counts.unpivot(
        ["events", "correct"], ["published", "predicted"], "side", "emotion"
    )

    def sum_for_side(column: str, side: str):
        return F.sum(when(col("side") == side, col(column)).otherwise(0))

    per_emotion = unpivoted.groupBy("emotion").agg(
        sum_for_side("events", "published").alias("events"),
        try_divide(
            sum_for_side("correct", "predicted"), sum_for_side("events", "predicted")
        ).alias("precision"),
        try_divide(
            sum_for_side("correct", "published"), sum_for_side("events", "published")
        ).alias("recall"),
    )
    return per_emotion.withColumn(
        "accuracy", pair_counts.agg(F.sum("correct") / F.sum("events")).scalar()
    )
