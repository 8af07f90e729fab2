"""Train token weights on published labels using multinomial naive Bayes with add-one smoothing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    ln,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidewire.functions.emotions import EMOTIONS
from tidewire.functions.text import tokens
from tidewire.models.token_weights import BIAS_TOKEN
from tidewire.operators.terms import counts_by_emotion
from tidewire.workspace import materialize


def token_statistics(events: DataFrame) -> DataFrame:
    """Return the ``occurrences`` and log-probability ``weight`` of each token for each observed emotion.

    The ``BIAS_TOKEN`` rows hold the event count and the log prior.
    """
    counts = materialize(_token_counts(events))
    emotion_structs = [
        struct(
            lit(emotion).alias("emotion"),
            col(emotion).alias("occurrences"),
            weight.alias("weight"),
        )
        for emotion, weight in _log_probabilities(counts).items()
    ]
    return counts.select("token", inline(array(*emotion_structs))).dropna(
        subset=["weight"]
    )


def learn_weights(events: DataFrame) -> DataFrame:
    """Build a ``TokenWeightModel`` weight table for all observed tokens. Unseen emotions are never predicted."""
    counts = materialize(_token_counts(events))
    weights = _log_probabilities(counts)
    return counts.select(
        "token",
        *(coalesce(weights[name], lit(-math.inf)).alias(name) for name in EMOTIONS)
    )


def _token_counts(events: DataFrame) -> DataFrame:
    return counts_by_emotion(events, array_append(tokens(col("message")), BIAS_TOKEN))


def _log_probabilities(counts: DataFrame) -> dict[str, Column]:
    """Map each emotion to its weight expression over ``counts``, which is null if no event has that emotion."""
    is_bias = col("token") == BIAS_TOKEN

    def sum_by_emotion(condition: Column) -> Column:
        return struct(
            *(
                zeroifnull(F.sum(when(condition, col(name)))).alias(name)
                for name in EMOTIONS
            )
        )

    event_counts, token_totals, vocab_size = counts.agg(
        sum_by_emotion(is_bias), sum_by_emotion(~is_bias), count_if(~is_bias)
    ).first()

    def log_probability(emotion: str) -> Column:
        if not event_counts[emotion]:
            return lit(None).cast("double")
        likelihood = try_divide(
            col(emotion) + 1, lit(token_totals[emotion] + vocab_size)
        )
        return ln(when(is_bias, col(emotion) / sum(event_counts)).otherwise(likelihood))

    return {emotion: log_probability(emotion) for emotion in EMOTIONS}
