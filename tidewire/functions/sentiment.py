"""Keyword-based sentiment classification."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, lower, when

from tidewire.functions.binding import bind
from tidewire.functions.text import has_token

# Keywords that determine a message's polarity.
POSITIVE_WORDS = ("happy", "joyful", "love", "good", "great", "excellent")
NEGATIVE_WORDS = ("sad", "angry", "hate", "bad", "terrible", "awful")

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
ERROR = "Error"


def sentiment(text: Column) -> Column:
    """Classify ``text`` as Negative, Positive or Neutral by keyword. Negative keywords take precedence.

    Only whole tokens match, so ``good.`` is Neutral and ``not good`` is Positive. Null input returns null.
    """
    return bind(
        lower(text),
        lambda lowercase_text: (
            when(has_token(lowercase_text, NEGATIVE_WORDS), NEGATIVE)
            .when(has_token(lowercase_text, POSITIVE_WORDS), POSITIVE)
            .when(lowercase_text.isNotNull(), NEUTRAL)
        ),
    )


def sentiment_counts(label: Column) -> list[Column]:
    """Return ``positive``, ``negative`` and ``neutral`` aggregates that count the rows with each ``label``."""
    return [
        count_if(label == name).alias(name.lower())
        for name in (POSITIVE, NEGATIVE, NEUTRAL)
    ]
