"""The seven emotion labels, and expressions that derive a prediction and its confidence from logits."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, element_at, exp, lit

# Class labels, in the same order as the model's logits.
EMOTIONS = ("anger", "disgust", "fear", "joy", "neutral", "sadness", "surprise")


def top_emotion(logits: Column) -> Column:
    """Return the emotion with the largest logit. Ties resolve to the first label."""
    return element_at(
        lit(list(EMOTIONS)), array_position(logits, array_max(logits)).cast("int")
    )


def confidence(logits: Column) -> Column:
    """Return the softmax probability of the top emotion."""
    max_logit = array_max(logits)
    return 1 / sum(exp(logits[index] - max_logit) for index in range(len(EMOTIONS)))
