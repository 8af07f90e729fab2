"""The emotion model interface used by jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewire.functions.emotions import top_emotion

# Maximum number of tokens per message read by the pretrained models.
CONTEXT_TOKENS = 512


class EmotionModel(ABC):
    """Scores a ``message`` column. Streaming jobs call it per micro-batch, so any batch operation is supported."""

    @abstractmethod
    def with_logits(self, messages: DataFrame) -> DataFrame:
        """Add a ``logits`` array column with one score per emotion."""

    def label(self, messages: DataFrame, output_col: str = "emotion") -> DataFrame:
        """Add each message's most likely emotion as ``output_col``."""
        return (
            self.with_logits(messages)
            .withColumn(output_col, top_emotion(col("logits")))
            .drop("logits")
        )
