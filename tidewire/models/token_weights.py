"""A linear emotion model defined by a table of per-token weights."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    size,
)
from pyspark.sql.types import IntegralType

from tidewire.functions.emotions import EMOTIONS, confidence, top_emotion
from tidewire.functions.text import tokens
from tidewire.models.emotion_model import CONTEXT_TOKENS, EmotionModel
from tidewire.operators.keys import find_hot_keys, join_large_lookup
from tidewire.workspace import checkpoint, materialize, get_max_broadcast_rows

BIAS_TOKEN = ""

_SAMPLE_FRACTION = 0.01


class TokenWeightModel(EmotionModel):
    """Scores a message by summing its token weights and adding the ``BIAS_TOKEN`` weights once.

    ``weights`` has a unique ``token`` key and one column per emotion. The model reads the first ``context`` tokens,
    or all of them if it is ``None``. A table within the broadcast limit is broadcast to avoid a shuffle; a larger
    one is joined. ``outputs`` names the columns that are summed to produce the logits.
    """

    def __init__(
        self,
        weights: DataFrame,
        context: int | None = CONTEXT_TOKENS,
        outputs: Sequence[str] = EMOTIONS,
    ):
        spark = weights.sparkSession
        all_integral = all(
            isinstance(weights.schema[name].dataType, IntegralType) for name in outputs
        )
        dtype = "bigint" if all_integral else "double"
        self._context = context
        self._outputs = outputs
        self._weights = weights.select(
            "token", *(col(name).cast(dtype) for name in outputs)
        )
        self._score = None
        if self._weights.count() <= get_max_broadcast_rows(spark):
            self._score = _make_scorer(
                spark.sparkContext.broadcast(self._weights.toArrow()), context, dtype
            )

    def with_logits(self, messages: DataFrame) -> DataFrame:
        if self._score:
            return messages.withColumn("logits", self._score(lower("message")))
        return self._joined_logits(messages)

    def explain(self, messages: DataFrame) -> DataFrame:
        """Add ``emotion``, ``logits``, ``confidence`` and a ``truncated`` flag for texts over the context length."""
        truncated = lit(False)
        if self._context is not None:
            may_exceed_context = octet_length("message") > 2 * self._context
            truncated = may_exceed_context & (
                size(tokens(col("message"))) > self._context
            )
        return self.with_logits(messages).select(
            *messages.columns,
            top_emotion(col("logits")).alias("emotion"),
            "logits",
            confidence(col("logits")).alias("confidence"),
            truncated.alias("truncated"),
        )

    def _joined_logits(self, messages: DataFrame) -> DataFrame:
        """Compute logits with a join. Hot keys are found by sampling, which affects skew but not the result."""
        indexed = materialize(
            messages.withColumn("_row", monotonically_increasing_id())
        )
        input_tokens = coalesce(tokens(col("message")), array())
        if self._context is not None:
            input_tokens = F.slice(input_tokens, 1, self._context)
        exploded = indexed.select(
            "_row", explode(array_append(input_tokens, BIAS_TOKEN)).alias("token")
        )
        counts = checkpoint(
            exploded.sample(_SAMPLE_FRACTION, seed=0).groupBy("token").count()
        )
        weighted = join_large_lookup(
            exploded, self._weights, "token", checkpoint(find_hot_keys(counts, "count"))
        )
        sums = weighted.groupBy("_row").agg(
            array(*map(F.sum, self._outputs)).alias("logits")
        )
        zeros = array_repeat(lit(0), len(self._outputs))
        return (
            indexed.join(sums, "_row", "left")
            .withColumn("logits", coalesce("logits", zeros))
            .drop("_row")
        )


def _make_scorer(
    broadcast_weights: Broadcast, context: int | None, dtype: str
) -> Callable[[Column], Column]:
    """Build a vectorized UDF that maps lower-cased text to logits."""

    @arrow_udf(f"array<{dtype}>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = broadcast_weights.value["token"].combine_chunks()
        weights = np.column_stack(
            [column.to_numpy() for column in broadcast_weights.value.columns[1:]]
        )
        bias = weights[
            pc.equal(vocabulary, BIAS_TOKEN).to_numpy(zero_copy_only=False)
        ].sum(axis=0)
        for texts in batches:
            text_indices, vocab_indices = _lookup_tokens(texts, vocabulary, context)
            sums = [
                np.bincount(text_indices, column[vocab_indices], len(texts))
                for column in weights.T
            ]
            logits = np.column_stack(sums).astype(weights.dtype) + bias
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * weights.shape[1], logits.ravel()
            )

    return score


def _lookup_tokens(
    texts: pa.Array, vocabulary: pa.Array, context: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary index of each in-vocabulary token within the context length."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts.fill_null("")))
    flat_tokens = token_lists.flatten()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    vocab_indices = (
        pc.index_in(flat_tokens, value_set=vocabulary).fill_null(-1).to_numpy()
    )
    is_valid = (vocab_indices >= 0) & (pc.binary_length(flat_tokens).to_numpy() > 0)
    if context is not None:
        is_valid &= (
            np.arange(len(flat_tokens)) - token_lists.offsets.to_numpy()[text_indices]
            < context
        )
    return text_indices[is_valid], vocab_indices[is_valid]
