"""Sentiment keyword suggestion using label propagation from seed words over the bipartite text-token graph."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    when,
)

from tidewire.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from tidewire.functions.text import tokens
from tidewire.operators.keys import find_hot_keys, join_large_lookup
from tidewire.workspace import (
    checkpoint,
    materialize,
    get_max_broadcast_rows,
    temporary_tables,
)

_SEED_WORDS = {"positive": POSITIVE_WORDS, "negative": NEGATIVE_WORDS}


@temporary_tables()
def spread_polarity(messages: DataFrame, num_iterations: int = 5) -> DataFrame:
    """Return ``positive`` and ``negative`` scores and the document frequency of every non-seed token.

    Each iteration averages token scores per distinct text, then text scores per token. Seed word scores stay fixed.
    Scores propagate along text-token edges, which avoids generating word pairs. Edges are encoded as two integer
    ids and partitioned by text once, so iterations don't need to reshuffle them.
    """
    distinct = messages.select("message").dropna().distinct()
    texts = materialize(
        distinct.select(
            monotonically_increasing_id().alias("text_id"),
            array_distinct(tokens(col("message"))).alias("tokens"),
        )
    )
    text_tokens = texts.select("text_id", explode("tokens").alias("token"))
    vocabulary = checkpoint(
        text_tokens.groupBy("token")
        .agg(count("*").alias("texts"))
        .withColumn("token_id", monotonically_increasing_id())
    )
    join_lookup = _choose_lookup_join(vocabulary)
    is_seed = col("token").isin(*POSITIVE_WORDS, *NEGATIVE_WORDS)
    seed_scores = {
        name: col("token").isin(*words).cast("double")
        for name, words in _SEED_WORDS.items()
    }
    means = [avg(name).alias(name) for name in _SEED_WORDS]

    edges = join_lookup(text_tokens, vocabulary, "token").select("text_id", "token_id")
    edges = edges.repartition("text_id").sortWithinPartitions("text_id").persist()
    try:
        scores = vocabulary.withColumns(seed_scores)
        for _ in range(num_iterations):
            text_means = (
                join_lookup(edges, scores.drop("token"), "token_id")
                .groupBy("text_id")
                .agg(*means)
            )
            token_means = (
                edges.join(text_means.hint("merge"), "text_id")
                .groupBy("token_id")
                .agg(*means)
            )
            clamped_scores = {
                name: when(is_seed, seed_scores[name]).otherwise(col(name))
                for name in _SEED_WORDS
            }
            scores = checkpoint(
                vocabulary.join(token_means, "token_id").withColumns(clamped_scores)
            )
    finally:
        edges.unpersist()
    return scores.where(~is_seed).drop("token_id")


def _choose_lookup_join(
    vocabulary: DataFrame,
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Choose a broadcast or skew-aware join from edges to a per-token lookup table, based on vocabulary size."""
    if vocabulary.count() <= get_max_broadcast_rows(vocabulary.sparkSession):
        return lambda edges, lookup, key: edges.join(broadcast(lookup), key)
    return partial(
        join_large_lookup, common=checkpoint(find_hot_keys(vocabulary, "texts"))
    )
