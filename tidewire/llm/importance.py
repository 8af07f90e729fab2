"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
)

from tidewire.llm.arrays import mix, segment_ids
from tidewire.llm.frames import (
    add_columns,
    slice_by_size,
    stored,
    aggregate_bucket_counts,
    deterministic_uniform,
)
from tidewire.llm.words import Words, followed_by
from tidewire.operators.sequences import number_rows
from tidewire.workspace import materialize


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket of unigrams and bigrams."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        unigrams, bigrams, lengths = hash_ngrams(texts, len(self.log_ratios))
        return np.bincount(
            segment_ids(lengths),
            self.log_ratios[unigrams] + self.log_ratios[bigrams],
            len(texts),
        )


def fit_importance_model(
    raw: DataFrame,
    target: DataFrame,
    num_buckets: int = 1 << 14,
    prior_per_bucket: float = 10.0,
) -> ImportanceModel:
    """Fit a hashed bag-of-n-grams model to the ``text`` column of each DataFrame.

    The target distribution is smoothed towards the raw one, using ``prior_per_bucket * num_buckets`` pseudocounts
    in total. A small target therefore gives less extreme weights, and an empty one gives uniform weights.
    """

    def count_ngrams(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for chunk in slice_by_size(batch["text"]):
            unigrams, bigrams, _ = hash_ngrams(batch["text"][chunk], num_buckets)
            totals += np.bincount(unigrams, minlength=num_buckets) + np.bincount(
                bigrams, minlength=num_buckets
            )

    raw_counts, target_counts = (
        aggregate_bucket_counts(
            df.select(make_valid_utf8("text").alias("text")), count_ngrams, num_buckets
        )
        for df in (raw, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    prior = prior_per_bucket * num_buckets
    return ImportanceModel(
        np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))
    )


def add_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add or replace ``log_weight``, the log-likelihood ratio of ``text`` under the target versus the raw model."""
    return add_columns(
        documents,
        lambda texts: [model.log_weights(texts)],
        "log_weight double",
        make_valid_utf8("text"),
    )


@stored
def resample(
    documents: DataFrame, model: ImportanceModel, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement, with probability proportional to importance weight.

    Adds Gumbel noise to the log weights and selects the top rows (Gumbel top-k). Ranking uses a range-partitioned
    sort, so the sample may be most of the corpus. Returns ``doc_id``, ``log_weight``, ``draw_rank`` and ``selected``
    for every row; other columns are ignored. Text that is null or has no words gets log weight 0. The noise is
    derived from the seed, id and text, so results are reproducible. Null ids are allowed. Duplicate rows tie and
    get consecutive ranks. If there are fewer than ``sample_size`` rows, all are selected.
    """
    weighted = add_importance_weights(documents.select("doc_id", "text"), model)
    gumbel_noise = -log(-log(deterministic_uniform(lit(seed), "doc_id", "text")))
    scored = weighted.select(
        "doc_id", "log_weight", (col("log_weight") + gumbel_noise).alias("key")
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    ranked = number_rows(scored, [desc("key"), col("doc_id"), col("row")], "draw_rank")
    return ranked.select(
        "doc_id",
        "log_weight",
        "draw_rank",
        (col("draw_rank") <= sample_size).alias("selected"),
    )


def hash_ngrams(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unigram buckets, bigram buckets (each word with its predecessor) and the word count of each text."""
    words = Words.and_punctuation(texts)
    hashes = words.hashes()
    prev_hashes = np.concatenate([np.ones(1, np.uint64), hashes])
    prev_hashes[words.offsets] = 1

    def to_buckets(values: np.ndarray) -> np.ndarray:
        return ((mix(values) >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)

    return (
        to_buckets(hashes),
        to_buckets(followed_by(prev_hashes[:-1], hashes)),
        np.diff(words.offsets),
    )
