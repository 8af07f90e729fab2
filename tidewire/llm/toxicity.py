"""Toxicity scoring with per-language threshold calibration."""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from tidewire.llm.arrays import to_list_array, flatten_lists
from tidewire.llm.frames import (
    Columns,
    add_columns,
    temp_column_name,
    stored,
    deterministic_uniform,
)
from tidewire.llm.text_cnn import (
    ROWS_PER_WORD,
    CnnSettings,
    TextCnn,
    compute_embedding_indices,
)
from tidewire.llm.training import SampleLimits, collect_sample, with_label
from tidewire.workspace import broadcast_if_small, materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 1000


@stored
def screen(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (doc_id, toxic), score all ``documents`` and flag them using per-language thresholds.

    Returns ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every row, including duplicates. Other
    columns are ignored. Rows with a null id are unlabelled, and a null ``lang`` is treated as a separate language.
    """
    model = train_toxicity_model(
        with_label(documents.select("doc_id", "text"), labels, "toxic")
    )
    scored = materialize(
        score_toxicity(documents.select("doc_id", "lang", "text"), model).drop("text")
    )
    return flag_by_language(
        scored, calibrate_thresholds(with_label(scored, labels, "toxic"))
    )


def train_toxicity_model(
    examples: DataFrame,
    limits: SampleLimits = SampleLimits(rows=6000, text_bytes=20 << 20),
    holdout_fraction: float = 0.1,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the CNN on a sample of distinct (``text``, ``label``) rows within ``limits``. Label 1 means toxic.

    At least ``holdout_fraction`` of the texts are held out, even for small inputs, so that calibration includes
    unseen texts. Rows containing nulls are skipped. With no training rows, the model gives every text a low score.
    """
    examples = examples.select(
        make_valid_utf8("text"), (col("label") == 1).cast("int")
    ).toDF("text", "label")

    def featurize(texts: pa.Array) -> Columns:
        indices, offsets = compute_embedding_indices(texts)
        return [to_list_array(indices.ravel(), offsets * ROWS_PER_WORD)]

    sample = collect_sample(
        examples.where(deterministic_uniform("text") >= holdout_fraction),
        limits,
        featurize,
        "rows array<int>",
    )
    indices, offsets = flatten_lists(sample["rows"].combine_chunks())
    model = TextCnn(settings)
    texts = [
        indices[start:end].reshape(-1, ROWS_PER_WORD)
        for start, end in pairwise(offsets)
    ]
    model.fit(texts, sample["label"].to_numpy())
    return model


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is toxic. No other column is read.

    Null text is scored as empty text, using only the model's biases. Duplicate rows are kept and get the same score.
    """

    def score_batch(texts: pa.Array) -> Columns:
        indices, offsets = compute_embedding_indices(texts)
        return [[model.score(indices[start:end]) for start, end in pairwise(offsets)]]

    return add_columns(documents, score_batch, "score double", make_valid_utf8("text"))


def calibrate_thresholds(scored: DataFrame, min_examples: int = 5) -> DataFrame:
    """Return the ``score`` threshold that maximises F1 against ``label`` for each ``lang``, including null.

    All scored, labelled rows are used. Each ``threshold`` is a multiple of 0.001, with ties broken by proximity to
    0.5. Languages with fewer than ``min_examples`` rows of either class are omitted.
    """
    step = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    counts = scored.dropna(subset=["score", "label"]).groupBy("lang", step)
    counts = counts.agg(
        count_if(col("label") == 1).alias("toxic"), count("*").alias("rows")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("step"))
    total_toxic = F.sum("toxic").over(lang_window)
    default_step = lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    # Any threshold above the next lower score flags the same rows.
    min_equivalent_step = lead("step", default=-1).over(desc_window) + 1
    candidates = counts.select(
        "lang",
        (
            least("step", greatest(min_equivalent_step, default_step))
            / _THRESHOLD_STEPS
        ).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + total_toxic)
        ).alias("f1"),
        least(total_toxic, F.sum("rows").over(lang_window) - total_toxic).alias(
            "examples"
        ),
    )
    ranking_key = struct(
        "f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible = candidates.where(col("examples") >= min_examples)
    return eligible.groupBy("lang").agg(
        max_by("threshold", ranking_key).alias("threshold")
    )


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace ``threshold`` and ``flagged``, using the threshold for each row's ``lang`` (default 0.5)."""
    lang_col = temp_column_name()
    threshold_col = temp_column_name()
    thresholds = broadcast_if_small(
        thresholds.select("lang", "threshold").toDF(lang_col, threshold_col)
    )
    threshold = coalesce(threshold_col, lit(DEFAULT_THRESHOLD))
    joined = scored.join(thresholds, col("lang").eqNullSafe(col(lang_col)), "left")
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    ).drop(lang_col, threshold_col)
