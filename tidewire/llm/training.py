"""Sampling of labelled texts for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, octet_length

from tidewire.llm.frames import Columns, add_columns, deterministic_uniform
from tidewire.workspace import broadcast_if_small, materialize, temporary_tables


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample, split evenly across labels. Each label gets at least one full text."""

    rows: int
    text_bytes: int


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of documents in the test split. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def with_label(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner-join documents to their non-null ``label_col`` as ``label``, taking the maximum per ``doc_id``."""
    doc_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    return documents.drop("label").join(broadcast_if_small(doc_labels), "doc_id")


def collect_sample(
    examples: DataFrame,
    limits: SampleLimits,
    featurize: Callable[..., Columns],
    schema: str,
) -> pa.Table:
    """Collect ``label`` and features for a sample of distinct, untruncated texts within ``limits``, in random order.

    Sampling uses only sizes and hashes, so only the sampled texts are shuffled. The result is independent of
    partitioning. Each row is a zero-copy slice of the collected table, so the sample is held in memory only once.
    """
    with temporary_tables():
        sample = add_columns(
            _sample_examples(examples, limits), featurize, schema, col("text")
        )
        # Rehash before sorting: sampled draws are lower for larger classes, which would otherwise come first.
        collected = (
            sample.withColumn("draw", deterministic_uniform("draw"))
            .drop("text")
            .toArrow()
        )
    sorted_rows = [
        collected.slice(row, 1)
        for row in pc.sort_indices(collected["draw"]).to_pylist()
    ]
    return pa.concat_tables(sorted_rows or [collected])


def _sample_examples(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    examples = (
        examples.select("text", "label")
        .dropna()
        .withColumn("draw", deterministic_uniform("text", "label"))
    )
    sizes = materialize(
        examples.select("label", "draw", octet_length("text").alias("bytes")).distinct()
    )
    counts = materialize(sizes.groupBy("label").count())
    num_labels = max(counts.count(), 1)
    max_rows = max(limits.rows // num_labels, 1)
    max_bytes = max(limits.text_bytes // num_labels, 1)

    # Prefilter so the window never processes all rows of a large class. The draws needed lie well below this cutoff.
    candidates = sizes.join(counts, "label").where(
        col("draw") * col("count") < 2 * max_rows + 50
    )
    window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (count("*").over(window) <= max_rows) & (
        F.sum("bytes").over(window) - col("bytes") < max_bytes
    )
    sampled_draws = (
        candidates.withColumn("fits", within_limits).where("fits").select("draw")
    )
    return examples.join(
        broadcast_if_small(sampled_draws), "draw", "left_semi"
    ).distinct()
