"""Corpus preprocessing: language filtering, near-duplicate removal, substring dedup, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All stages except the
last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidewire.llm import (
    jaccard_join,
    language_id,
    mixing,
    sentence_pieces,
    suffix_dedup,
)
from tidewire.llm.frames import temp_column_name, stored
from tidewire.llm.plans import load_tokenizer, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus and drop documents with no letters or a low language score."""
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar texts, including duplicate rows, keeping the row with the smallest id."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat 100+ bytes of earlier text, recompute ``n_chars``, and drop documents left empty."""
    return suffix_dedup.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources into shuffled shards with cycling weights 1, 2, 3 (null last), using each document up to 3 times."""
    shard_column = temp_column_name()
    return mixing.mix_sources(
        docs, mixing.cycling_weights(docs), shard_column=shard_column
    ).drop(shard_column)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids (null for null text) and flag whether they decode to the original."""
    return sentence_pieces.encode(docs, load_tokenizer(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is materialized as Parquet; only the last is retained."""

    @stored
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream_stages, (_, last_stage) = stages
        return last_stage(
            spark,
            apply_stages(docs, upstream_stages) if upstream_stages else docs,
            sf_dir,
        )

    return apply_stages(read_table(spark, sf_dir, "documents"), STAGES)
