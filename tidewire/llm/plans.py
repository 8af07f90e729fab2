"""Predefined corpus jobs. Each applies one operator to full tables, stored as ``<name>.parquet`` in one directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from tidewire.llm import (
    embedding_dedup,
    importance,
    jaccard_join,
    language_id,
    mixing,
    sentence_pieces,
    suffix_dedup,
    toxicity,
    warc,
)
from tidewire.llm.jaccard_links import similar_pairs
from tidewire.llm.nearest_neighbours import nearest_neighbours
from tidewire.llm.piece_models import PieceModel
from tidewire.llm.training import is_held_out, with_label
from tidewire.llm.warc_reader import read_archives
from tidewire.workspace import new_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(model_path: str | None = None) -> sentence_pieces.UnigramTokenizer:
    """Load a tokenizer from a SentencePiece model file, defaulting to the one in ``$TOKENIZER_DIR``."""
    with open(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE), "rb"
    ) as file:
        return sentence_pieces.UnigramTokenizer(PieceModel.parse(file.read()))


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode(
        documents, load_tokenizer(model_path), verify=True
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. Training excludes the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    model = language_id.train_language_model(documents.where(~col("held_out")))
    return language_id.identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled high quality, and whether it is sampled.

    The sampling fraction equals the fraction of high-quality labels. Without labels, every document is sampled.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_df = with_label(documents.select("doc_id", "text"), labels, "quality").where(
        col("label") == 1
    )
    model = importance.fit_importance_model(documents, target_df)
    sample_fraction = labels.agg(
        coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    ).first()[0]
    return importance.resample(
        documents, model, round(sample_fraction * documents.count())
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at 0.5 (``predicted``) and its language's threshold (``flagged``).

    Labels in the 20% holdout set are not used to train the network or to fit the thresholds.
    """
    train_labels = read_table(spark, data_dir, "labels").where(
        ~is_held_out(col("doc_id"))
    )
    scored_df = toxicity.screen(read_table(spark, data_dir, "documents"), train_labels)
    held_out = is_held_out(col("doc_id")).alias("held_out")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, "threshold", "flagged"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93), its cluster, and whether it is retained."""
    return embedding_dedup.link_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest other vectors, by inner product, for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % QUERY_STRIDE == 0))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, then read them back and return the page index."""
    archive_dir = new_folder(spark, "warc")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.index_pages(read_archives(spark, archive_dir)).drop("file", "offset")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster (Jaccard similarity >= 0.8)."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.label_near_duplicates(documents).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of distinct texts with Jaccard similarity >= 0.8, to explain why documents share a cluster."""
    return similar_pairs(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of 100 or more bytes, and a digest of the deduplicated text."""
    marked_df = suffix_dedup.mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return marked_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mix_plan = mixing.plan_mix(documents, mixing.cycling_weights(documents))
    sampled_words = (col("size") * size("shards")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "shards"
    )
