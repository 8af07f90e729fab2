"""Topic modelling by spectral co-clustering of messages and words (Dhillon, 2001).

Words from the same subject co-occur in messages, so they are close in the leading singular vectors of the
document-term matrix. Each word has a low-dimensional embedding in a table, which is multiplied by blocks of that
matrix for a few iterations. Only small square matrices and the subject centroids are collected to the driver. On
short texts this needs far fewer passes than LDA and is not sensitive to initialization.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tidewire.functions.sentiment import (
    NEGATIVE,
    NEGATIVE_WORDS,
    NEUTRAL,
    POSITIVE,
    POSITIVE_WORDS,
    sentiment_counts,
)
from tidewire.functions.text import distinct_words
from tidewire.models.text_blocks import Block, TextBlocks, split_into_blocks
from tidewire.operators.keys import top_per_key
from tidewire.workspace import materialize, materialize_result

_NUM_TOP_TERMS = 5
_VECTORS_PER_SUBJECT = 3
_KMEANS_ITERATIONS = 20
_TINY = np.finfo(float).tiny
_ROUNDING_TOLERANCE = 1e-28

# Added to each word's document frequency, so that a few rare words that only occur together don't form a subject.
_DAMPING = 5

# A sentiment word shifts the sentiment distribution by more than this total variation distance, and is significant
# in a chi-square test at the 1% level.
_SENTIMENT_SHIFT_THRESHOLD = 0.15
_SENTIMENT_CHI_SQUARE_THRESHOLD = 9.21


@dataclass(frozen=True)
class SubjectModel:
    """A fitted topic model. ``words`` holds each ``word`` with its ``count``, ``subject`` and association ``strength``.

    ``telling`` flags keywords: words strong enough to identify their subject. Subjects are numbered from 1 in
    descending order of size.
    """

    words: DataFrame

    def terms(self) -> list[str]:
        """Return the most frequent keywords of each subject."""
        top_terms = top_per_key(
            self.words.where("telling"),
            ["subject"],
            [desc("count"), "word"],
            _NUM_TOP_TERMS,
        )
        sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
        return [
            terms
            for _, terms in sorted(
                top_terms.groupBy("subject")
                .agg(array_join(sorted_terms, " "))
                .collect()
            )
        ]

    def assign(self, messages: DataFrame) -> DataFrame:
        """Add ``subject``, ``subject_terms`` and ``clear`` columns to ``messages``.

        ``clear`` is true if the message contains a keyword. Otherwise the subject is chosen from its weaker words,
        falling back to the largest subject if it has none.
        """
        indexed = materialize(
            messages.withColumn("_row", monotonically_increasing_id())
        )
        blocks = split_into_blocks(
            indexed.select("_row", distinct_words(col("message")).alias("words"))
        )
        assignments = blocks.map_with(
            self.words.drop("count"),
            _assign_subjects,
            "_row bigint, _subject int, _clear boolean",
        )
        subject = coalesce("_subject", lit(1))
        return indexed.join(assignments, "_row", "left").select(
            *messages.columns,
            subject.alias("subject"),
            coalesce(get(lit(["", *self.terms()]), subject), lit("")).alias(
                "subject_terms"
            ),
            coalesce("_clear", lit(False)).alias("clear"),
        )


def discover_subjects(
    messages: DataFrame, count: int = 8, passes: int = 5
) -> SubjectModel:
    """Fit a model with up to ``count`` subjects, excluding sentiment words.

    Messages with the same words are deduplicated, so that a repeated phrase can't become a subject.
    """
    if count < 2 or passes < 1:
        raise ValueError("At least two subjects and one pass are needed")

    def fit() -> DataFrame:
        texts = materialize(
            messages.select(distinct_words(col("message")).alias("words")).distinct()
        )
        words = materialize(_build_vocabulary(texts))
        return _cluster_words(
            materialize(
                _compute_word_embeddings(split_into_blocks(texts), words, count, passes)
            ),
            count,
        )

    return SubjectModel(materialize_result(fit))


def _assign_subjects(block: Block) -> list:
    """Return each text's row ID, best subject and whether it contains a keyword.

    Subjects are ranked by keyword strength. Ties are broken by total word strength, then by lowest subject number.
    """
    subjects, strength, is_keyword = (
        block.words[name].to_numpy() for name in ("subject", "strength", "telling")
    )
    best_subject = np.ones(len(block.texts), np.int32)
    best_keyword_score, best_total = np.zeros((2, len(block.texts)))
    for subject in np.unique(subjects):
        weights = np.where(subjects == subject, strength, 0)
        keyword_score = block.sum_by_text(weights * is_keyword)
        total = block.sum_by_text(weights)
        is_better = (keyword_score > best_keyword_score) | (
            (keyword_score == best_keyword_score) & (total > best_total)
        )
        (
            best_subject[is_better],
            best_keyword_score[is_better],
            best_total[is_better],
        ) = (subject, keyword_score[is_better], total[is_better])
    return [block.texts["_row"], best_subject, best_keyword_score > 0]


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its document frequency as ``count``, excluding sentiment words.

    A word is excluded if the sentiment distribution of its texts differs from the overall distribution by a large
    and statistically significant amount.
    """
    has_negative = arrays_overlap("words", lit(list(NEGATIVE_WORDS)))
    has_positive = arrays_overlap("words", lit(list(POSITIVE_WORDS)))
    words = materialize(
        texts.withColumn(
            "mood",
            when(has_negative, NEGATIVE)
            .when(has_positive, POSITIVE)
            .otherwise(NEUTRAL),
        )
        .select("mood", explode("words").alias("word"))
        .where(~col("word").isin(*POSITIVE_WORDS, *NEGATIVE_WORDS))
        .groupBy("word")
        .agg(F.count("*").alias("count"), *sentiment_counts(col("mood")))
    )
    sentiment_cols = words.columns[2:]
    shares = words.agg(
        *(F.sum(name) / F.sum("count") for name in sentiment_cols)
    ).first()
    deltas = [
        (col(name) / col("count") - share, share)
        for name, share in zip(sentiment_cols, shares)
        if share
    ]
    shift = sum((F.abs(delta) / 2 for delta, _ in deltas), lit(0))
    chi_square = col("count") * sum(delta * delta / share for delta, share in deltas)
    return words.where(
        (shift <= _SENTIMENT_SHIFT_THRESHOLD)
        | (chi_square <= _SENTIMENT_CHI_SQUARE_THRESHOLD)
    ).select("word", "count")


def _compute_word_embeddings(
    blocks: TextBlocks, words: DataFrame, count: int, passes: int
) -> DataFrame:
    """Compute each word's ``position`` on the ``count - 1`` axes that best separate texts, by subspace iteration."""
    dims = range(count * _VECTORS_PER_SUBJECT)
    scale = 1 / sqrt(col("count") + _DAMPING)

    def build_array(template: str) -> Column:
        return expr(f"array({', '.join(map(template.format, dims))})")

    words = words.withColumns(
        {"scale": scale, "block": build_array("hash(word, {}) / 1e9")}
    )
    for _ in range(passes):
        eigenvalues, eigenvectors = np.linalg.eigh(
            _inner_products(words, "block", "block", len(dims))
        )
        whitening = eigenvectors / np.sqrt(
            np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
        )
        words = materialize(
            words.select(
                "word",
                "count",
                "scale",
                _multiply_by_matrix("block", whitening).alias("basis"),
            )
        )
        vectors = words.select("word", build_array("scale * basis[{}]").alias("vector"))
        context_sums = blocks.map_with(
            vectors,
            _sum_context_vectors,
            "word string, means array<double>, shares double",
        ).groupBy("word")
        context_sums = context_sums.agg(
            build_array("sum(means[{}])").alias("company"), F.sum("shares").alias("own")
        )
        # Subtract each word's own contribution to the mean vectors of its texts.
        block = build_array("scale * (company[{0}] - own * scale * basis[{0}])").alias(
            "block"
        )
        words = materialize(
            words.join(context_sums, "word").select(*words.columns, block)
        )
    _, rotation = np.linalg.eigh(_inner_products(words, "basis", "block", len(dims)))
    # Drop the leading eigenvector, which only reflects word frequency.
    embedding = transform(
        _multiply_by_matrix("block", rotation[:, -count:-1]), lambda x: col("scale") * x
    )
    return words.select("word", "count", embedding.alias("position"))


def _sum_context_vectors(block: Block) -> list:
    """Return each word, the sum of its texts' mean vectors, and its total weight in those means."""
    weights = 1 / np.maximum(block.sum_by_text(np.ones(len(block.words))), 1)
    components = _to_numpy_matrix(block.words["vector"].combine_chunks()).T
    sums = np.column_stack(
        [
            block.sum_by_word(weights * block.sum_by_text(component))
            for component in components
        ]
    )
    return [block.words["word"], _to_arrow_vectors(sums), block.sum_by_word(weights)]


def _cluster_words(words: DataFrame, count: int) -> DataFrame:
    """Cluster words by cosine similarity. Keywords have at least half their cluster's weighted mean strength."""
    mass = col("count") * aggregate("position", lit(0.0), lambda acc, x: acc + x * x)
    words = words.withColumn("mass", mass).where(col("mass") > _ROUNDING_TOLERANCE)
    projections = words.select(
        "*",
        _multiply_by_matrix("position", _fit_centroids(words, count).T).alias("reach"),
    )
    strength = array_max("reach")
    cluster = array_position("reach", strength).alias("group")
    words = materialize(
        projections.select(
            "word", "count", "mass", cluster, strength.alias("strength")
        ).where("strength > 0")
    )

    cluster_means = words.groupBy("group").agg(
        (F.sum(col("mass") * col("strength")) / F.sum("mass")).alias("usual")
    )
    words = words.join(broadcast(cluster_means), "group").withColumn(
        "telling", col("strength") >= col("usual") / 2
    )
    sizes = (
        words.where("telling")
        .groupBy("group")
        .agg(F.sum("count").alias("size"))
        .collect()
    )
    clusters_by_size = [
        row.group for row in sorted(sizes, key=lambda row: (-row.size, row.group))
    ]
    subject = array_position(
        lit(clusters_by_size).cast("array<bigint>"), col("group")
    ).cast("int")
    return words.select(
        "word", "count", subject.alias("subject"), "strength", "telling"
    )


def _fit_centroids(words: DataFrame, count: int) -> np.ndarray:
    """Fit spherical k-means centroids, using mass-weighted farthest-first initialization."""
    centroids = np.zeros((count, count - 1))
    for cluster in range(count):
        max_similarity = array_max(
            _multiply_by_matrix("position", centroids[: max(cluster, 1)].T)
        ) / sqrt(col("mass") / col("count"))
        residuals = words.withColumn("rest", col("mass") * (1 - max_similarity) ** 2)
        if seed_word := residuals.orderBy(desc("rest"), "word").first():
            centroids[cluster] = _l2_normalize(np.array(seed_word.position))

    def sum_by_cluster(embeddings: np.ndarray, mass: np.ndarray) -> np.ndarray:
        membership = np.eye(count)[np.argmax(embeddings @ centroids.T, axis=1)]
        return membership.T @ (_l2_normalize(embeddings) * mass)

    for _ in range(_KMEANS_ITERATIONS):
        previous, centroids = centroids, _l2_normalize(
            _sum_over_batches(
                words.select("position", array("mass")), sum_by_cluster, centroids.shape
            )
        )
        if np.allclose(previous, centroids, atol=1e-3):
            break
    return centroids


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return _to_arrow_vectors(_to_numpy_matrix(vectors) @ matrix)

    return multiply(vector_col)


def _inner_products(
    df: DataFrame, left_col: str, right_col: str, num_dims: int
) -> np.ndarray:
    return _sum_over_batches(
        df.select(left_col, right_col).toDF("a", "b"),
        lambda a, b: a.T @ b,
        (num_dims, num_dims),
    )


def _sum_over_batches(
    vectors: DataFrame, func: Callable[..., np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``func`` to the vector columns of each Arrow batch and sum the small matrices it returns."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                func(*map(_to_numpy_matrix, batch.columns))
                for batch in batches
                if len(batch)
            ),
            np.zeros(shape),
        )
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], names=["cell", "value"]
        )

    cells = (
        vectors.mapInArrow(partial_sum, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_arrow_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), _TINY)
