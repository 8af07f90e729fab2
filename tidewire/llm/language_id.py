"""Language identification from the TF-IDF weights of character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from tidewire.llm.frames import Columns, add_columns, aggregate_bucket_counts
from tidewire.llm.softmax import Ftrl, SparseVector, fit_temperature, softmax
from tidewire.llm.training import SampleLimits, collect_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_CHUNK_CHARS = 1 << 20
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``row_of`` maps features to rows of ``weights``; zero-weight features share a zero row."""

    languages: list[str]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        features, values = _tf_idf(count_ngrams(text), self.idf)
        logits = values @ self.weights.take(self.row_of.take(features), axis=0)
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4000, text_bytes=16 << 20),
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows where either is null or the text has no letters.

    Document frequencies are computed over all remaining rows. The weights are fitted on 80% of a sample of distinct
    texts bounded by ``limits``, and the temperature on the held-out 20%. Empty input gives a model with no languages.
    """
    examples = documents.select(
        make_valid_utf8("text").alias("text"), col("lang").alias("label")
    )
    examples = examples.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    frequencies = aggregate_bucket_counts(
        examples.select("text"), _update_document_frequencies, _NUM_FEATURES
    )
    # Every text is padded with a space, so the highest document frequency equals the number of texts.
    idf = (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)

    sample = collect_sample(
        examples, limits, _count_ngrams_batch, "features array<int>, counts array<int>"
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    ngrams = zip(sample["features"], sample["counts"])
    vectors = [
        _tf_idf((features.values.to_numpy(), counts.values.to_numpy()), idf)
        for features, counts in ngrams
    ]
    return _fit_model(list(languages), idf, vectors, labels, learner)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to every row, based only on its full ``text``.

    A text that is null, empty or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the first language in sort order. Duplicate rows are kept, and other columns pass through
    unless their names collide with the two new columns.
    """

    def predict(texts: pa.Array) -> Columns:
        return list(zip(*map(model.predict, texts.to_pylist())))

    return add_columns(
        documents, predict, "lang_pred string, score double", make_valid_utf8("text")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those without letters.
    """

    def meets_threshold(texts: pa.Array) -> Columns:
        threshold = min_score if model.languages else 0
        return [
            [
                _has_letter(text) and bool(model.predict(text)[1] >= threshold)
                for text in texts.to_pylist()
            ]
        ]

    rows = documents.select(struct("*").alias("row"))
    return (
        add_columns(rows, meets_threshold, "known boolean", make_valid_utf8("row.text"))
        .where("known")
        .select("row.*")
    )


def count_ngrams(text: str) -> SparseVector:
    """Return the hashed n-grams of the lowercased, space-padded text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(code_points) <= _CHUNK_CHARS:
        return np.unique(_hash_chunk_ngrams(code_points, 0), return_counts=True)
    starts = range(0, len(code_points), _CHUNK_CHARS)
    counts = sum(
        np.bincount(_hash_chunk_ngrams(code_points, start), minlength=_NUM_FEATURES)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_chunk_ngrams(code_points: np.ndarray, start: int) -> np.ndarray:
    code_points = code_points[start : start + _CHUNK_CHARS + MAX_NGRAM_LENGTH - 1]
    hashes = np.ones(len(code_points), np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        shifted = code_points[offset:]
        hashes = (hashes[: len(shifted)] + shifted) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        ngrams.append(hashes[:_CHUNK_CHARS])
    return (np.concatenate(ngrams) >> (32 - _FEATURE_BITS)).view(np.int32)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _tf_idf(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngram_counts
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return features, values / np.sqrt(values @ values)


def _update_document_frequencies(
    batch: pa.RecordBatch, frequencies: np.ndarray
) -> None:
    for text in batch["text"]:
        frequencies[count_ngrams(text.as_py())[0]] += 1


def _count_ngrams_batch(texts: pa.Array) -> Columns:
    ngram_counts = [count_ngrams(text) for text in texts.to_pylist()]
    return [
        [values.astype(np.int32) for values in column] for column in zip(*ngram_counts)
    ]


def _fit_model(
    languages: list[str],
    idf: np.ndarray,
    vectors: list[SparseVector],
    labels: np.ndarray,
    learner: Ftrl,
) -> LanguageModel:
    seen = np.zeros(_NUM_FEATURES, bool)
    for features, _ in vectors:
        seen[features] = True
    dense_index = np.cumsum(seen, dtype=np.int32) - 1
    vectors = [(dense_index[features], values) for features, values in vectors]

    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train, holdout = (
        [vectors[row] for row in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = learner.fit(train, labels[~is_holdout], seen.sum(), len(languages))
    logits = np.array([values @ weights[features] for features, values in holdout])
    temperature = fit_temperature(
        logits.reshape(len(holdout), len(languages)), labels[is_holdout]
    )

    is_nonzero = weights.any(axis=1)
    feature_to_row = np.zeros(_NUM_FEATURES, np.int32)
    feature_to_row[np.flatnonzero(seen)[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
    return LanguageModel(
        languages,
        idf,
        feature_to_row,
        np.pad(weights[is_nonzero], [(1, 0), (0, 0)]),
        temperature,
    )
