import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tidewire.llm import plans
from tidewire.llm.language_id import (
    MAX_NGRAM_LENGTH,
    count_ngrams,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tidewire.llm.softmax import Ftrl, fit_temperature, softmax

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"latin": "abcdefgh", "accented": "efghéèàç", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, alphabet), lang)
        for n in range(20)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (None, None, "lost"),
        (1, "1234", "digits"),
        (2, "no label", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_accuracy_on_held_out_documents(spark, medium_tables):
    documents = plans.read_table(spark, medium_tables, "documents")
    rows = (
        plans.document_languages(spark, medium_tables)
        .join(documents.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    overrides = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    documents = plans.read_table(spark, small_tables, "documents")
    documents.withColumns(overrides).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(plans.document_languages(spark, sf_dir).collect())
        for sf_dir in (small_tables, tmp_path)
    )
    assert before == after


def test_handles_edge_case_rows(spark, model):
    mostly_greek = (
        generate_text(1, 30, ALPHABETS["latin"])
        + " "
        + generate_text(2, 300_000, ALPHABETS["greek"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ²"),
        (4, mostly_greek),
        (5, "ÉÈÀ ÇÇ"),
        (5, "ÉÈÀ ÇÇ"),
        (None, "abc bad cab"),
    ]
    documents = with_conflicting_columns(table(spark, rows), "score")
    predictions = (
        identify_languages(documents, model).orderBy("doc_id").drop("text").collect()
    )
    assert model.languages == sorted(ALPHABETS)
    assert [row.lang_pred for row in predictions] == [
        "latin",
        "und",
        "und",
        "und",
        "greek",
        "accented",
        "accented",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.label == "extra"
        for row in predictions
    )

    filtered = filter_by_language_score(documents, model)
    assert filtered.columns == documents.columns
    assert filtered.select("doc_id", "score").orderBy("doc_id").collect() == [
        (n, "extra") for n in (None, 4, 5, 5)
    ]
    assert filter_by_language_score(documents, model, min_score=1).isEmpty()


def test_empty_model_predicts_undetermined_and_only_drops_texts_without_letters(spark):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    documents = table(spark, [(1, "words"), (2, "42")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(documents, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(documents, empty_model).collect()
    ] == [1]
    assert identify_languages(table(spark, []), empty_model).collect() == []


def test_counts_all_ngrams_in_long_text():
    text = generate_text(3, 250_000)
    assert count_ngrams(text)[1].sum() == sum(
        len(text) + 2 - i for i in range(MAX_NGRAM_LENGTH)
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    vectors = [
        (np.array([label, 2 + rng.integers(200)]), np.array([0.8, 0.6], np.float32))
        for label in labels
    ]
    weights = Ftrl(l1=0.5).fit(vectors, labels, 202, 2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2:].any()
    assert Ftrl(l1=0).fit(vectors, labels, 202, 2)[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
