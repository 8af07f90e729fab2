import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tidewire.llm import plans
from tidewire.llm.text_cnn import CnnSettings, TextCnn, compute_embedding_indices
from tidewire.llm.toxicity import calibrate_thresholds, flag_by_language, screen

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, toxic int"


def get_embedding_rows(text: str) -> np.ndarray:
    return compute_embedding_indices(pa.array([text]))[0]


def test_gradients_match_finite_differences():
    model = TextCnn(CnnSettings())
    indices = get_embedding_rows(generate_text(0, 12))
    model.table *= 50
    weight_grads, word_indices, word_grads = model.gradients(indices, 1)
    embedding_grads = np.zeros_like(model.table)
    np.add.at(embedding_grads, word_indices, word_grads[:, None])
    params = [
        model.filters,
        model.filter_bias,
        model.output,
        model.output_bias,
        model.table,
    ]
    for param, gradient in zip(params, [*weight_grads, embedding_grads]):
        base_loss = -np.log(model.score(indices))
        step = 1e-3 / np.linalg.norm(gradient)
        param += step * gradient
        assert (-np.log(model.score(indices)) - base_loss) / step == pytest.approx(
            np.sum(gradient**2), rel=0.03
        )
        param -= step * gradient


def test_wide_filters_learn_word_order():
    phrases = ["dog bites", "bites dog"]
    samples = [
        get_embedding_rows(
            f"{generate_text(n, 2, 'ab')} {phrases[n % 2]} {generate_text(1000 + n, 2, 'ab')}"
        )
        for n in range(900)
    ]
    model = TextCnn(CnnSettings(epochs=12, embedding_rate=0.1))
    model.fit(samples[:800], np.arange(800) % 2)
    assert (
        np.mean([(model.score(samples[n]) >= 0.5) == n % 2 for n in range(800, 900)])
        >= 0.95
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    labels = plans.read_table(spark, medium_tables, "labels")
    predictions = plans.document_toxicity(spark, medium_tables)
    held_out = predictions.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.95
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6

    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert sorted(predictions.collect()) == sorted(
        plans.document_toxicity(spark, str(tmp_path)).collect()
    )


def test_screen_handles_edge_cases(spark):
    # "zorp" is a synthetic toxic token.
    labelled_rows = [
        (n, generate_text(n, 30, "ab") + " zorp" * (n % 2), "en") for n in range(200)
    ]
    edge_cases = [
        (200, None, None),
        (201, "", "en"),
        (202, "ab ba " * 300_000 + "Zorp!", "fr"),
        (None, "zorp", None),
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 0),
        (None, 1),
        (200, 1),
        (201, None),
        (999, 1),
    ]
    documents = with_conflicting_columns(
        table(spark, [*labelled_rows, *edge_cases, edge_cases[-1]], DOCUMENT_SCHEMA),
        "score",
        "toxic",
    )
    results = screen(
        documents, with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text")
    ).collect()
    scores = {row.doc_id: row.score for row in results}
    assert len(results) == 205 and all(
        row.flagged == (row.score >= row.threshold) for row in results
    )
    assert scores[200] == scores[201] < 0.5 < min(scores[202], scores[None])


def test_empty_tables(spark):
    empty_labels = table(spark, [], LABEL_SCHEMA)
    assert screen(table(spark, [], DOCUMENT_SCHEMA), empty_labels).collect() == []
    assert [
        row.flagged
        for row in screen(
            table(spark, [(1, "a", "en")], DOCUMENT_SCHEMA), empty_labels
        ).collect()
    ] == [False]


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"shy": (0.1, 0.3), "bold": (0.7, 0.9), None: (0.2, 0.8)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1) * 5
    ] + [("rare", 0.1, 1)]
    scored = table(spark, rows, "lang string, score double, label int")
    thresholds = calibrate_thresholds(scored)
    assert dict(thresholds.collect()) == {"shy": 0.3, "bold": 0.701, None: 0.5}
    misclassified = flag_by_language(
        with_conflicting_columns(scored), thresholds
    ).where("flagged != (label = 1)")
    assert [(row.lang, row.threshold) for row in misclassified.collect()] == [
        ("rare", 0.5)
    ]
