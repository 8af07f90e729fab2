"""Tests for emotion model training and inference, origin clustering and subject discovery."""

import random
from collections import Counter, defaultdict
from itertools import product
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit
from tokenizers.processors import TemplateProcessing

from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.odd_tables import TEXTS
from tests.support.onnx_export import export_weights
from tests.support.plans import SQL
from tests.support.records import NOON, create_df
from tidewire.functions.emotions import EMOTIONS
from tidewire.jobs import emotions as jobs
from tidewire.models.neural import OnnxClassifier, NeuralModel
from tidewire.models.subjects import discover_subjects
from tidewire.models.token_weights import TokenWeightModel
from tidewire.operators.emotions import classification_report
from tidewire.plans import emotions, sentiment
from tidewire.plans.dataset import Dataset

WHITESPACE_CHARS = [chr(code) for code in range(0x3100) if chr(code).isspace()] + [
    "\u200b",
    "\u180e",
    "\ufeff",
]


@pytest.mark.parametrize("broadcast_limit", [0, 5, 1000])
@pytest.mark.parametrize("context", [512, None])
def test_logits_sum_token_weights(
    spark, configure, odd_tables, broadcast_limit, context
):
    configure(
        {
            "spark.tidewire.maxBroadcastRows": broadcast_limit,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )
    weight_rows = plain.table(odd_tables, "emotion_weights")
    weights = {
        row["token"]: np.array([row[name] for name in EMOTIONS]) for row in weight_rows
    }
    texts = [
        None,
        *TEXTS,
        *(f"{space}Sad{space}{space}day{space}" for space in WHITESPACE_CHARS),
    ] * 2
    expected = [
        (
            text,
            sum(
                (
                    weights.get(token, 0)
                    for token in (text or "").lower().split()[:context]
                ),
                weights[""],
            ).tolist(),
        )
        for text in texts
    ]
    model = TokenWeightModel(
        Dataset(spark, odd_tables).table("emotion_weights"), context
    )
    assert_same_rows(
        model.with_logits(create_df(spark, zip(texts), "message string")), expected
    )


def test_model_without_weights_defaults_to_first_emotion(spark, empty_tables):
    labelled = (
        Dataset(spark, empty_tables)
        .emotion_model()
        .label(create_df(spark, [("hi",), ("",)], "message string"))
    )
    assert_same_rows(labelled, [("hi", "anger"), ("", "anger")])


@pytest.mark.parametrize("options", [{}, {"batch_size": 1}], ids=str)
def test_onnx_streaming_inference_matches_token_weight_model(
    spark, odd_tables, tmp_path, options
):
    export_weights(Dataset(spark, odd_tables).table("emotion_weights"), str(tmp_path))
    published_df = emotions.emotion_inference_stream(
        spark, odd_tables, NeuralModel(spark, str(tmp_path), **options)
    )
    assert_matches_sql(published_df, SQL["emotion_inference_stream"], odd_tables)


def test_onnx_inputs_are_padded_and_include_special_tokens(monkeypatch):
    vocabulary = {"<s>": 0, "<pad>": 1, "</s>": 2, "<unk>": 3, "hi": 4}
    tokenizer = Tokenizer(WordLevel(vocabulary, "<unk>"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.post_processor = TemplateProcessing(
        single="<s> $A </s>", special_tokens=[("<s>", 0), ("</s>", 2)]
    )
    tokenizer.enable_padding(pad_id=1, length=100)
    session = MagicMock()
    session.get_inputs.return_value = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    session.run.return_value = [np.eye(2, len(EMOTIONS))]
    monkeypatch.setattr("onnxruntime.InferenceSession", lambda *_: session)

    logits = OnnxClassifier(
        b"", tokenizer.to_str().encode(), context=4, providers=[]
    ).logits(["hi there hi hi", ""], 8)
    inputs = {
        name: values.tolist() for name, values in session.run.call_args.args[1].items()
    }
    assert inputs == {
        "input_ids": [[0, 2, 1, 1], [0, 4, 3, 2]],
        "attention_mask": [[1, 1, 0, 0], [1, 1, 1, 1]],
    }
    assert logits.argmax(axis=1).tolist() == [1, 0]


def test_label_files_is_idempotent(spark, odd_tables, tmp_path):
    dataset = Dataset(spark, odd_tables)
    for _ in range(2):
        labelled_df = jobs.label_files(
            dataset.files, dataset.emotion_model(), str(tmp_path)
        )
    assert_matches_sql(labelled_df, SQL["file_emotions_to_lake"], odd_tables)


def test_holdout_accuracy_exceeds_majority_class_baseline(spark, medium_tables):
    predictions = rows_of(emotions.emotion_classifier_holdout(spark, medium_tables))
    holdout = [
        row
        for row in plain.labelled_events(medium_tables)
        if row["record_time"] >= emotions.HOLDOUT_START
    ]
    assert_same_rows(
        [row[:2] for row in predictions],
        [(event["event_id"], event["emotion"]) for event in holdout],
    )
    accuracy = np.mean(
        [published == predicted for _, published, predicted in predictions]
    )
    assert (
        accuracy
        >= max(Counter(event["emotion"] for event in holdout).values()) / len(holdout)
        + 0.2
    )
    report = emotions.emotion_classifier_report(spark, medium_tables)
    assert_same_rows(
        report.select("emotion", "accuracy"),
        [(emotion, float(accuracy)) for emotion in EMOTIONS],
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    events = [("old", NOON.replace(hour=1), "sun sun", "joy")]
    events += [(f"new{index}", NOON, "rain rain", "sadness") for index in range(5)]
    events = create_df(
        spark,
        events,
        "event_id string, record_time timestamp, message string, emotion string",
    )
    predictions_df, _ = jobs.train_and_test(events, NOON, str(tmp_path))
    assert rows_of(predictions_df.groupBy("predicted").count()) == [("joy", 5)]


def test_precision_and_recall(spark):
    pairs = [("joy", "joy"), ("joy", "joy"), ("joy", "fear"), ("anger", "joy")]
    expected = [
        ("joy", 3, 2 / 3, 2 / 3, 0.5),
        ("fear", 0, 0.0, None, 0.5),
        ("anger", 1, None, 0.0, 0.5),
    ]
    assert_same_rows(
        classification_report(
            create_df(spark, pairs, "published string, predicted string")
        ),
        expected,
    )


def test_streaming_predictions_mostly_match_training_labels(spark, medium_tables):
    published = rows_of(emotions.emotion_learned_stream(spark, medium_tables))
    committed_rows = [
        row for row in plain.valid_messages(medium_tables) if not row["aborted"]
    ]
    columns = ("partition_id", "record_offset", "event_id", "message")
    assert_same_rows(
        [row[:4] for row in published],
        [[row[name] for name in columns] for row in committed_rows],
    )
    training_labels = {
        event["event_id"]: event["emotion"]
        for event in plain.labelled_events(medium_tables)
    }
    assert (
        np.mean(
            [
                row[4] == training_labels[row[2]]
                for row in published
                if row[2] in training_labels
            ]
        )
        >= 0.6
    )
    assert len({row[3:] for row in published}) == len({row[3] for row in published})


def test_restart_reuses_saved_model_even_if_trained_on_empty_data(spark, tmp_path):
    examples_df = create_df(
        spark, [("sun sun", "joy")], "message string, emotion string"
    )
    for training_df in (examples_df.limit(0), examples_df):
        model = jobs.load_or_train_model(training_df, str(tmp_path))
        assert rows_of(model.label(examples_df.select("message"))) == [
            ("sun sun", "anger")
        ]


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_clusters_are_compact_and_origins_map_to_nearest_centroid(
    spark, request, tables
):
    tables = request.getfixturevalue(tables)
    counts = defaultdict(lambda: np.zeros(len(EMOTIONS)))
    for event in plain.labelled_events(tables):
        counts[event["origin_id"]][EMOTIONS.index(event["emotion"])] += 1
    origins, totals, clusters, distances = map(
        np.array, zip(*rows_of(emotions.origin_emotion_clusters(spark, tables)))
    )
    assert dict(zip(origins, totals)) == {
        origin: emotion_counts.sum() for origin, emotion_counts in counts.items()
    }
    assert set(clusters) == {1, 2, 3, 4}

    profiles = np.array([counts[origin] / counts[origin].sum() for origin in origins])
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(origins)), clusters - 1]
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-12) >= 0.95
    assert distances.sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_discovers_subjects_despite_stop_words_sentiment_words_and_boilerplate(spark):
    rng = random.Random(3)
    vocabularies = [
        [stem + letter for letter in "abcdefghijkl"]
        for stem in ("sport", "food", "tax", "rail")
    ]
    sentiment_words = [
        ["good", "yay", "hooray", "lovely"],
        ["bad", "ugh", "alas", "grim"],
    ]
    ground_truth = {}
    for _ in range(2000):
        subject = rng.choices(range(4), [4, 3, 2, 1])[0]
        stop_words = rng.sample(["the", "of", "and", "it", "to"], 3)
        words = (
            rng.sample(vocabularies[subject], 3)
            + stop_words
            + rng.choice(sentiment_words)
        )
        ground_truth[" ".join(words)] = subject + 1
    ambiguous = ["thank you kindly", "", None]
    messages_df = create_df(
        spark,
        zip([*ground_truth, *ambiguous, *["thank you kindly"] * 1000]),
        "message string",
    )

    model = discover_subjects(messages_df, count=4)
    assignments = rows_of(
        model.assign(messages_df).select("message", "subject", "clear")
    )
    assert {
        text: subject for text, subject, is_clear in assignments if is_clear
    } == ground_truth
    assert {
        text
        for text, subject, is_clear in assignments
        if not is_clear and 1 <= subject <= 4
    } == set(ambiguous)
    assert all(
        set(terms.split()) < set(words)
        for terms, words in zip(model.terms(), vocabularies, strict=True)
    )


def test_discovers_subject_with_only_rare_words(spark):
    """Use eight subjects of 600 synthetic words each. No word of the smallest is among the 4,000 most frequent."""
    rng, ground_truth = random.Random(4), {}
    for subject, stem in enumerate("abcdefgh"):
        vocabulary = [
            f"q{stem}{''.join(suffix)}"
            for suffix in product("abcdefghij", "abcdefghij", "abcdef")
        ]
        ground_truth |= {
            " ".join(rng.sample(vocabulary, 6)): subject
            for _ in range(1200 if subject == 7 else 4000)
        }
    messages_df = create_df(spark, ground_truth.items(), "message string, planted int")
    assignments = rows_of(
        discover_subjects(messages_df)
        .assign(messages_df)
        .select("planted", "subject")
        .distinct()
    )
    assert (
        sorted(subject for _, subject in assignments) == list(range(1, 9))
        and (7, 8) in assignments
    )


def test_training_keeps_tokens_that_occur_once(spark, tmp_path):
    examples_df = create_df(
        spark, [("sun", "joy"), ("rain", "sadness")], "message string, emotion string"
    )
    assert_same_rows(
        jobs.train(examples_df, str(tmp_path)).label(examples_df.select("message")),
        examples_df,
    )


@pytest.mark.parametrize("tables", ["empty_tables", "odd_tables", "small_tables"])
def test_sentiment_by_subject_counts_each_message_once(spark, request, tables):
    tables = request.getfixturevalue(tables)
    report = sentiment.sentiment_by_subject(spark, tables)
    expected = sum(
        row["message"] is not None for row in plain.table(tables, "lake_messages")
    )
    assert (
        report.agg(
            zeroifnull(F.sum(report.positive + report.negative + report.neutral))
        ).first()[0]
        == expected
    )
