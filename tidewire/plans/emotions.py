"""Plans for emotion inference, training on published labels and reporting."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tidewire.jobs import emotions as emotion_jobs
from tidewire.models.emotion_model import EmotionModel
from tidewire.models.naive_bayes import token_statistics
from tidewire.models.segments import segment_origins
from tidewire.operators import emotions
from tidewire.operators.decode import decode_json, extract_labelled_events
from tidewire.operators.terms import top_terms_by_emotion
from tidewire.plans.dataset import (
    EMOTION_TOPIC,
    PLAN_CLOCK,
    SENTIMENT_TOPIC,
    Dataset,
    create_topic,
)
from tidewire.sources.schemas import OFFSET_COLUMNS, EMOTION_RESULT_SCHEMA
from tidewire.streaming.drift import start_drift_monitor
from tidewire.streaming.enrich import start_emotions, start_fanout
from tidewire.streaming.relations import create_source
from tidewire.streaming.runtime import catch_up
from tidewire.tables.loads import write_latest_version
from tidewire.workspace import materialize_result, new_folder, temporary_tables

HOLDOUT_START = datetime(2024, 1, 31, 16, tzinfo=UTC)


def emotion_inference_stream(
    spark: SparkSession, data_dir: str, model: EmotionModel | None = None
) -> DataFrame:
    """Score the message stream with ``model`` (default: the token weight model) and return the published results.

    Only committed, valid messages are scored. The emotion is added and all other fields are unchanged.
    """
    data = Dataset(spark, data_dir)
    settings = catch_up(new_folder(spark, "emotions"))
    job = start_emotions(
        data.messages,
        create_topic(spark, EMOTION_TOPIC),
        model or data.emotion_model(),
        settings,
    )
    return decode_json(job.run().read(), EMOTION_RESULT_SCHEMA)


def emotion_learned_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with a classifier trained on the emotion topic and return the published results.

    The classifier is a lightweight surrogate for the labelling model. It is persisted first, so restarts reuse it.
    """
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "learned-emotions")
    model = emotion_jobs.load_or_train_model(
        emotion_jobs.extract_training_examples(data.emotions.read()), f"{folder}/model"
    )
    job = start_emotions(
        data.messages,
        create_topic(spark, EMOTION_TOPIC),
        model,
        catch_up(folder),
        with_coordinates=True,
    )
    fields = [StructField(name, LongType()) for name in OFFSET_COLUMNS]
    fields += [
        EMOTION_RESULT_SCHEMA[name] for name in ("event_id", "message", "emotion")
    ]
    return decode_json(job.run().read(), StructType(fields))


def stream_enrich_fanout(
    spark: SparkSession, data_dir: str, clock: datetime = PLAN_CLOCK
) -> DataFrame:
    """Enrich messages with sentiment and emotion, fan out to two topics and a lake table, and return the table.

    A single job reads and scores the stream once for all three sinks and keeps them in sync.
    """
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "fanout")
    topics = create_topic(spark, SENTIMENT_TOPIC), create_topic(spark, EMOTION_TOPIC)
    job = start_fanout(
        data.messages,
        *topics,
        f"{folder}/table",
        data.emotion_model(),
        catch_up(folder),
        clock,
    )
    return job.run().read()


def emotion_backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return results for messages that have none in the emotion topic.

    Backfills gaps left by an outage of the inference job. Each event is scored once.
    """
    data = Dataset(spark, data_dir)
    target = create_topic(spark, EMOTION_TOPIC)
    emotion_jobs.publish_missing(
        data.messages, data.emotions, target, data.emotion_model()
    )
    return decode_json(target.read(), EMOTION_RESULT_SCHEMA)


def emotion_score_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted emotion, logits and confidence for every message in the lake.

    Low confidence indicates an unreliable label. ``truncated`` flags messages that exceed the model's input limit.
    """
    data = Dataset(spark, data_dir)
    messages = (
        data.table("lake_messages")
        .select("commit_id", "event_id", "message")
        .dropna(subset=["message"])
    )
    return data.emotion_model().explain(messages).drop("message")


def file_emotions_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line of the text files with an emotion and return the resulting lake table.

    Needs no intermediate topic. Files already in the table are skipped.
    """
    data = Dataset(spark, data_dir)
    return emotion_jobs.label_files(
        data.files, data.emotion_model(), new_folder(spark, "file-emotions")
    )


def emotion_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the message stream's hourly out-of-vocabulary rate and emotion distribution with the lake's history.

    A sustained rise in unknown tokens or drift means the model no longer fits the data and should be retrained.
    """
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "drift")
    history = data.texts("lake_messages")
    weights = data.table("emotion_weights")
    return (
        start_drift_monitor(data.messages, history, weights, folder, catch_up(folder))
        .run()
        .read()
    )


def emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emotion topic's records per raw label and in total.

    Labels aren't cleaned, so misspelt and missing ones are included and the total equals the record count.
    """
    topic = Dataset(spark, data_dir).emotions
    return emotions.emotion_counts(
        create_source(spark, topic.name, {"emotion": "VARCHAR"}, "folder", topic.path)
    )


def sentiment_emotion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate keyword sentiment against the published emotion of the same events.

    Shows how well the cheaper keyword rule approximates the model.
    """
    return emotions.sentiment_crosstab(_load_labelled_events(spark, data_dir))


def emotion_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the published labels against the token weight model's predictions.

    Shows which labels would change when switching models.
    """
    events = _load_labelled_events(spark, data_dir).withColumnRenamed(
        "emotion", "published"
    )
    return emotions.confusion(
        Dataset(spark, data_dir).emotion_model().label(events, "predicted")
    )


def emotion_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emotion transition probabilities.

    For each emotion, returns the probability of every emotion in the same producer's next event.
    """
    return materialize_result(
        lambda: emotions.transitions(_load_labelled_events(spark, data_dir))
    )


def emotion_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most characteristic tokens for each published emotion.

    Shows which tokens the labelling model is sensitive to.
    """
    return top_terms_by_emotion(_load_labelled_events(spark, data_dir))


@temporary_tables()
def emotion_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the naive Bayes weights for every token and published emotion.

    The model can be queried as a table. Rows with an empty token hold the class priors.
    """
    return write_latest_version(
        token_statistics(_load_labelled_events(spark, data_dir)),
        new_folder(spark, "token-model"),
    )


def emotion_classifier_holdout(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on events before ``cutoff`` and return its predictions for events at or after it.

    A time-based split reflects production use better than a random split.
    """
    predictions, _ = emotion_jobs.train_and_test(
        _load_labelled_events(spark, data_dir), cutoff, new_folder(spark, "holdout")
    )
    return predictions


def emotion_classifier_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on events before ``cutoff`` and report holdout accuracy and per-emotion precision and recall.

    Accuracy alone would hide poor recall on rare emotions.
    """
    _, report = emotion_jobs.train_and_test(
        _load_labelled_events(spark, data_dir), cutoff, new_folder(spark, "holdout")
    )
    return report


def origin_emotion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster producers into four segments by their emotion distribution.

    A large distance indicates an outlier that fits no segment well.
    """
    return segment_origins(_load_labelled_events(spark, data_dir))


def _load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_labelled_events(Dataset(spark, data_dir).emotions.read())
