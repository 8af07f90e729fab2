"""Batch jobs for emotion models: backfilling missing results, labelling files, training and evaluation."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewire.functions.emotions import EMOTIONS
from tidewire.functions.text import strip
from tidewire.functions.times import fixed_or_current_timestamp
from tidewire.models.emotion_model import EmotionModel
from tidewire.models.naive_bayes import learn_weights
from tidewire.models.token_weights import TokenWeightModel
from tidewire.operators.decode import (
    extract_response_ids,
    encode_json_records,
    decode_strict,
    extract_new_messages,
)
from tidewire.operators.emotions import classification_report
from tidewire.operators.file_messages import infer_file_format, summarize_files
from tidewire.sources.files import FileSource
from tidewire.sources.schemas import EMOTION_RESULT_SCHEMA, select_fields
from tidewire.sources.topics import Topic
from tidewire.tables.loads import LoadFolder, write_latest_version
from tidewire.workspace import materialize, temporary_tables

logger = logging.getLogger(__name__)


@temporary_tables()
def publish_missing(
    messages: Topic, results: Topic, target: Topic, model: EmotionModel
) -> int:
    """Score the committed messages missing from ``results`` and return the number published to ``target``."""
    missing = extract_new_messages(
        messages.read(committed_only=True), known=extract_response_ids(results.read())
    )
    return target.publish(
        encode_json_records(model.label(missing).select(EMOTION_RESULT_SCHEMA.names))
    )


@temporary_tables()
def label_files(files: FileSource, model: EmotionModel, path: str) -> DataFrame:
    """Label the lines of text files not yet in the table at ``path``, append them and return the table."""
    table = LoadFolder(
        files.spark, path, "file_id bigint, line int, message string, emotion string"
    )
    new_files = (
        files.current().where(infer_file_format() == "text").without(table.read())
    )
    lines = new_files.lines(summarize_files(new_files.rows).tasks)
    messages = lines.select(
        "file_id",
        col("position").cast("int").alias("line"),
        strip(col("piece")).alias("message"),
    )
    table.append(model.label(messages), uuid.uuid4().hex)
    return table.read()


def extract_training_examples(records: DataFrame) -> DataFrame:
    """Return ``message`` and ``emotion`` for records with a non-null message and a known emotion."""
    labelled = decode_strict(
        records, select_fields(EMOTION_RESULT_SCHEMA, "message", "emotion")
    )
    return labelled.where(col("message").isNotNull() & col("emotion").isin(*EMOTIONS))


@temporary_tables()
def train(examples: DataFrame, path: str) -> TokenWeightModel:
    """Train a classifier, save it as the latest version at ``path`` and return the reloaded model."""
    write_latest_version(learn_weights(examples), path)
    return load_trained(examples.sparkSession, path)


def load_or_train_model(examples: DataFrame, path: str) -> TokenWeightModel:
    """Load the model at ``path``, training one only if none exists, so that a restarted job reuses its model."""
    spark = examples.sparkSession
    return (
        load_trained(spark, path)
        if LoadFolder(spark, path).has()
        else train(examples, path)
    )


def load_trained(spark: SparkSession, path: str) -> TokenWeightModel:
    """Load the latest classifier at ``path``. It scores messages without truncating them."""
    return TokenWeightModel(LoadFolder(spark, path).read_latest(), context=None)


@temporary_tables()
def train_and_test(
    events: DataFrame, cutoff: datetime, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Train on the events recorded before ``cutoff`` and evaluate on the rest.

    Save the model, predictions and classification report in ``folder``, and return the predictions and report.
    """
    events = materialize(events.select("event_id", "record_time", "message", "emotion"))
    is_before_cutoff = col("record_time") < fixed_or_current_timestamp(cutoff)
    model = train(events.where(is_before_cutoff), f"{folder}/model")
    predictions = model.label(events.where(~is_before_cutoff), "predicted").select(
        "event_id", "emotion", "predicted"
    )
    predictions = write_latest_version(predictions, f"{folder}/predictions")
    report = classification_report(
        predictions.withColumnRenamed("emotion", "published")
    )
    report = write_latest_version(report, f"{folder}/report")
    logger.info(
        "Accuracy, precision and recall on the held-out events are in %s/report", folder
    )
    return predictions, report
