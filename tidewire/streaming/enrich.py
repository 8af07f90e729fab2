"""Streaming jobs that enrich messages with sentiment and emotion labels."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidewire.models.emotion_model import EmotionModel
from tidewire.operators.decode import encode_json_records, valid_messages
from tidewire.operators.sentiment import (
    processing_time_columns,
    sentiment_results,
    with_sentiment,
)
from tidewire.sources.schemas import OFFSET_COLUMNS, EMOTION_RESULT_SCHEMA
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.streaming.sinks import start_topic_sink
from tidewire.tables.loads import LoadFolder


def sentiment_stream(
    source: Topic, settings: StreamSettings, processing_time: datetime | None = None
) -> DataFrame:
    """Return one sentiment result per record. The query is stateless, so the watermark only reports progress."""
    return sentiment_results(
        source.stream(settings).withWatermark("record_time", "0 seconds"),
        processing_time,
    )


def start_sentiment(
    source: Topic,
    target: Topic,
    settings: StreamSettings,
    processing_time: datetime | None = None,
) -> RunningJob:
    """Publish a sentiment result for every record in ``source``."""
    return start_topic_sink(
        sentiment_stream(source, settings, processing_time), target, settings
    )


def start_emotions(
    source: Topic,
    target: Topic,
    model: EmotionModel,
    settings: StreamSettings,
    with_coordinates: bool = False,
) -> RunningJob:
    """Publish every valid, committed message with its emotion and, optionally, its source partition and offset."""
    offset_columns = OFFSET_COLUMNS if with_coordinates else ()
    messages_df = valid_messages(
        source.stream(settings, committed_only=True), offset_columns
    )
    return start_topic_sink(
        messages_df,
        target,
        settings,
        lambda df: model.label(df).select(
            *offset_columns, *EMOTION_RESULT_SCHEMA.names
        ),
    )


def start_fanout(
    source: Topic,
    sentiment_topic: Topic,
    emotion_topic: Topic,
    table_path: str,
    model: EmotionModel,
    settings: StreamSettings,
    processing_time: datetime | None = None,
) -> RunningJob:
    """Add sentiment and emotion to every valid, committed message and fan out to a lake table and two topics.

    Each batch is scored once and written to the table, then read back and published to the topics. This keeps all
    three sinks consistent if the job restarts between writes, even if the model has changed in the meantime.
    """
    messages_df = with_sentiment(
        valid_messages(source.stream(settings, committed_only=True), OFFSET_COLUMNS)
    )
    table = LoadFolder(
        source.spark, table_path, f"{messages_df.schema.toDDL()}, emotion string"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.append(model.label(batch_df), label)
        stored_df = table.read(table.loads(label))
        sentiment_topic.publish(
            encode_json_records(
                stored_df.select(
                    "message", "sentiment", *processing_time_columns(processing_time)
                )
            ),
            label,
        )
        emotion_topic.publish(
            encode_json_records(stored_df.select(EMOTION_RESULT_SCHEMA.names)), label
        )

    return RunningJob(
        settings.batch_writer(messages_df, write_batch).start(), table.read
    )
