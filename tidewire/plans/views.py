"""Query plans for typed relations, materialized views and other stateful streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewire.plans.dataset import Dataset
from tidewire.sources.schemas import OFFSET_COLUMNS
from tidewire.sources.topics import Topic
from tidewire.streaming import relations, routing, views
from tidewire.streaming.latency import start_result_matching
from tidewire.streaming.runtime import RunningJob, catch_up
from tidewire.workspace import new_folder

_MESSAGE_COLUMNS = {
    "message": "VARCHAR",
    "created_at": "TIMESTAMP",
    "id": "VARCHAR",
    "event_id": "VARCHAR",
}
_EMOTION_COLUMNS = {
    "origin_id": "VARCHAR",
    "event_id": "VARCHAR",
    "created_at": "TIMESTAMP",
    "message": "VARCHAR",
    "emotion": "VARCHAR",
}


def typed_message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the message topic as a typed relation and query it with SQL.

    Intended for ad hoc queries. Every record produces a row, with nulls for missing fields.
    """
    topic = Dataset(spark, data_dir).messages
    relations.create_source(spark, topic.name, _MESSAGE_COLUMNS, "folder", topic.path)
    return spark.sql(
        f"SELECT partition_id, record_offset, kafka_timestamp, kafka_header, created_at, message, id, event_id "
        f"FROM {topic.name}"
    )


def view_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed emotion relation to JSON files and read them back.

    Streams records to object storage as they arrive. The sink is append-only.
    """
    topic = Dataset(spark, data_dir).emotions
    work_dir = new_folder(spark, "export")
    settings = catch_up(work_dir)
    relations.create_source(
        spark, topic.name, _EMOTION_COLUMNS, "folder", topic.path, settings
    )
    exported_df = (
        relations.create_sink(
            spark, topic.name, "emotion_export", f"{work_dir}/files", settings
        )
        .run()
        .read()
    )
    return exported_df.withColumnRenamed("kafka_timestamp", "record_time").drop(
        "kafka_header"
    )


def messages_per_second_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and characters per second of event time.

    Tracks platform throughput. Late records still update their window, so the counts sum to the topic's record count.
    """
    return _run_view_to_completion(
        views.messages_per_second,
        Dataset(spark, data_dir).messages,
        "messages_per_second",
    )


def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by sentiment over five-minute windows that slide every minute.

    Overlapping windows smooth the negative share enough to alert on it.
    """
    return _run_view_to_completion(
        views.sliding_sentiment, Dataset(spark, data_dir).messages, "sliding_sentiment"
    )


def stream_emotion_minute_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the emotion distribution per minute of event time.

    Intended for dashboards: reports each emotion's share of the minute and flags the most frequent one.
    """
    return _run_view_to_completion(
        views.emotion_mix, Dataset(spark, data_dir).emotions, "emotion_mix"
    )


def stream_origin_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's activity and latest message, flagging inactive producers.

    Inactivity is measured against the latest record rather than the wall clock, so pausing the job doesn't
    trigger false alerts.
    """
    return _run_view_to_completion(
        views.origin_status, Dataset(spark, data_dir).messages, "origin_status"
    )


def stream_origin_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each producer's messages.

    An event-time gap of more than one minute ends a session. Sessions that are still open are included.
    """
    return _run_view_to_completion(
        views.origin_sessions, Dataset(spark, data_dir).messages, "origin_sessions"
    )


def stream_watermarked_second_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in one-second windows finalized by a ten-minute watermark.

    For consumers that can't handle updates. Counts are final and state is bounded, but late records are dropped.
    """
    work_dir = new_folder(spark, "closed-seconds")
    return (
        views.closed_seconds(
            Dataset(spark, data_dir).messages, f"{work_dir}/seconds", catch_up(work_dir)
        )
        .run()
        .read()
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream.

    Producer retries cause duplicates. Messages are compared on all four fields, regardless of JSON formatting.
    """
    topic = Dataset(spark, data_dir).messages
    work_dir = new_folder(spark, "distinct-messages")
    return (
        routing.start_deduplication(topic, f"{work_dir}/messages", catch_up(work_dir))
        .run()
        .read()
    )


def stream_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's delay and whether it was routed as late, ahead or on time.

    Isolates late and clock-skewed records from windowed jobs without dropping them.
    """
    topic = Dataset(spark, data_dir).messages
    work_dir = new_folder(spark, "late-split")
    routed_df = (
        routing.start_late_split(topic, f"{work_dir}/routes", catch_up(work_dir))
        .run()
        .read()
    )
    return routed_df.select(*OFFSET_COLUMNS, "event_id", "delay_ms", "route")


def stream_result_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join messages to the emotion stream and return each message's result count and first-result latency.

    Results must arrive within ten minutes to match. Unmatched messages show where inference lagged.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_folder(spark, "answers")
    return (
        start_result_matching(
            dataset.messages, dataset.emotions, work_dir, catch_up(work_dir)
        )
        .run()
        .read()
    )


def _run_view_to_completion(
    start: Callable[..., RunningJob], topic: Topic, name: str
) -> DataFrame:
    work_dir = new_folder(topic.spark, name)
    return start(topic, name, f"{work_dir}/view", catch_up(work_dir)).run().read()
