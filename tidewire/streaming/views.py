"""Materialized views maintained incrementally from streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    lit,
    unix_millis,
    window,
)
from pyspark.sql.types import StructType

from tidewire.functions.times import UNIT_MS, floor_to, from_epoch_ms
from tidewire.operators import activity, volume
from tidewire.operators.decode import (
    decode_typed,
    decode_emotion_results,
    valid_messages,
)
from tidewire.sources.schemas import ARRIVAL_ORDER_COLUMNS, from_sql_types, identifier
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import (
    RunningJob,
    StreamSettings,
    start_update_query,
    stop_query,
)
from tidewire.streaming.sinks import start_file_sink
from tidewire.tables.journal import Journal
from tidewire.tables.keyed import KeyedTable

# Transforms applied to a view's stored rows on read. Keyed by name so that other processes can apply the same one.
_VIEW_TRANSFORMS = {
    "as_stored": lambda df: df,
    "in_time_order": lambda df: df.orderBy(asc_nulls_last("window_start")),
    "emotion_mix": activity.emotion_mix,
    "flag_silent": activity.flag_silent,
    "sessions": activity.sessions,
}


def create_view(
    name: str,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    path: str,
    settings: StreamSettings,
    transform_name: str = "as_stored",
    **options: int,
) -> RunningJob:
    """Materialize ``aggregate_df`` at ``path`` as the SQL view ``name``, applying ``transform_name`` on read.

    Any existing view with that name is replaced. There is no watermark, so late records always update their
    group. Each batch upserts only the groups it changed, so ``path`` and the checkpoint must stay in sync:
    reuse both to resume a view, and replace both to redefine it.
    """
    spark = aggregate_df.sparkSession
    stop_query(spark, _view_query_name(name))
    table = KeyedTable(spark, path, keys, aggregate_df.schema)
    definition = {
        "keys": list(keys),
        "schema": aggregate_df.schema.jsonValue(),
        "present": transform_name,
        "options": options,
    }
    _open_definition_journal(spark, path).append({"name": name, **definition})

    def read_view() -> DataFrame:
        return _VIEW_TRANSFORMS[transform_name](table.read(), **options)

    def upsert_and_refresh(updates_df: DataFrame, label: str) -> bool:
        written = table.upsert(updates_df, label)
        read_view().createOrReplaceTempView(name)
        return written

    read_view().createOrReplaceTempView(name)
    return RunningJob(
        start_update_query(
            aggregate_df, settings, upsert_and_refresh, _view_query_name(name)
        ),
        read_view,
    )


def open_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Register the view that another session maintains at ``path`` as the temporary view ``name``, and return it.

    The result is a read-only snapshot as of the last committed batch. Reopen the view to refresh it.
    """
    definition = _load_view_definition(spark, path, name)
    table = KeyedTable(
        spark, path, definition["keys"], StructType.fromJson(definition["schema"])
    )
    view_df = _VIEW_TRANSFORMS[definition["present"]](
        table.read(), **definition["options"]
    )
    view_df.createOrReplaceTempView(name)
    return view_df


def drop_view(spark: SparkSession, path: str, name: str) -> None:
    """Stop a view's query in this session and unregister the view so no session can open it. Its files are retained."""
    _load_view_definition(spark, path, name)
    stop_query(spark, _view_query_name(name))
    _open_definition_journal(spark, path).append({"name": None})
    spark.catalog.dropTempView(name)


def messages_per_second(
    topic: Topic, name: str, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain message and character counts per second of event time. Malformed records count under a null window."""
    messages_df = decode_typed(
        topic.stream(settings),
        from_sql_types({"message": "VARCHAR", "created_at": "TIMESTAMP"}),
    )
    return create_view(
        name,
        volume.per_second(messages_df),
        ["window_start"],
        path,
        settings,
        "in_time_order",
    )


def sliding_sentiment(
    topic: Topic,
    name: str,
    path: str,
    settings: StreamSettings,
    length: str = "5 minutes",
    slide: str = "1 minute",
) -> RunningJob:
    """Maintain sentiment counts over sliding event-time windows."""
    counts_df = activity.sliding_sentiment(
        _stream_committed_messages(topic, settings), length, slide
    )
    return create_view(name, counts_df, ["window_start"], path, settings)


def emotion_mix(
    topic: Topic, name: str, path: str, settings: StreamSettings
) -> RunningJob:
    """Maintain the emotion distribution per minute of event time, from a topic of emotion results."""
    counts_df = activity.emotions_per_minute(
        decode_emotion_results(topic.stream(settings))
    )
    return create_view(
        name, counts_df, ["minute_start", "emotion"], path, settings, "emotion_mix"
    )


def origin_status(
    topic: Topic,
    name: str,
    path: str,
    settings: StreamSettings,
    silence_ms: int = UNIT_MS["hour"],
) -> RunningJob:
    """Maintain each producer's activity metrics, latest message and inactivity flag."""
    activity_df = activity.origin_activity(_stream_committed_messages(topic, settings))
    return create_view(
        name,
        activity_df,
        ["origin_id"],
        path,
        settings,
        "flag_silent",
        silence_ms=silence_ms,
    )


def origin_sessions(
    topic: Topic,
    name: str,
    path: str,
    settings: StreamSettings,
    gap_ms: int = UNIT_MS["minute"],
) -> RunningJob:
    """Maintain each producer's sessions, including open ones. A late message can extend a session or merge two."""
    partial_sessions_df = activity.aggregate_partial_sessions(
        _stream_committed_messages(topic, settings), gap_ms
    )
    return create_view(
        name,
        partial_sessions_df,
        ["origin_id", "stretch"],
        path,
        settings,
        "sessions",
        gap_ms=gap_ms,
    )


def closed_seconds(
    topic: Topic,
    path: str,
    settings: StreamSettings,
    watermark_delay: str = "10 minutes",
    max_ahead_ms: int = UNIT_MS["minute"],
) -> RunningJob:
    """Append each one-second window's final message count once the watermark passes it, then evict its state.

    Messages that arrive after their window closes are dropped. So are those timestamped more than ``max_ahead_ms``
    ahead of their record time, since a single one could advance the watermark past every open window.
    """
    is_within_skew_limit = (
        col("created_at") <= unix_millis("record_time") + max_ahead_ms
    )
    messages_df = _stream_committed_messages(topic, settings).where(
        is_within_skew_limit
    )
    # Spark's watermark starts at the Unix epoch, so clamp earlier times to it to avoid dropping them as late at once.
    event_times_df = messages_df.select(
        floor_to(from_epoch_ms(col("created_at")), "second").alias("window_start"),
        from_epoch_ms(greatest("created_at", lit(0))).alias("event_time"),
    )
    counts_df = (
        event_times_df.dropna()
        .withWatermark("event_time", watermark_delay)
        .groupBy(window("event_time", "1 second"), "window_start")
        .agg(count("*").alias("total_messages"))
    )
    return start_file_sink(counts_df.drop("window"), path, settings)


def _stream_committed_messages(topic: Topic, settings: StreamSettings) -> DataFrame:
    return valid_messages(
        topic.stream(settings, committed_only=True), keep=ARRIVAL_ORDER_COLUMNS
    )


def _open_definition_journal(spark: SparkSession, path: str) -> Journal:
    return Journal(spark, f"{path}/_definition")


def _load_view_definition(spark: SparkSession, path: str, name: str) -> dict:
    definition = _open_definition_journal(spark, path).latest()
    if definition is None or definition["name"] != name:
        raise LookupError(f"There is no view {name!r} at {path}")
    return definition


def _view_query_name(view_name: str) -> str:
    return f"view_{identifier(view_name)}"
