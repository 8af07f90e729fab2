"""Consumers that commit their offsets to a table, where other tools can inspect and update them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tidewire.operators.topic_audit import get_current_offsets
from tidewire.sources.schemas import RECORD_SCHEMA, SAVED_OFFSET_SCHEMA
from tidewire.sources.topics import Topic, get_end_offsets, filter_from_offsets
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.tables.loads import LoadFolder


class OffsetStore:
    """An offset commit log stored at ``path``, optionally extending the commit history in ``earlier``."""

    def __init__(
        self, spark: SparkSession, path: str, earlier: DataFrame | None = None
    ):
        self._saves = LoadFolder(spark, path, SAVED_OFFSET_SCHEMA)
        self._earlier = earlier

    def read(self) -> DataFrame:
        commits_df = self._saves.read()
        return (
            commits_df
            if self._earlier is None
            else commits_df.unionByName(self._earlier)
        )

    def positions(self, consumer: str) -> DataFrame:
        return get_current_offsets(self.read().where(col("consumer") == consumer))

    def save(self, consumer: str, offsets_df: DataFrame, label: str) -> None:
        max_save_id = self.read().agg(zeroifnull(F.max("save_id"))).scalar()
        commits_df = offsets_df.select(
            (max_save_id + 1 + monotonically_increasing_id()).alias("save_id"),
            lit(consumer).alias("consumer"),
            "partition_id",
            "next_offset",
            current_timestamp().alias("saved_at"),
        )
        self._saves.append(commits_df, label)


def start_consumer(
    topic: Topic,
    consumer: str,
    offset_store: OffsetStore,
    path: str,
    settings: StreamSettings,
) -> RunningJob:
    """Stream the records that ``consumer`` has not read to ``path``, committing offsets after each batch is written.

    A partition with a missing or expired offset is read from its earliest record.
    """
    sink = LoadFolder(topic.spark, path, RECORD_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.append(batch_df, label)
        offset_store.save(
            consumer, get_end_offsets(sink.read(sink.loads(label))), label
        )

    unread_df = filter_from_offsets(
        topic.stream(settings), offset_store.positions(consumer)
    )
    return RunningJob(
        settings.batch_writer(unread_df, process_batch).start(), sink.read
    )
