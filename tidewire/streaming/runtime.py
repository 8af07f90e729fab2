"""Checkpoint, trigger and lifecycle management for streaming jobs."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewire.workspace import temporary_tables

# Keep unbounded state on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for one job. Jobs must not share a ``checkpoint`` directory.

    A batch is triggered every ``interval_seconds``; with ``None`` the job processes the available data and stops.
    ``start`` sets the starting offsets for a job with no saved offsets.
    """

    checkpoint: str
    interval_seconds: float | None = 30
    start: str = "earliest"
    consumer_group: str | None = None

    def __post_init__(self):
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"The start position must be earliest or latest, not {self.start!r}"
            )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )

    def batch_writer(
        self, df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Return a writer that calls ``write_batch(batch_df, label)`` per micro-batch. Replays reuse the same label.

        The label includes the query ID, since batch IDs restart from 0 with a new checkpoint.
        """

        def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "The query's id is not visible; PYSPARK_PIN_THREAD must not be turned off"
                )
            with temporary_tables():
                write_batch(batch_df, f"{query_id}-{batch_id}")

        return self.writer(df).foreachBatch(write_with_label)


def catch_up(folder: str, **settings) -> StreamSettings:
    """Return settings for a job that checkpoints under ``folder`` and stops after processing the available data."""
    return StreamSettings(f"{folder}/checkpoint", interval_seconds=None, **settings)


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def run(
        self, seconds: float | None = None, grace_seconds: float = 60
    ) -> "RunningJob":
        """Wait for the job to terminate, or stop it after ``seconds``. Query failures propagate to the caller.

        An in-flight batch gets ``grace_seconds`` to finish. If interrupted, it is replayed on restart.
        """
        try:
            if seconds is None:
                self.query.awaitTermination()
            elif not self.query.awaitTermination(seconds):
                self._finish_batch(time.monotonic() + grace_seconds)
        finally:
            self.query.stop()
        return self

    def _finish_batch(self, deadline: float) -> None:
        def get_progress_timestamp() -> str | None:
            progress = self.query.lastProgress
            return progress and progress.timestamp

        initial_timestamp = get_progress_timestamp()
        while (
            self.query.status["isTriggerActive"]
            and get_progress_timestamp() == initial_timestamp
            and time.monotonic() < deadline
        ):
            self.query.awaitTermination(0.1)


def start_update_query(
    aggregate_df: DataFrame,
    settings: StreamSettings,
    write_updates: Callable[[DataFrame, str], bool],
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation and pass each batch's updated rows to ``write_updates``, which may skip replays."""

    def write_batch(updates_df: DataFrame, label: str) -> None:
        if not write_updates(updates_df, label):
            # State is committed as a side effect of evaluating the batch, so a skipped batch must still be consumed.
            updates_df.write.format("noop").mode("append").save()

    with _use_rocksdb_state(aggregate_df.sparkSession):
        return settings.batch_writer(aggregate_df, write_batch).start(
            outputMode="update", queryName=name
        )


def stop_query(spark: SparkSession, name: str) -> None:
    """Stop the session's query called ``name``, if it is running."""
    if query := find_active_query(spark, name):
        query.stop()


def find_active_query(spark: SparkSession, name: str) -> StreamingQuery | None:
    return next((query for query in spark.streams.active if query.name == name), None)


@contextmanager
def _use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
