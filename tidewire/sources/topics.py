"""Topics: append-only record logs backed by Kafka or a directory of Parquet files.

Both backends expose the same schema, so jobs are backend-agnostic.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_element_at,
    zeroifnull,
)

from tidewire.sources.schemas import RECORD_SCHEMA, RECORD_COLUMN_TYPES
from tidewire.streaming.runtime import StreamSettings
from tidewire.tables.journal import Journal
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import broadcast_if_small, empty, path_exists

Offsets = Mapping[int, int]

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


class Topic(ABC):
    spark: SparkSession
    name: str

    @abstractmethod
    def read(
        self,
        start: Offsets | None = None,
        end: Offsets | None = None,
        committed_only: bool = False,
    ) -> DataFrame:
        """Read the topic as a batch without committing offsets.

        ``start`` (inclusive) and ``end`` (exclusive) map partitions to offsets. ``committed_only`` excludes
        records from aborted transactions.
        """

    @abstractmethod
    def stream(
        self, settings: StreamSettings, committed_only: bool = False
    ) -> DataFrame:
        """The topic as a stream, from the start position in ``settings``."""

    @abstractmethod
    def _send(self, records_df: DataFrame, label: str) -> bool:
        """Write keys, payloads and headers. Return False if ``label`` is recognized as already published."""

    def publish(self, records_df: DataFrame, label: str | None = None) -> int:
        """Publish ``payload``, plus ``record_key`` and ``headers`` if present. Return the number of records sent.

        ``label`` is the batch's idempotency key. Backends that support it skip retries of a published batch.
        """
        observation = Observation()
        columns = [
            (col(name) if name in records_df.columns else lit(None))
            .cast(RECORD_COLUMN_TYPES[name])
            .alias(name)
            for name in ("record_key", "payload", "headers")
        ]
        observed_df = records_df.select(columns).observe(
            observation, count("*").alias("records")
        )
        return (
            observation.get["records"]
            if self._send(observed_df, label or uuid.uuid4().hex)
            else 0
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector: credentials, ``minPartitions``, ``maxOffsetsPerTrigger`` and so on.
    When a batch read has start or end offsets, the connector requires them for every partition.
    """

    spark: SparkSession
    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, start=None, end=None, committed_only=False):
        offset_options = {
            "startingOffsets": (
                json.dumps({self.name: dict(start)}) if start else "earliest"
            ),
            "endingOffsets": json.dumps({self.name: dict(end)}) if end else "latest",
        }
        return self._load(self.spark.read.options(**offset_options), committed_only)

    def stream(self, settings, committed_only=False):
        reader = self.spark.readStream.options(startingOffsets=settings.start)
        if settings.consumer_group:
            reader = reader.options(groupIdPrefix=settings.consumer_group)
        return self._load(reader, committed_only)

    def _load(self, reader, committed_only: bool) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": (
                "read_committed" if committed_only else "read_uncommitted"
            ),
            "subscribe": self.name,
            "includeHeaders": "true",
            "failOnDataLoss": "false",
            **self.options,
        }
        kafka_cols = (
            "partition",
            "offset",
            "topic",
            "timestamp",
            "key",
            "value",
            "headers",
        )
        record_cols = (
            col(old).cast(dtype).alias(new)
            for old, (new, dtype) in zip(kafka_cols, RECORD_COLUMN_TYPES.items())
        )
        return reader.format("kafka").options(**options).load().select(*record_cols)

    def _send(self, records_df, label):
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.retries": "3",
            "topic": self.name,
            **self.options,
        }
        kafka_df = records_df.select(
            col("record_key").alias("key"),
            col("payload").alias("value"),
            col("headers").cast("array<struct<key:string,value:binary>>"),
        )
        kafka_df.write.format("kafka").options(**options).mode("append").save()
        return True


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a single Parquet file or an append-only Parquet directory.

    Retrying a completed write is a no-op, but retrying one that failed while committing its files can produce
    duplicates. An optional ``aborted`` column marks records from aborted transactions. If ``tasks`` is set,
    records are repartitioned to that many partitions after they are read.
    """

    spark: SparkSession
    name: str
    path: str
    files_per_batch: int | None = None
    tasks: int | None = None

    def read(self, start=None, end=None, committed_only=False):
        if not path_exists(self.spark, self.path):
            return empty(self.spark, RECORD_SCHEMA)
        records_df = self._load(self.spark.read, self.path, committed_only)
        offset = col("record_offset")
        if start:
            records_df = records_df.where(
                coalesce(offset >= _lookup_partition_offset(start), lit(True))
            )
        if end:
            records_df = records_df.where(
                coalesce(offset < _lookup_partition_offset(end), lit(True))
            )
        return records_df

    def stream(self, settings, committed_only=False):
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        records_df = self._load(reader, escape_stream_path(self.path), committed_only)
        if settings.start == "earliest":
            return records_df
        # Persist the topic's end offsets on the first run so that a restart doesn't skip newer records.
        initial_offsets = LoadFolder(
            self.spark, f"{settings.checkpoint}/start-{self.name}"
        )
        initial_offsets.append(get_end_offsets(self.read()), "latest")
        return filter_from_offsets(records_df, initial_offsets.read())

    def _load(self, reader, path: str, committed_only: bool) -> DataFrame:
        df = (
            reader.schema(f"{RECORD_SCHEMA}, aborted boolean")
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        if committed_only:
            df = df.where(~col("aborted").eqNullSafe(True))
        df = df.drop("aborted")
        return df.repartition(self.tasks) if self.tasks else df

    def _send(self, records_df, label):
        folder = LoadFolder(self.spark, self.path)
        end_offsets = expr(
            f"array({', '.join(map('{}L'.format, self._end_offsets(folder)))})"
        ).cast("array<bigint>")
        row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        output_df = records_df.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            (zeroifnull(get(end_offsets, spark_partition_id())) + row_index).alias(
                "record_offset"
            ),
            lit(self.name).alias("topic"),
            current_timestamp().alias("record_time"),
            "*",
        )
        return folder.append(output_df, label)

    def _end_offsets(self, folder: LoadFolder) -> list[int]:
        """Return the next offset for each partition.

        Offsets are persisted in a journal, so each write only has to scan the offsets of the previous write.
        """
        if not path_exists(self.spark, self.path):
            return []
        journal = Journal(self.spark, f"{self.path}/_ends")
        writes = folder.attempts()
        state = journal.latest() or {"sends": None, "ends": []}
        offsets = dict(enumerate(state["ends"]))
        if paths := (
            [self.path]
            if state["sends"] is None
            else [write.path for write in writes[state["sends"] :]]
        ):
            records_df = self.spark.read.schema(RECORD_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
            for partition, end_offset in get_end_offsets(records_df).collect():
                offsets[partition] = max(end_offset, offsets.get(partition, 0))
            state = {
                "sends": len(writes),
                "ends": [
                    offsets.get(i, 0) for i in range(max(offsets, default=-1) + 1)
                ],
            }
            journal.append(state)
        return state["ends"]


TOPIC_KINDS = {"kafka": KafkaTopic, "folder": FolderTopic}


def open_topic(
    spark: SparkSession, source_type: str, name: str, location: str
) -> Topic:
    """Open the topic ``name``. ``location`` is the Kafka bootstrap servers or a path, depending on ``source_type``."""
    if source_type not in TOPIC_KINDS:
        raise ValueError(
            f"Unknown kind of source {source_type!r}; expected one of {', '.join(TOPIC_KINDS)}"
        )
    return TOPIC_KINDS[source_type](spark, name, location)


def escape_stream_path(path: str) -> str:
    """Convert ``path`` to a glob that matches only itself, since file streams accept a single file only as a glob."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def get_end_offsets(records_df: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset``: its highest offset in ``records_df`` plus one."""
    return records_df.groupBy("partition_id").agg(
        (F.max("record_offset") + 1).alias("next_offset")
    )


def filter_from_offsets(records_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Keep records at or after their partition's ``next_offset``. Partitions without an offset are not filtered."""
    offsets_df = broadcast_if_small(offsets_df.select("partition_id", "next_offset"))
    is_unread = col("next_offset").isNull() | (
        col("record_offset") >= col("next_offset")
    )
    return (
        records_df.join(offsets_df, "partition_id", "left")
        .where(is_unread)
        .drop("next_offset")
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    offset_map = create_map(
        *(lit(value).cast("bigint") for pair in offsets.items() for value in pair)
    )
    return try_element_at(offset_map, col("partition_id"))
