"""A replica of the keyed table, maintained from its change data capture (CDC) topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType, StructType

from tidewire.operators.changes import (
    KEY,
    snapshot_to_changes,
    get_latest_changes,
    decode_changes,
    after_image,
)
from tidewire.sources.schemas import OFFSET_COLUMNS, STORED_MESSAGE_SCHEMA
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.tables.keyed import KeyedTable
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import materialize

# The latest change per key. A deleted key keeps a tombstone (null row) so that an older change can't restore it.
_ENTRY_SCHEMA = (
    StructType()
    .add(KEY, StringType())
    .add("seq", LongType())
    .add("partition_id", LongType())
    .add("record_offset", LongType())
    .add("row", STORED_MESSAGE_SCHEMA)
)
_TOTALS_SCHEMA = "origin_id string, messages bigint, texts bigint, characters bigint"
_QUARANTINE_SCHEMA = "partition_id bigint, record_offset bigint, payload binary"


class Replica:
    """A replica stored in ``folder``, with a quarantine table and optional per-producer totals.

    Totals only reflect batches applied with ``with_totals`` set, so once enabled it must stay enabled.
    """

    def __init__(self, spark: SparkSession, folder: str, with_totals: bool = False):
        self._entries = KeyedTable(spark, f"{folder}/rows", [KEY], _ENTRY_SCHEMA)
        self._totals = (
            KeyedTable(spark, f"{folder}/totals", ["origin_id"], _TOTALS_SCHEMA)
            if with_totals
            else None
        )
        self._quarantine = LoadFolder(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA)

    def start(
        self, snapshot_df: DataFrame, change_topic: Topic, settings: StreamSettings
    ) -> RunningJob:
        """Bootstrap the replica from ``snapshot_df`` if it does not exist, then consume ``change_topic``."""
        self._entries.create(
            snapshot_to_changes(snapshot_df)
            .withColumnRenamed("after", "row")
            .to(_ENTRY_SCHEMA)
        )
        if self._totals:
            self._totals.create(
                _sum_deltas(
                    self._entries.read().select(
                        _totals_delta(col("row"), 1).alias("part")
                    )
                )
            )
        return RunningJob(
            settings.batch_writer(change_topic.stream(settings), self.apply).start(),
            self.rows,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge one batch. The rows are written last, so a replay derives the other outputs from the same state."""
        if self._entries.has(label):
            return
        is_invalid = col(KEY).isNull()
        events_df = decode_changes(batch_df, keep=[*OFFSET_COLUMNS, "payload"])
        events_df = events_df.withColumns(
            {"row": after_image(), "payload": when(is_invalid, col("payload"))}
        )
        events_df = materialize(events_df.select(*_ENTRY_SCHEMA.names, "payload"))
        self._quarantine.append(
            events_df.where(is_invalid).select(*OFFSET_COLUMNS, "payload"), label
        )

        updates_df = self._newer_than_stored(
            events_df.where(~is_invalid).select(_ENTRY_SCHEMA.names)
        )
        if self._totals:
            updates_df = materialize(updates_df)
            self._totals.upsert(self._changed_totals(updates_df), label)
        self._entries.upsert(updates_df.select(_ENTRY_SCHEMA.names), label)

    def rows(self) -> DataFrame:
        """Return the replica's current rows, excluding tombstones."""
        return self._entries.read().dropna(subset=["row"]).select("row.*")

    def quarantined(self) -> DataFrame:
        """Return the records rejected as invalid change events."""
        return self._quarantine.read()

    def origin_totals(self) -> DataFrame:
        """Return message and character counts for each producer that has rows in the replica."""
        if not self._totals:
            raise ValueError("This replica keeps no totals")
        return (
            self._totals.read()
            .where(col("messages") > 0)
            .select(
                "origin_id",
                col("messages").alias("total_messages"),
                when(col("texts") > 0, col("characters")).alias("total_characters"),
            )
        )

    def _newer_than_stored(self, changes_df: DataFrame) -> DataFrame:
        """Return each key's latest change if it supersedes the stored one, with the stored row in ``replaces``."""
        precedence = struct(
            "seq", *(bitwise_not(name).alias(name) for name in OFFSET_COLUMNS)
        )
        stored_df = self._entries.read(wanted=changes_df.select(KEY).distinct())
        stored_df = stored_df.select(
            KEY, precedence.alias("stored_precedence"), col("row").alias("replaces")
        )
        joined_df = get_latest_changes(changes_df).join(stored_df, KEY, "left")
        return joined_df.where(
            col("stored_precedence").isNull() | (precedence > col("stored_precedence"))
        )

    def _changed_totals(self, updates_df: DataFrame) -> DataFrame:
        """Compute totals by retracting stored rows and adding new ones, since an event's before image may be stale."""
        row_deltas = array(
            _totals_delta(col("replaces"), -1), _totals_delta(col("row"), 1)
        )
        deltas_df = _sum_deltas(updates_df.select(explode(row_deltas).alias("part")))
        current_totals_df = self._totals.read(wanted=deltas_df)
        return _sum_deltas(
            deltas_df.unionByName(current_totals_df).select(struct("*").alias("part"))
        )


def _totals_delta(row: Column, sign: int) -> Column:
    """Return a row's signed contribution to its producer's totals, or null if the row is null."""
    return when(
        row.isNotNull(),
        struct(
            row["origin_id"].alias("origin_id"),
            lit(sign).alias("messages"),
            (sign * row["message"].isNotNull().cast("int")).alias("texts"),
            (sign * zeroifnull(length(row["message"]))).alias("characters"),
        ),
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("messages", "texts", "characters"))
    return deltas_df.dropna().select("part.*").groupBy("origin_id").agg(*sums)
