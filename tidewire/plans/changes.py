"""Plans for the keyed table and its change data capture (CDC) topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs.backfill import backfill, backfilled_rows
from tidewire.jobs.keyed_writes import upsert
from tidewire.operators import changes
from tidewire.operators.changes import KEY, image_columns, usable_changes
from tidewire.plans.dataset import CHANGE_TOPIC, Dataset, create_topic
from tidewire.sources.schemas import (
    OFFSET_COLUMNS,
    STORED_MESSAGE_SCHEMA,
    select_fields,
)
from tidewire.streaming.replica import Replica
from tidewire.streaming.routing import start_change_routing
from tidewire.streaming.runtime import catch_up
from tidewire.tables.loads import write_latest_version
from tidewire.workspace import materialize_result, new_folder, temporary_tables

AS_OF = datetime(2024, 1, 31, 12)

_VALUE_COLUMNS = [name for name in STORED_MESSAGE_SCHEMA.names if name != KEY]


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into the keyed table and return the stored rows.

    Equivalent to applying the writes sequentially, including partial updates, rollbacks and audit timestamps.
    """
    data = Dataset(spark, data_dir)
    return upsert(
        new_folder(spark, "keyed-table"),
        data.table("db_writes"),
        [KEY],
        data.table("db_messages"),
    ).read()


def change_capture_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log and return the published change events.

    Each committed write emits one event with before and after row images, so consumers also see the overwritten
    values.
    """
    data = Dataset(spark, data_dir)
    topic = create_topic(spark, CHANGE_TOPIC)
    upsert(
        new_folder(spark, "keyed-table"),
        data.table("db_writes"),
        [KEY],
        data.table("db_messages"),
        topic,
    )
    events = changes.decode_changes(topic.read())
    return events.select(
        "seq", "action", "committed_at", KEY, *image_columns(_VALUE_COLUMNS)
    )


def change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a change topic from the keyed table and return the published rows, numbered in cursor order.

    Gives new consumers the rows that predate the feed. The cursor lets an interrupted run resume.
    """
    topic = create_topic(spark, CHANGE_TOPIC)
    backfill(
        Dataset(spark, data_dir).table("db_messages"),
        topic,
        new_folder(spark, "backfill-cursor"),
    )
    return backfilled_rows(topic.read())


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of the change topic into typed columns.

    Useful for inspecting the feed. A malformed field becomes null without affecting the other fields.
    """
    events = changes.decode_changes(Dataset(spark, data_dir).changes.read())
    return events.select(
        *OFFSET_COLUMNS,
        "action",
        "seq",
        "committed_at",
        *image_columns(STORED_MESSAGE_SCHEMA.names),
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change topic's record counts and the keyed table's row count.

    A quick reconciliation check between the feed and the table.
    """
    data = Dataset(spark, data_dir)
    return changes.change_counts(data.changes.read(), data.table("db_messages"))


def change_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change topic's hourly throughput and its lag behind the database.

    Delivery lag is a lower bound on the replication lag of any replica.
    """
    records = Dataset(spark, data_dir).changes.read()
    return changes.delivery_report(
        changes.decode_changes(
            records, select_fields(STORED_MESSAGE_SCHEMA, KEY), keep=["record_time"]
        )
    )


def change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the change stream to three outputs by action and read them back.

    Lets consumers read only inserts or only deletes. No record is dropped.
    """
    folder = new_folder(spark, "change-routes")
    return (
        start_change_routing(
            Dataset(spark, data_dir).changes, f"{folder}/routes", catch_up(folder)
        )
        .run()
        .read()
    )


def change_apply_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream to a replica of the keyed table and return its rows.

    Keeps the highest ``seq`` per key, so late and duplicate events are safe. Malformed events are quarantined.
    """
    return _build_synced_replica(spark, data_dir, with_totals=False).rows()


def change_maintained_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and character totals per producer, maintained incrementally from the change stream.

    Updates and deletes retract the old row's contribution, so the totals never need a full recompute.
    """
    return _build_synced_replica(spark, data_dir, with_totals=True).origin_totals()


@temporary_tables()
def change_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the keyed table's version history (SCD Type 2).

    Each version records the changes that opened and closed it, for audits and point-in-time joins.
    """
    return write_latest_version(
        changes.version_history(*_load_snapshot_and_changes(spark, data_dir)),
        new_folder(spark, "history"),
    )


def keyed_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the state of the keyed table at ``as_of``.

    Uses commit time rather than arrival time.
    """
    return changes.table_as_of(*_load_snapshot_and_changes(spark, data_dir), as_of)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes relative to the snapshot.

    This is the minimal set of statements that syncs a stale copy. Changes that cancel out are omitted.
    """
    net_changes = changes.compute_net_changes(
        *_load_snapshot_and_changes(spark, data_dir)
    )
    return net_changes.select(KEY, "action", *image_columns(_VALUE_COLUMNS))


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that indicate a missing earlier event.

    A gap in the feed is only detectable when a change is inconsistent with the row's previous state in the log.
    """
    return materialize_result(
        lambda: changes.find_inconsistent_changes(
            *_load_snapshot_and_changes(spark, data_dir)
        )
    )


def _load_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.table("db_messages"), usable_changes(data.changes.read())


def _build_synced_replica(
    spark: SparkSession, data_dir: str, with_totals: bool
) -> Replica:
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "replica")
    replica = Replica(spark, folder, with_totals)
    replica.start(data.table("db_messages"), data.changes, catch_up(folder)).run()
    return replica
