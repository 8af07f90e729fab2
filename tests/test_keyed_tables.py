"""Tests for table storage, upserts, change data capture (CDC) and backfills."""

import random
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import odd_tables as odd
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.plans import SQL
from tests.support.records import create_df, send_payloads
from tidewire.jobs.backfill import backfill, backfilled_rows
from tidewire.jobs.keyed_writes import upsert
from tidewire.operators import changes
from tidewire.operators.upsert import changes_from_writes
from tidewire.plans.dataset import Dataset, create_topic
from tidewire.sources.topics import FolderTopic
from tidewire.tables.keyed import KeyedTable
from tidewire.tables.loads import LoadFolder

T1, T2, T3 = (datetime(2024, 1, 31, hour) for hour in (1, 2, 3))
WRITE_SCHEMA = "write_id bigint, written_at timestamp_ntz, rolled_back boolean, supplied array<string>"


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def test_failed_load_is_not_visible_and_can_be_retried(spark, tmp_path):
    folder = LoadFolder(spark, str(tmp_path), "id bigint")
    folder.append(spark.range(1), "first")
    with pytest.raises(PySparkException):
        folder.append(
            spark.range(9).select(expr("10 div (id - 5)").alias("id")), "second"
        )
    uncommitted_writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/load_id=0000000007-second")
    assert rows_of(folder.read()) == [(0,)]
    assert folder.append(spark.range(1, 2), "second")
    assert_same_rows(folder.read(number_column="number"), [(0, 0), (1, 8)])


def test_load_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        LoadFolder(spark, str(tmp_path)).append(spark.range(1), "../other")


def test_upsert_replaces_rows_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for step, keys in enumerate(
        [["a", None], ["a", "b"], [None], [], ["c", "b"], ["a"]]
    ):
        assert table.upsert(
            create_df(spark, [(key, step) for key in keys], "key string, step int"),
            f"s{step}",
        )
        expected |= dict.fromkeys(keys, step)
        assert_same_rows(table.read(), list(expected.items()))
    assert not table.upsert(create_df(spark, [("a", -1)], "key string, step int"), "s0")
    assert_same_rows(
        table.read(wanted=create_df(spark, [(None,), ("a",)], "key string")),
        [(None, 2), ("a", 5)],
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    expected = dict.fromkeys(range(100), -1)
    table.create(create_df(spark, expected.items(), "id int, step int"))
    snapshot_files = set(table.read().inputFiles())
    for step, key in enumerate([5, 200, 5, 6]):
        table.upsert(create_df(spark, [(key, step)], "id int, step int"), f"s{step}")
        expected[key] = step
    assert_same_rows(table.read(), list(expected.items()))
    assert snapshot_files < set(table.read().inputFiles())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_upsert_creates_table_with_composite_key(spark, tmp_path):
    value_columns = ["origin_id", "message", "created_at"]
    writes = [
        (1, T1, False, value_columns, "eu", 1, "o", "first", 1700000000999),
        (2, T2, False, ["message"], "eu", 1, None, None, None),
        (3, T3, True, value_columns, "eu", 1, "x", "rolled back", 0),
        (4, T3, False, ["message"], "us", 1, "ignored", "other", 0),
        (5, T3, False, value_columns, None, 1, "x", "no key", 0),
    ]
    schema = f"{WRITE_SCHEMA}, region string, id int, origin_id string, message string, created_at bigint"
    table = upsert(str(tmp_path), create_df(spark, writes, schema), ["region", "id"])
    expected = [
        ("eu", 1, "o", None, datetime(2023, 11, 14, 22, 13, 20), T1, T2),
        ("us", 1, None, "other", None, T3, T3),
    ]
    assert_same_rows(table.read(), expected)


@pytest.mark.parametrize("min_slice_rows", [5, 100_000])
def test_updated_at_matches_sequential_reference(spark, configure, min_slice_rows):
    configure({"spark.tidewire.minSliceRows": min_slice_rows})
    rng = random.Random(min_slice_rows)
    snapshot = odd.make_stored_rows(rng)
    writes = odd.writes(rng, 3000)
    current = {row["event_id"]: row["updated_at"] for row in snapshot.to_pylist()}
    expected = []
    for write in writes.sort_by("write_id").to_pylist():
        key = write["event_id"]
        if key is not None and not write["rolled_back"]:
            old_ts = current.get(key)
            new_ts = (
                write["updated_at"]
                if "updated_at" in write["supplied"]
                else current.get(key, write["written_at"])
            )
            current[key] = (
                write["written_at"]
                if old_ts is not None and new_ts == old_ts
                else new_ts
            )
            expected.append((write["write_id"], old_ts, current[key]))
    changes_df = changes_from_writes(
        spark.createDataFrame(snapshot), spark.createDataFrame(writes), ["event_id"]
    )
    assert_same_rows(
        changes_df.select("seq", *changes.image_columns(["updated_at"])), expected
    )


def test_batched_upserts_recover_from_crash_without_losing_changes(
    spark, odd_tables, tmp_path
):
    data = Dataset(spark, odd_tables)
    topic = create_topic(spark, "cdc")
    writes_df = data.table("db_writes")
    snapshot_df = data.table("db_messages")

    def run_upsert(batch_df):
        return upsert(str(tmp_path), batch_df, ["event_id"], snapshot_df, topic)

    table = run_upsert(writes_df.where("write_id < 700"))
    rows_before_crash = rows_of(table.read())
    with patch.object(KeyedTable, "upsert", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        run_upsert(writes_df)
    assert_same_rows(table.read(), rows_before_crash)

    run_upsert(writes_df)
    assert_matches_sql(run_upsert(writes_df).read(), SQL["keyed_upsert"], odd_tables)
    published_df = changes.usable_changes(topic.read())
    assert (
        published_df.count()
        == writes_df.where("NOT rolled_back AND event_id IS NOT NULL").count()
    )
    assert_same_rows(changes.apply_changes(snapshot_df, published_df), table.read())


def test_snapshot_diff_equals_net_changes(spark, odd_tables):
    data = Dataset(spark, odd_tables)
    old_df = data.table("db_messages")
    changes_df = changes.usable_changes(data.changes.read())
    new_df = changes.apply_changes(old_df, changes_df)
    assert_same_rows(
        changes.diff_tables(old_df, new_df, ["event_id"]),
        changes.compute_net_changes(old_df, changes_df),
    )


def test_duplicate_change_uses_commit_time_of_first_delivery(
    spark, empty_tables, tmp_path
):
    change = {"action": "insert", "seq": 1, "after": {"event_id": "e"}}
    send_payloads(
        tmp_path,
        change | {"committed_at": T3.isoformat()},
        change | {"committed_at": T1.isoformat()},
    )
    changes_df = changes.usable_changes(FolderTopic(spark, "cdc", str(tmp_path)).read())
    snapshot_df = Dataset(spark, empty_tables).table("db_messages")
    assert [
        changes.table_as_of(snapshot_df, changes_df, as_of).count()
        for as_of in (T2, T3)
    ] == [0, 1]


def test_table_as_of_rejects_time_zone_aware_timestamp(spark):
    with pytest.raises(ValueError, match="zone"):
        changes.table_as_of(spark.range(0), spark.range(0), T1.astimezone())


def test_backfill_resumes_with_tied_and_null_cursor_values(spark, odd_tables, tmp_path):
    source_df = Dataset(spark, odd_tables).table("db_messages")
    topic = create_topic(spark, "cdc")
    assert source_df.where("updated_at IS NULL").count() > 1

    def run_backfill(rows_per_step, max_steps=None):
        return backfill(source_df, topic, str(tmp_path), rows_per_step, max_steps)

    def crash_on_cursor_write(folder, *args):
        if folder.path == str(tmp_path):
            raise SimulatedCrash
        return original_append(folder, *args)

    original_append = LoadFolder.append
    assert run_backfill(4, max_steps=2) == 8
    with patch.object(LoadFolder, "append", crash_on_cursor_write), pytest.raises(
        SimulatedCrash
    ):
        run_backfill(11)
    assert [run_backfill(11, max_steps=1), run_backfill(11), run_backfill(11)] == [
        0,
        1,
        0,
    ]
    assert_matches_sql(
        backfilled_rows(topic.read()), SQL["change_backfill"], odd_tables
    )
    assert changes.decode_changes(topic.read()).dropna(subset=["before"]).isEmpty()


def test_backfill_publishes_exactly_once_when_table_and_batch_size_change_after_crash(
    spark, odd_tables, tmp_path
):
    source_df = Dataset(spark, odd_tables).table("db_messages")
    topic = create_topic(spark, "cdc")
    new_df = create_df(
        spark,
        [("new", None, None, None, None, T1), ("zz", None, None, None, None, None)],
        source_df.schema,
    )

    def crash_after_publish(*args):
        original_publish(*args)
        raise SimulatedCrash

    original_publish = FolderTopic.publish
    with patch.object(FolderTopic, "publish", crash_after_publish), pytest.raises(
        SimulatedCrash
    ):
        backfill(source_df, topic, str(tmp_path))
    assert [
        backfill(source_df.union(new_df), topic, str(tmp_path), 1, max_steps=2)
        for _ in range(3)
    ] == [1, 1, 0]
    published_df = backfilled_rows(topic.read())
    assert_same_rows(published_df.select(source_df.columns), source_df.union(new_df))
    assert_same_rows(published_df.select("row_no"), list(zip(range(1, 23))))
