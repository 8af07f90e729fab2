"""Tests for streaming triggers, shutdown, named views and sinks, and behavior beyond the final output."""

import csv
import json
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, rows_of
from tests.support.odd_tables import TEXTS
from tests.support.records import NOON, NOON_MS, message, send_payloads
from tidewire.operators.decode import decode_json
from tidewire.operators.sentiment import sentiment_results
from tidewire.plans import lake
from tidewire.plans.dataset import PLAN_CLOCK, Dataset, create_topic
from tidewire.sources.schemas import MESSAGE_SCHEMA
from tidewire.sources.topics import FolderTopic
from tidewire.streaming import enrich, relations, routing, sinks, views
from tidewire.streaming.consumers import OffsetStore, start_consumer
from tidewire.streaming.ingest import start_archive, start_lake_ingest
from tidewire.streaming.replica import Replica
from tidewire.streaming.runtime import StreamSettings, catch_up
from tidewire.workspace import create_isolated_session


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def topic(spark, inbox):
    return FolderTopic(spark, "message", str(inbox))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def once(tmp_path):
    return catch_up(str(tmp_path))


@pytest.fixture
def ongoing(spark, tmp_path):
    yield StreamSettings(str(tmp_path / "checkpoint"), interval_seconds=0.1)
    for query in spark.streams.active:
        query.stop()


def test_every_payload_gets_one_sentiment_result(topic, inbox):
    raw_text_cases = {
        "plain bad text": "Negative",
        "true love": "Positive",
        "": "Neutral",
    }
    raw_text_cases |= {'{"message":"good"} x': "Neutral"}
    raw_text_cases |= {'{"x":"a good day"}': "Positive", '{"x":"good"}': "Neutral"}
    error_cases = dict.fromkeys(
        ['{"message":null}', '{"message":5}', "[1]", '"good"', "5", "null"], "Error"
    )
    send_payloads(inbox, {"message": "so\tsad"}, None, *raw_text_cases, *error_cases)
    expected = {"so\tsad": "Negative", "None": "Error"} | raw_text_cases | error_cases
    timestamps = (1706745600000, "2024-02-01 00:00:00")
    assert_same_rows(
        sentiment_results(topic.read(), PLAN_CLOCK),
        [(*pair, *timestamps) for pair in expected.items()],
    )


def test_view_updates_after_each_batch_and_stops_when_dropped(
    spark, topic, inbox, out, ongoing
):
    def epoch_time(seconds):
        return datetime(1970, 1, 1, 0, 0, seconds)

    replaced_job = views.messages_per_second(topic, "per_second", out, ongoing)
    job = views.messages_per_second(topic, "per_second", out, ongoing)
    assert not replaced_job.query.isActive
    assert spark.table("per_second").isEmpty()

    send_payloads(
        inbox,
        message("ab", 1000),
        message(None, 1999),
        message("x", None),
        message("c", 20_000),
    )
    job.query.processAllAvailable()
    assert rows_of(spark.table("per_second")) == [
        (epoch_time(1), 2, 2),
        (epoch_time(20), 1, 1),
        (None, 1, 1),
    ]

    send_payloads(inbox, message("late", 1500))
    job.query.processAllAvailable()
    assert rows_of(spark.table("per_second")) == [
        (epoch_time(1), 6, 3),
        (epoch_time(20), 1, 1),
        (None, 1, 1),
    ]

    assert_same_rows(
        relations.export_snapshot(spark, "per_second", f"{out}-export"), job.read()
    )
    assert any(
        name.startswith("rocksdb")
        for name in job.query.lastProgress.stateOperators[0].customMetrics
    )

    reader_session = create_isolated_session(spark)
    views.open_view(reader_session, out, "per_second")
    assert (
        rows_of(reader_session.table("per_second")) == rows_of(job.read())
        and not reader_session.streams.active
    )

    views.drop_view(spark, out, "per_second")
    with pytest.raises(LookupError):
        views.open_view(reader_session, out, "per_second")
    assert not job.query.isActive
    assert not spark.catalog.tableExists("per_second")


def test_closed_window_is_written_once_and_never_updated(topic, inbox, out, once):
    def send_and_run(*seconds_after_noon):
        messages = (
            message(created_at=NOON_MS + 1000 * seconds)
            for seconds in seconds_after_noon
        )
        send_payloads(inbox, *messages, record_time=NOON + timedelta(hours=1))
        closed_windows = rows_of(views.closed_seconds(topic, out, once).run().read())
        return sorted(
            ((start - NOON.replace(tzinfo=None)).total_seconds(), count)
            for start, count in closed_windows
        )

    assert send_and_run(0, 0, 300, 10**6) == []
    assert send_and_run(0, 700) == [(0, 3)]
    assert send_and_run(0, 300, 1400) == [(0, 3), (300, 2), (700, 1)]


def test_job_stops_after_timeout(topic, inbox, out, ongoing):
    send_payloads(inbox, message("hi"))
    job = start_lake_ingest(topic, {"message": "string"}, "json", out, ongoing)
    job.query.processAllAvailable()
    assert not job.run(seconds=0.3).query.isActive
    assert job.query.exception() is None
    assert rows_of(job.read()) == [("hi",)]


def test_new_checkpoint_is_not_treated_as_replay(spark, topic, inbox, tmp_path):
    send_payloads(inbox, message())
    target = create_topic(spark, "results")
    for attempt in ("first", "second"):
        enrich.start_sentiment(topic, target, catch_up(str(tmp_path / attempt))).run()
    assert target.read().count() == 2


def test_progress_report_includes_batches_beyond_spark_retention_limit(
    spark, configure, tmp_path
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": 2})
    files_per_batch = spark.sparkContext.defaultParallelism
    for _ in range(2 * files_per_batch + 1):
        send_payloads(tmp_path / "message_topic.parquet", "ab", "cde")
    batches = lake.stream_progress_report(spark, str(tmp_path)).collect()
    expected = [
        (i, 2 * num_files, 5 * num_files)
        for i, num_files in enumerate([files_per_batch, files_per_batch, 1])
    ]
    assert [
        (batch.batch_id, batch.input_rows, batch.payload_bytes) for batch in batches
    ] == expected
    ((partition, min_offset, max_offset, record_count),) = batches[-1].offsets
    assert (partition, max_offset - min_offset, record_count) == (0, 1, 2)
    assert all(batch.duration_ms > 0 and batch.rows_per_second > 0 for batch in batches)


def test_create_sink_is_idempotent_and_drop_preserves_files(spark, inbox, out, ongoing):
    relations.create_source(spark, "notes", {"stale": "INT"}, "folder", str(inbox))
    relations.create_source(
        spark, "notes", {"message": "VARCHAR"}, "folder", str(inbox), ongoing
    )
    job = relations.create_sink(spark, "notes", "export", out, ongoing)
    assert (
        relations.create_sink(spark, "notes", "export", out, ongoing).query.runId
        == job.query.runId
    )
    send_payloads(inbox, message("hi"))
    job.query.processAllAvailable()
    relations.drop_sink(spark, "export")
    relations.drop_source(spark, "notes")
    assert not job.query.isActive and not spark.catalog.tableExists("notes")
    assert rows_of(job.read().select("message")) == [("hi",)]


def test_rejects_invalid_names_and_formats(spark, topic, out, once):
    for invalid_call in (
        lambda: relations.create_source(
            spark, "my-topic", {"a": "INT"}, "folder", topic.path
        ),
        lambda: relations.create_sink(spark, "a b", "export", out, once),
        lambda: relations.create_sink(spark, "notes", "ex;port", out, once),
        lambda: views.messages_per_second(topic, "per second", out, once),
        lambda: start_archive(topic, out, "yaml", once),
        lambda: start_lake_ingest(topic, {"a": "string"}, "yaml", out, once),
        lambda: sinks.start_table_sink(topic.stream(once), "no_namespace", once),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_text_files_roll_over_at_size_limit(topic, inbox, tmp_path, out, once):
    send_payloads(inbox, *(message("é" * length) for length in [*range(40), 900]))
    sinks.start_rolling_text_sink(
        enrich.sentiment_stream(topic, once), out, once, max_bytes=500
    ).run()
    contents = [path.read_bytes() for path in (tmp_path / "out").rglob("*.txt")]
    assert sum(content.count(b"\n") for content in contents) == 41
    assert all(len(content) <= 500 or content.count(b"\n") == 1 for content in contents)
    assert len(contents) < 20
    assert list(json.loads(contents[0].splitlines()[0])) == [
        "message",
        "sentiment",
        "timestamp",
        "processed_at",
    ]


def test_csv_archive_is_readable_by_standard_parser(topic, inbox, tmp_path, out, once):
    send_payloads(inbox, *map(message, TEXTS))
    start_archive(topic, out, "csv", once, MESSAGE_SCHEMA).run()
    (path,) = (tmp_path / "out").glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["message"] for row in csv.DictReader(csv_file)] == TEXTS


@pytest.mark.parametrize("stored_as", ["csv", "text", "parquet"])
def test_raw_records_can_be_archived_in_every_format(
    spark, odd_tables, out, once, stored_as
):
    messages = Dataset(spark, odd_tables).messages
    assert_same_rows(
        start_archive(messages, out, stored_as, once).run().read(), messages.read()
    )


def test_table_sink_creates_table_once_then_appends(spark, topic, inbox, once):
    for text in ("good", "bad"):
        send_payloads(inbox, message(text))
        job = sinks.start_table_sink(
            enrich.sentiment_stream(topic, once), "streamed.sentiment", once
        ).run()
        assert job.read().columns == [
            "message",
            "sentiment",
            "timestamp",
            "processed_at",
        ]
    assert_same_rows(
        spark.sql("SELECT sentiment FROM streamed.sentiment"),
        [("Positive",), ("Negative",)],
    )


def test_invalid_records_keep_their_payload_in_quarantine(
    spark, topic, inbox, out, once
):
    send_payloads(inbox, message("fine"), {"message": 1, "created_at": 5})
    routing.start_validation(topic, out, once).run()
    valid_df, invalid_df = (
        spark.read.parquet(f"{out}/status={status}")
        for status in ("valid", "bad_fields")
    )
    assert rows_of(valid_df.select("message", "payload")) == [("fine", None)]
    expected = (1, b'{"message": 1, "created_at": 5}', "event_id,message,origin_id")
    assert rows_of(invalid_df.select("record_offset", "payload", "bad_fields")) == [
        expected
    ]


def test_out_of_order_update_does_not_restore_deleted_row(
    spark, empty_tables, topic, inbox, out, once
):
    replica = Replica(spark, out, with_totals=True)
    row = {"event_id": "e", "origin_id": "o", "message": "hi"}
    steps = [
        ({"action": "insert", "seq": 1, "after": row}, [("o", 1, 2)]),
        ({"action": "delete", "seq": 3, "before": row}, []),
        ({"action": "update", "seq": 2, "after": row}, []),
    ]
    for change, expected_totals in steps:
        send_payloads(inbox, change, "not a change")
        replica.start(
            Dataset(spark, empty_tables).table("db_messages"), topic, once
        ).run()
        assert rows_of(replica.origin_totals()) == expected_totals
    assert replica.rows().isEmpty()
    assert_same_rows(
        replica.quarantined(), [(0, offset, b"not a change") for offset in (1, 3, 5)]
    )


def test_fanout_recovers_from_failure_between_sink_writes(spark, odd_tables, out, once):
    dataset = Dataset(spark, odd_tables)
    sentiments = create_topic(spark, "sentiments")
    emotions = create_topic(spark, "emotions")

    def run_fanout():
        return enrich.start_fanout(
            dataset.messages, sentiments, emotions, out, dataset.emotion_model(), once
        ).run()

    def fail_on_emotions(target, *args):
        assert target is not emotions, "the broker is down"
        return original_publish(target, *args)

    original_publish = FolderTopic.publish
    with patch.object(FolderTopic, "publish", fail_on_emotions), pytest.raises(
        StreamingQueryException
    ):
        run_fanout()
    assert emotions.read().isEmpty() and not sentiments.read().isEmpty()
    stored_df = run_fanout().read().select("message")
    for target in (sentiments, emotions):
        assert_same_rows(decode_json(target.read(), MESSAGE_SCHEMA[:1]), stored_df)


def test_saved_offsets_prevent_redelivery_with_new_checkpoint(
    spark, odd_tables, tmp_path, out
):
    dataset = Dataset(spark, odd_tables)
    offsets = OffsetStore(
        spark, str(tmp_path / "offsets"), dataset.table("saved_offsets")
    )
    first_count, second_count = (
        start_consumer(
            dataset.messages, "lake", offsets, out, catch_up(str(tmp_path / attempt))
        )
        .run()
        .read()
        .count()
        for attempt in ("first", "second")
    )
    assert 0 < first_count == second_count < dataset.messages.read().count()
