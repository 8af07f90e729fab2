"""Tests for schema declarations, topics and relational sources."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, when
from pyspark.sql.streaming import DataStreamReader

from tests.support.compare import assert_same_rows, rows_of
from tests.support.records import NOON, create_df, send_payloads
from tidewire.functions.headers import header_value
from tidewire.sources import schemas
from tidewire.sources.relational import JdbcDatabase, hex_key_ranges
from tidewire.sources.schemas import RECORD_COLUMN_TYPES
from tidewire.sources.topics import FolderTopic, KafkaTopic, get_end_offsets, open_topic
from tidewire.streaming.runtime import StreamSettings, catch_up
from tidewire.streaming.sinks import start_file_sink


def test_parses_json_field_list_and_sql_schemas():
    json_schema = schemas.from_json_types(
        {"a": "string", "b": "number", "c": "timestamp"}
    )
    list_schema = schemas.from_field_list(
        [{"name": dtype, "type": dtype} for dtype in ("long", "integer", "int")]
    )
    sql_schema = schemas.from_sql_types(
        {"a": "varchar", "b": "BIGINT", "c": "TIMESTAMP"}
    )
    assert (
        json_schema.simpleString()
        == sql_schema.simpleString()
        == "struct<a:string,b:bigint,c:timestamp>"
    )
    assert list_schema.simpleString() == "struct<long:bigint,integer:int,int:int>"


@pytest.mark.parametrize(
    ("parse", "declared"),
    [
        (schemas.from_json_types, {"a": "long"}),
        (schemas.from_json_types, [{"name": "a", "type": "string"}]),
        (schemas.from_json_types, {}),
        (schemas.from_field_list, {"a": "string"}),
        (schemas.from_field_list, [{"name": "a", "type": "number"}]),
        (schemas.from_field_list, [{"name": "a", "type": ["null", "string"]}]),
        (schemas.from_field_list, [{"type": "string"}]),
        (schemas.from_field_list, [{"name": "a", "type": "int"}] * 2),
        (schemas.from_sql_types, {"a-b": "VARCHAR"}),
        (schemas.from_sql_types, {"a\n": "VARCHAR"}),
        (schemas.from_sql_types, {"a": "DECIMAL(10,2)"}),
        (schemas.from_sql_types, {"a": "COLOUR"}),
    ],
)
def test_rejects_invalid_schema_declarations(parse, declared):
    with pytest.raises(ValueError):
        parse(declared)


def test_rejects_unknown_source_type_and_start_position(spark):
    with pytest.raises(ValueError, match="kind of source"):
        open_topic(spark, "pigeon", "message", "loft")
    with pytest.raises(ValueError, match="start position"):
        StreamSettings("checkpoint", start="middle")


def test_batch_read_respects_offset_bounds(spark, tmp_path):
    send_payloads(tmp_path, *"abcde")
    topic = FolderTopic(spark, "letters", str(tmp_path))
    assert_same_rows(
        topic.read(start={0: 1}, end={0: 3}).select("payload"), [(b"b",), (b"c",)]
    )
    assert topic.read(start={5: 100}).count() == 5


def test_folder_topic_assigns_offsets_and_skips_duplicate_publish(spark, tmp_path):
    topic = FolderTopic(spark, "numbers", str(tmp_path / "topic"))
    assert topic.read().isEmpty()
    payloads_df = spark.range(20, numPartitions=3).select(
        col("id").cast("string").alias("payload")
    )
    assert [topic.publish(payloads_df, label) for label in ("a", "a", "b")] == [
        20,
        0,
        20,
    ]
    assert topic.publish(payloads_df.limit(0)) == 0
    records_df = topic.read()
    assert (
        records_df.count()
        == records_df.select("partition_id", "record_offset").distinct().count()
        == 40
    )
    assert rows_of(records_df.select("topic", "record_key").distinct()) == [
        ("numbers", None)
    ]
    topic.publish(payloads_df.repartition(5))
    assert get_end_offsets(topic.read()).agg(F.sum("next_offset")).first()[0] == 60


def test_starting_at_latest_skips_existing_records_only_on_first_run(spark, tmp_path):
    topic = FolderTopic(spark, "letters", str(tmp_path / "in"))
    settings = catch_up(str(tmp_path), start="latest")
    for payload in ("old", "new", "newer"):
        send_payloads(tmp_path / "in", payload)
        job = start_file_sink(
            topic.stream(settings), str(tmp_path / "out"), settings
        ).run()
    assert_same_rows(job.read().select("payload"), [(b"new",), (b"newer",)])


class TestKafka:
    """Check the Kafka options and column mapping only, as the connector's I/O is mocked."""

    COLUMNS = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )

    @pytest.fixture
    def topic(self, spark):
        return KafkaTopic(
            spark, "message", "broker.invalid:9092", {"minPartitions": "64"}
        )

    def options_and_rows(self, spark, reader_class, read_fn):
        headers = [("a", b"1"), ("a", b"2")]
        kafka_df = create_df(
            spark, [(b"k", b"v", "message", 3, 2**33, NOON, 0, headers)], self.COLUMNS
        )
        options = {}

        def capture_options(reader, **kwargs):
            options.update(kwargs)
            return reader

        with patch.multiple(
            reader_class, load=lambda _: kafka_df, options=capture_options
        ):
            return options, read_fn()

    def test_batch_read(self, spark, topic):
        options, records_df = self.options_and_rows(
            spark, DataFrameReader, lambda: topic.read(start={3: 7})
        )
        assert json.loads(options["startingOffsets"]) == {"message": {"3": 7}}
        assert (
            options.items()
            >= {
                "endingOffsets": "latest",
                "subscribe": "message",
                "minPartitions": "64",
            }.items()
        )
        assert dict(records_df.dtypes) == RECORD_COLUMN_TYPES
        mapped_df = records_df.select(
            "partition_id", "record_offset", "payload", header_value("a")
        )
        assert rows_of(mapped_df) == [(3, 2**33, b"v", "2")]

    def test_stream(self, spark, topic):
        settings = StreamSettings(
            "checkpoint", start="latest", consumer_group="sentiment"
        )
        options, _ = self.options_and_rows(
            spark, DataStreamReader, lambda: topic.stream(settings, committed_only=True)
        )
        expected = {
            "startingOffsets": "latest",
            "groupIdPrefix": "sentiment",
            "kafka.isolation.level": "read_committed",
            "failOnDataLoss": "false",
        }
        assert options.items() >= expected.items()

    def test_publish(self, spark, topic):
        writes = []

        def redirect_to_noop(writer, format_name):
            writes.append((format_name, writer._df.dtypes))
            return original_format(writer, "noop")

        original_format = DataFrameWriter.format
        with patch.object(DataFrameWriter, "format", redirect_to_noop):
            assert (
                topic.publish(create_df(spark, [("a",), ("b",)], "payload string")) == 2
            )
        expected_dtypes = [
            ("key", "binary"),
            ("value", "binary"),
            ("headers", "array<struct<key:string,value:binary>>"),
        ]
        assert writes == [("kafka", expected_dtypes)]


@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_key_ranges_match_every_row_once(spark, count):
    keys_df = create_df(
        spark,
        [(key,) for key in (None, "", "0", "8000", "7fff", "ffff1", "ZZ", "é")],
        "event_id string",
    )
    keys_df = keys_df.union(spark.range(200).select(md5(col("id").cast("string"))))
    match_count = sum(
        when(expr(predicate), 1).otherwise(0)
        for predicate in hex_key_ranges("event_id", count)
    )
    assert rows_of(keys_df.select(match_count.alias("matches")).distinct()) == [(1,)]


def test_jdbc_read_is_partitioned_and_prefers_timestamp_ntz(spark):
    database = JdbcDatabase(
        spark, "jdbc:postgresql://database.invalid/app", hex_key_ranges("event_id", 4)
    )
    with patch.object(DataFrameReader, "jdbc") as mock_jdbc:
        database.table("public.messages")
    assert len(mock_jdbc.call_args.kwargs["predicates"]) == 4
    assert mock_jdbc.call_args.kwargs["properties"]["preferTimestampNTZ"] == "true"
    with pytest.raises(ValueError, match="identifier"):
        database.table("messages; DROP TABLE messages")
