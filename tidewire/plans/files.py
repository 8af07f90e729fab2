"""Plans that ingest files and text columns as messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json

from tidewire.functions.headers import header_value
from tidewire.functions.json_values import type_of_json
from tidewire.jobs.load_files import load_files
from tidewire.jobs.publish_texts import publish_texts
from tidewire.operators.decode import decode_strict, decode_json, with_payload_text
from tidewire.operators.file_messages import infer_file_format
from tidewire.operators.terms import tokenize_sentences
from tidewire.plans.dataset import (
    LINE_TOPIC,
    MESSAGE_TOPIC,
    PLAN_CLOCK,
    Dataset,
    create_topic,
)
from tidewire.sources.schemas import MESSAGE_SCHEMA, NUMBERED_LINE_SCHEMA, select_fields
from tidewire.streaming.file_arrivals import start_file_loading
from tidewire.streaming.runtime import catch_up
from tidewire.workspace import new_folder

_ANNOTATED_LINE = (
    {"name": "text", "type": "string"},
    {"name": "line", "type": ["null", "long"]},
    {"name": "note", "type": ["null", "string"]},
)


def ingest_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every file's stripped lines and return the messages.

    The simplest way to load text into a topic. Blank and duplicate lines are preserved.
    """
    return _ingest_and_read_back(spark, data_dir, "text").select(
        "file_id", col("payload_text").alias("message")
    )


def ingest_numbered_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the numbered lines of all non-JSON files as JSON and return the decoded records.

    Line numbers let consumers restore a file's order, which is not preserved across topic partitions.
    """
    records = _ingest_and_read_back(
        spark, data_dir, "json", infer_file_format() != "json"
    )
    return decode_json(records, NUMBERED_LINE_SCHEMA, keep=["file_id"])


def ingest_numbered_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every file's numbered lines as Avro and return the records.

    A compact encoding for consumers that know the schema.
    """
    return _ingest_and_read_back(spark, data_dir, "avro").select(
        "file_id", col("position").alias("line"), "payload"
    )


def ingest_avro_field_list(
    spark: SparkSession, data_dir: str, fields: Sequence[dict] = _ANNOTATED_LINE
) -> DataFrame:
    """Publish every file's numbered lines as Avro with the schema given by ``fields`` and return the records.

    For topics whose consumers require a fixed field order and types. Fields with no source value are null.
    """
    records = _ingest_and_read_back(spark, data_dir, "avro", fields=fields)
    return records.select("file_id", col("position").alias("line"), "payload")


def ingest_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV rows as JSON objects and return one row per field.

    Each file has its own header, so files with different schemas can share a topic. All values remain strings.
    """
    fields = explode(from_json("payload_text", "map<string,string>")).alias(
        "field_name", "field_value"
    )
    records = _ingest_and_read_back(
        spark, data_dir, "csv", infer_file_format() == "csv"
    )
    return records.select("file_id", col("position").alias("row_no"), fields)


def ingest_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each array element of the JSON files and return the records.

    Scalars and nulls are also published. A file that isn't exactly one array is reported and skipped.
    """
    records = _ingest_and_read_back(
        spark, data_dir, "json", infer_file_format() == "json"
    )
    return decode_strict(
        records,
        select_fields(MESSAGE_SCHEMA, "message"),
        keep=["file_id", "position", "payload_text"],
    ).select(
        "file_id",
        col("position").alias("element_no"),
        type_of_json(col("payload_text")).alias("element_type"),
        "message",
        col("payload_text").alias("payload"),
    )


def ingest_folder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files of all formats into one topic and return message and byte counts per file.

    Serves as the ingestion report for a landing directory: one row per file, including rejected files.
    """
    folder = new_folder(spark, "file-arrivals")
    files = Dataset(spark, data_dir).files
    return (
        start_file_loading(
            files, create_topic(spark, LINE_TOPIC), f"{folder}/report", catch_up(folder)
        )
        .run()
        .read()
    )


def publish_text_messages(
    spark: SparkSession, data_dir: str, clock: datetime = PLAN_CLOCK
) -> DataFrame:
    """Publish the documents as message events and return the decoded events.

    This feeds existing text to the streaming jobs. Each event gets its own id and all share one producer.
    """
    topic = create_topic(spark, MESSAGE_TOPIC)
    documents = Dataset(spark, data_dir).texts("documents")
    publish_texts(topic, documents, text="text", key="doc_id", clock=clock)
    return decode_json(
        topic.read(), MESSAGE_SCHEMA, keep=[header_value("doc_id", "bigint")]
    )


def sentence_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into sentences and tokenize each into words and punctuation marks.

    For analyses that need more than whitespace tokenization. Case and all non-whitespace characters are preserved.
    """
    documents = Dataset(spark, data_dir).texts("documents")
    return tokenize_sentences(documents, keep=["doc_id"])


def _ingest_and_read_back(
    spark: SparkSession,
    data_dir: str,
    message_format: str,
    wanted: Column | None = None,
    **options,
) -> DataFrame:
    """Load files into a new topic and read it back, adding ``file_id`` and ``position`` from the record headers."""
    topic = create_topic(spark, LINE_TOPIC)
    load_files(topic, Dataset(spark, data_dir).files, message_format, wanted, **options)
    header_columns = header_value("file_id", "bigint"), header_value("position", "int")
    return with_payload_text(topic.read()).select("*", *header_columns)
