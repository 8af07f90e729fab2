"""Helpers for building test topics and DataFrames from Python values."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import rows_of

NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp() * 1000)

TIMESTAMP_UTC = pa.timestamp("us", "UTC")
RECORD_SCHEMA = pa.schema(
    {
        "partition_id": pa.int64(),
        "record_offset": pa.int64(),
        "topic": pa.string(),
        "record_time": TIMESTAMP_UTC,
        "record_key": pa.binary(),
        "payload": pa.binary(),
        "headers": pa.list_(
            pa.struct({"header_key": pa.string(), "header_value": pa.binary()})
        ),
    }
)
MESSAGE_RECORD_SCHEMA = RECORD_SCHEMA.append(pa.field("aborted", pa.bool_()))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from ``rows``. Naive timestamps are interpreted as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def evaluate(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each of ``values`` and return the results."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in rows_of(
            df.coalesce(1).select(column_fn(df.value).alias("result"))
        )
    ]


def message(
    text: str = "hello",
    created_at: int = NOON_MS,
    event_id: str = "e",
    origin_id: str = "o",
    **extra,
) -> dict:
    return {
        "message": text,
        "created_at": created_at,
        "event_id": event_id,
        "origin_id": origin_id,
        **extra,
    }


def encode_payload(value: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(value) if isinstance(value, dict) else value
    return text.encode() if isinstance(text, str) else text


def append_parquet_file(output_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to ``output_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(output_dir.iterdir())):03d}.parquet"
    pq.write_table(table, output_dir / f".{name}")
    (output_dir / f".{name}").rename(output_dir / name)


def send_payloads(topic_dir: Path, *payloads, record_time: datetime = NOON) -> None:
    """Append ``payloads`` to partition 0 of the topic in ``topic_dir``, with timestamps one millisecond apart."""
    start_offset = sum(
        pq.read_metadata(path).num_rows for path in topic_dir.glob("*.parquet")
    )
    records = [
        {
            "partition_id": 0,
            "record_offset": start_offset + index,
            "topic": topic_dir.name,
            "record_time": record_time + timedelta(milliseconds=index),
            "payload": encode_payload(payload),
        }
        for index, payload in enumerate(payloads)
    ]
    append_parquet_file(topic_dir, pa.Table.from_pylist(records, RECORD_SCHEMA))
