"""Streaming sinks for files, catalog tables and topics."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidewire.operators.decode import encode_json_records
from tidewire.sources.schemas import validate_qualified_name
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings, find_active_query
from tidewire.tables.formats import file_format


def start_file_sink(
    df: DataFrame,
    path: str,
    settings: StreamSettings,
    stored_as: str = "parquet",
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> RunningJob:
    """Append ``df`` to files with exactly-once semantics, reusing the active query called ``name`` if there is one."""
    spark = df.sparkSession
    output_format = file_format(stored_as)
    query = find_active_query(spark, name) if name else None
    if query is None:
        writer = output_format.configure(settings.writer(output_format.storable(df)))
        query = writer.partitionBy(*partition_by).start(path, queryName=name)
    return RunningJob(
        query, lambda: output_format.read(spark, path, df.schema).select(df.columns)
    )


def start_rolling_text_sink(
    df: DataFrame, path: str, settings: StreamSettings, max_bytes: int = 128 << 20
) -> RunningJob:
    """Append ``df`` as JSON lines to ``.txt`` files of at most ``max_bytes``, unless a single line is larger."""
    if max_bytes < 1:
        raise ValueError("The size limit must be positive")

    def assign_part_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_id = part_bytes = 0
        for batch in batches:
            byte_offsets = np.concatenate(
                [[0], np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1)]
            )
            part_ids = np.empty(len(batch), np.int32)
            start = 0
            while start < len(batch):
                end_within_limit = (
                    np.searchsorted(
                        byte_offsets,
                        byte_offsets[start] + max_bytes - part_bytes,
                        "right",
                    )
                    - 1
                )
                end = max(end_within_limit, start if part_bytes else start + 1)
                part_ids[start:end], part_bytes, start = (
                    part_id,
                    part_bytes + byte_offsets[end] - byte_offsets[start],
                    end,
                )
                if start < len(batch):
                    part_id, part_bytes = part_id + 1, 0
            yield batch.append_column("part", pa.array(part_ids))

    # Spark can only cap files by row count, so roll by size with a partition column: each value starts a new file.
    text_format = file_format("text")
    lines_df = text_format.storable(df).mapInArrow(
        assign_part_ids, "value string, part int"
    )
    query = (
        text_format.configure(settings.writer(lines_df)).partitionBy("part").start(path)
    )
    return RunningJob(query, lambda: text_format.read(df.sparkSession, path, df.schema))


def start_table_sink(
    df: DataFrame,
    name: str,
    settings: StreamSettings,
    location: str | None = None,
    provider: str = "parquet",
) -> RunningJob:
    """Append ``df`` to the catalog table ``namespace.table``, creating the namespace and table if needed.

    A new namespace is created at ``location`` if given, otherwise in the catalog's warehouse.
    """
    spark = df.sparkSession
    namespace = validate_qualified_name(name).rpartition(".")[0]
    if not namespace:
        raise ValueError(f"Expected namespace.table, not {name!r}")
    if location:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{location}}",
            location=location,
        )
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")

    def read_table() -> DataFrame:
        spark.catalog.refreshTable(name)
        return spark.table(name)

    return RunningJob(settings.writer(df).format(provider).toTable(name), read_table)


def start_topic_sink(
    df: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> RunningJob:
    """Publish each row as a keyless JSON value, after applying the optional ``transform`` to its micro-batch."""

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        topic.publish(
            encode_json_records(transform(batch_df) if transform else batch_df), label
        )

    return RunningJob(settings.batch_writer(df, publish_batch).start(), topic.read)
