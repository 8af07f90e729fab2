"""Per-batch progress metrics for streaming jobs."""

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    length,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tidewire.tables.loads import LoadFolder

_PROGRESS_SCHEMA = (
    "batch_id bigint, started_at timestamp, input_rows bigint, payload_bytes bigint, "
    "offsets array<struct<partition_id: bigint, lowest_offset: bigint, highest_offset: bigint, records: bigint>>, "
    "duration_ms bigint, rows_per_second double"
)


class ProgressLog:
    """A metrics table with one row per completed batch: row count, offsets per partition, duration and throughput."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = LoadFolder(spark, path, _PROGRESS_SCHEMA)

    def read(self) -> DataFrame:
        return self._batches.read()

    def recording(
        self, write_batch: Callable[[DataFrame, str], object]
    ) -> Callable[[DataFrame, str], None]:
        """Wrap ``write_batch`` to log metrics after each batch of records. A replayed batch is not logged twice."""

        def write_with_metrics(batch_df: DataFrame, label: str) -> None:
            started_at = datetime.now(UTC)
            timer_start = time.monotonic()
            batch_df.persist()
            try:
                write_batch(batch_df, label)
                batch_id = int(label.rpartition("-")[2])
                self._batches.append(
                    _compute_batch_metrics(
                        batch_df, batch_id, started_at, time.monotonic() - timer_start
                    ),
                    label,
                )
            finally:
                batch_df.unpersist()

        return write_with_metrics


def _compute_batch_metrics(
    batch_df: DataFrame, batch_id: int, started_at: datetime, duration_seconds: float
) -> DataFrame:
    partition_stats_df = batch_df.groupBy("partition_id").agg(
        F.min("record_offset").alias("lowest_offset"),
        F.max("record_offset").alias("highest_offset"),
        count("*").alias("records"),
        F.sum(length("payload")).alias("bytes"),
    )
    row_count = zeroifnull(F.sum("records"))
    return partition_stats_df.agg(
        lit(batch_id).cast("bigint").alias("batch_id"),
        lit(started_at).alias("started_at"),
        row_count.alias("input_rows"),
        zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        sort_array(
            collect_list(struct(*partition_stats_df.drop("bytes").columns))
        ).alias("offsets"),
        lit(round(1000 * duration_seconds)).cast("bigint").alias("duration_ms"),
        (row_count / duration_seconds).alias("rows_per_second"),
    )
