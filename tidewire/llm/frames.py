"""Helpers for applying Arrow functions to DataFrames and cleaning up intermediate tables in long-running jobs."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewire.llm.arrays import lengths_to_offsets, chunk_slices, run_offsets
from tidewire.workspace import materialize_result, release_freed_memory

Columns = Sequence[pa.Array | np.ndarray | Sequence]

PORTION_BYTES = 2 << 20

# Each step is materialized to the shared directory, so its shuffle files can be deleted as soon as it finishes.
# Several copies of each Arrow batch are held off-heap, so batches of wide rows are kept well below Spark's 64 MB.
_LEAN_STEPS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run eagerly and keep only its result in the shared directory.

    Memory used for query planning is released afterwards.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **options) -> DataFrame:
        with _temporary_spark_conf(rows.sparkSession, _LEAN_STEPS):
            result = materialize_result(lambda: operator(rows, *args, **options))
        release_freed_memory(rows.sparkSession)
        return result

    return wrapper


def temp_column_name() -> str:
    """Return a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return ceil(dividend / divisor).cast("long")


def add_columns(
    rows: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``, replacing any of the same name.

    ``func`` receives chunks of a few megabytes, sized by the first input. Other columns stay in the JVM.
    """
    fields = _parse_arrow_schema(schema)

    def compute(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[chunk] for column in columns))
            for chunk in slice_by_size(columns[0])
        )
        return pa.concat_arrays(
            [_to_record_batch(chunk, fields).to_struct_array() for chunk in chunks]
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it in every filter on its result.
    compute_udf = arrow_udf(compute, schema).asNondeterministic()
    result_col = temp_column_name()
    computed = rows.withColumn(result_col, compute_udf(*inputs))
    return computed.withColumns(
        {name: col(result_col)[name] for name in fields.names}
    ).drop(result_col)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    fields = _parse_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                yield _to_record_batch(columns, fields)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups and the group offsets within each batch.

    ``rows`` must be partitioned by ``keys``, which must be integer columns, and groups must be of bounded size.
    Unlike ``applyInArrow``, this avoids a JVM round trip per group.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_group = None
        for batch in batches:
            if last_group is not None:
                batch = pa.concat_batches([last_group, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            last_group = batch[offsets[-1] :]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
        if last_group is not None:
            yield from func(last_group, np.array([0, len(last_group)]))

    return map_batches(
        rows.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def aggregate_bucket_counts(
    rows: DataFrame,
    count: Callable[[pa.RecordBatch, np.ndarray], None],
    num_buckets: int,
) -> np.ndarray:
    """Sum per-bucket counts over all ``rows``. ``count`` adds a batch to its partition's counts in place."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            count(batch, counts)
        yield np.flatnonzero(counts), counts[counts > 0]

    bucket_counts = (
        map_batches(rows, count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def slice_by_size(values: pa.Array, size: int = PORTION_BYTES) -> Iterator[slice]:
    """Return slices that split a string or list array into chunks of about ``size`` bytes or elements."""
    lengths = (
        values.value_lengths()
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return chunk_slices(lengths_to_offsets(lengths.fill_null(0).to_numpy()), size)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, options: dict[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
