"""Parquet directories bucketed by key hash, so that lookups shuffle only the requested keys."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from tidewire.operators.keys import join_on_ids
from tidewire.workspace import resolve_hadoop_path

KEY_HASH_COLUMN = "_key_hash"


def repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add a key hash column and repartition by it, so that each bucket is written as one file."""
    return df.withColumn(KEY_HASH_COLUMN, xxhash64(*keys)).repartition(
        num_buckets, KEY_HASH_COLUMN
    )


def save_buckets(
    spark: SparkSession, num_buckets: int, writer: DataFrameWriter, path: str
) -> None:
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, KEY_HASH_COLUMN).sortBy(
            KEY_HASH_COLUMN
        ).saveAsTable(table_name, path=_to_absolute_path(spark, path))


def lookup_by_key_hash(
    schema: StructType,
    path: str,
    num_buckets: int,
    keys_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows at ``path`` whose key hash matches that of a key in ``keys_df``."""
    spark = keys_df.sparkSession
    columns_ddl = f"{schema.toDDL()}, {KEY_HASH_COLUMN} bigint"
    bucket_spec = f"CLUSTERED BY ({KEY_HASH_COLUMN}) SORTED BY ({KEY_HASH_COLUMN}) INTO {num_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION {{path}}"
        spark.sql(statement, path=_to_absolute_path(spark, path))
        bucketed_df = spark.table(table_name)
    key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in keys))
    return join_on_ids(
        bucketed_df,
        keys_df.select(key_hash.alias(KEY_HASH_COLUMN)).distinct(),
        KEY_HASH_COLUMN,
    ).drop(KEY_HASH_COLUMN)


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against its warehouse directory."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"tidewire_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
