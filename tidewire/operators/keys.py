"""Rank, deduplicate and join rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, spark_partition_id

from tidewire.workspace import checkpoint, get_max_broadcast_rows

_MAX_PUSHDOWN_IDS = 3000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key in ``order_by`` order, with their 1-based rank as ``place``.

    Spark also applies a small rank limit map-side, so even a hot key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order. Hot keys are reduced map-side, as in ``top_per_key``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, treating nulls as equal."""
    return _null_safe_join(rows, other, keys, "left_anti")


def join_on_ids(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join stored ``rows`` to a narrow ``lookup`` table on a non-null integer ``key``, minimizing the data scanned.

    Small id sets are pushed down as a scan filter that skips partitions, buckets and pages. Larger sets are broadcast
    and use dynamic partition pruning. Above the broadcast limit, this falls back to a sort-merge join.
    """
    lookup = checkpoint(lookup)
    ids = lookup.select(key).limit(_MAX_PUSHDOWN_IDS + 1).toArrow()[key].to_pylist()
    can_push_down = len(ids) <= _MAX_PUSHDOWN_IDS
    if (len(ids) if can_push_down else lookup.count()) > get_max_broadcast_rows(
        rows.sparkSession
    ):
        return rows.join(lookup.hint("merge"), key)
    if can_push_down:
        return rows.where(
            f"{key} IN ({', '.join(map('{}L'.format, ids)) or 'NULL'})"
        ).join(broadcast(lookup), key)
    # Dynamic partition pruning requires a filter on the broadcast side, even one that is always true.
    return rows.join(broadcast(lookup.where(col(key) >= -(2**63))), key)


def find_matching_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``key`` values present in both ``rows`` and the materialized ``lookup`` table.

    A small lookup table is broadcast to avoid shuffling ``rows``. Otherwise both sides are deduplicated
    before the join to reduce skew from hot keys.
    """
    rows = rows.select(key).dropna()
    lookup = lookup.select(key).dropna()
    if lookup.count() <= get_max_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(lookup), key, "left_semi").distinct()
    return rows.distinct().join(lookup.distinct(), key)


def find_hot_keys(counts: DataFrame, count_column: str) -> DataFrame:
    """Return the rows with at least 1 / (broadcast row limit) of the total count, so the result can be broadcast."""
    return counts.where(
        col(count_column) * get_max_broadcast_rows(counts.sparkSession)
        >= counts.agg(F.sum(count_column)).scalar()
    )


def join_large_lookup(
    rows: DataFrame, table: DataFrame, key: str, common: DataFrame
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` that has one row per key and is too large to broadcast.

    The hot keys in ``common`` (see ``find_hot_keys``) use a broadcast join, so only the non-skewed keys are shuffled.
    """
    common = broadcast(common.select(key))
    hot_key_rows = rows.join(broadcast(table.join(common, key, "left_semi")), key)
    return hot_key_rows.unionByName(
        rows.join(common, key, "left_anti").join(table.hint("merge"), key)
    )


def task_group(tasks_per_group: int = 256) -> Column:
    """Return a grouping key for a two-level sketch merge, so that no task receives a sketch from every other task."""
    return floor(spark_partition_id() / tasks_per_group).alias("task_group")


def share_of_key_total(count_column: str, *keys: str) -> Column:
    """Return each row's fraction of its key's total. Intended for tables already aggregated to a few rows per key."""
    return col(count_column) / F.sum(count_column).over(Window.partitionBy(*keys))


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other = other.select([col(key).alias(f"_other_{key}") for key in keys])
    return rows.join(
        other, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
