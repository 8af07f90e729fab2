"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by producer, topic partition or row key sends each key to a single task, so the largest key
determines the runtime. This module splits skewed keys into slices at sampled range boundaries. Windows run within
each slice, and the results are combined with a small summary of the key's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tidewire.workspace import (
    broadcast_if_small,
    checkpoint,
    materialize,
    min_slice_rows,
)

_SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 16
_MIN_SLICES_PER_KEY = 4
_SAMPLES_PER_SLICE = 8
_MAX_SLICES = 100_000


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate, defined by a window function, a per-slice aggregate and a combine function."""

    value: Column
    in_window: Callable[[Column], Column]
    in_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which is 0 when there are no rows."""
    return RunningAggregate(
        value,
        in_window=F.sum,
        in_slice=lambda values, _: F.sum(values),
        combine=lambda earlier, later: coalesce(earlier, lit(0))
        + coalesce(later, lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``, which is null when there are no rows."""
    return RunningAggregate(
        value,
        in_window=F.max,
        in_slice=lambda values, _: F.max(values),
        combine=greatest,
    )


def earliest(value: Column) -> RunningAggregate:
    """Build an aggregate for the first non-null ``value``. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        value,
        in_window=lambda values: first(values, ignorenulls=True),
        in_slice=lambda values, sort_key: min_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null ``value``. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        value,
        in_window=lambda values: last(values, ignorenulls=True),
        in_slice=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True)
class KeyOrder:
    """A window definition partitioned by ``keys``, which must be non-null, and sorted ascending by ``order``."""

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, rows: DataFrame) -> DataFrame:
        """Split skewed keys into slices. Scans ``rows`` more than once, so materialize expensive inputs first."""
        spark = rows.sparkSession
        row_count = rows.count()
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(
            row_count // min_slice_rows(spark),
            num_partitions * _SLICES_PER_TASK,
            _MAX_SLICES,
        )
        if num_slices < _MIN_SLICES_PER_KEY:
            return rows

        # _MAX_SLICES bounds the sample, and therefore the broadcast, regardless of input size.
        fraction = min(num_slices * _SAMPLES_PER_SLICE / row_count, 1.0)
        sampled = rows.select(*self.keys, self._position().alias("_sample")).sample(
            fraction, seed=0
        )
        sorted_samples = sort_array(collect_set("_sample"))
        split_points = F.filter(
            sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
        )
        boundaries = sampled.groupBy(*self.keys).agg(split_points.alias("_cuts"))
        boundaries = checkpoint(boundaries.where(size("_cuts") >= _MIN_SLICES_PER_KEY))
        max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
        if max_boundaries is None:
            return rows

        # Binary search for the number of boundaries at or before each row. Unsplit keys get a null slice.
        rows = rows.join(broadcast(boundaries), list(self.keys), "left")
        rows = rows.withColumn(_SLICE_COLUMN, when(col("_cuts").isNotNull(), 0))
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = col(_SLICE_COLUMN) + (1 << bit)
            should_advance = get("_cuts", candidate - 1) <= self._position()
            rows = rows.withColumn(
                _SLICE_COLUMN,
                when(should_advance, candidate).otherwise(col(_SLICE_COLUMN)),
            )
        # The explode stops the optimizer from inlining the search, which would grow the expression exponentially.
        return rows.drop("_cuts").withColumn(
            _SLICE_COLUMN, explode(array(_SLICE_COLUMN))
        )

    def look_back(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates to the output of ``split``, each computed over the key's preceding rows only."""
        is_sliced = _SLICE_COLUMN in rows.columns
        window = _preceding_rows_window(
            [*self.keys, _SLICE_COLUMN] if is_sliced else self.keys, self.order
        )
        result = rows.withColumns(
            {
                name: agg.in_window(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if is_sliced:
            # Checkpoint, or the plan would reference ``rows`` twice and double in size with every call.
            prefix_aggregates = checkpoint(self._carried(rows, aggregates))
            result = result.join(
                broadcast(prefix_aggregates), [*self.keys, _SLICE_COLUMN], "left"
            )
        combined = (
            agg.combine(
                col(f"_carried_{name}") if is_sliced else lit(None), col(name)
            ).alias(name)
            for name, agg in aggregates.items()
        )
        return result.select(*rows.columns, *combined)

    def look_back_switch(
        self, rows: DataFrame, output_col: str, if_off: Column, if_on: Column
    ) -> DataFrame:
        """Evaluate a boolean state machine per key and add its state before each row as ``output_col``.

        The state starts off. Each row sets it to ``if_off`` if it is off, or to ``if_on`` if it is on. Null is
        treated as false.

        A row where the two are equal resets the state regardless of its previous value. Between resets, a true
        ``if_off`` toggles the state and other rows leave it unchanged. This reduces the sequential rule to two
        running counts.
        """
        if_off = if_off.eqNullSafe(True)
        if_on = if_on.eqNullSafe(True)
        counted = self.look_back(rows, _flips=total(if_off.cast("int")))
        counted = self.look_back(
            counted,
            _flips_when_settled=running_max(when(if_off == if_on, col("_flips"))),
        )
        flips_since_reset = col("_flips") - zeroifnull("_flips_when_settled")
        return counted.select(
            *rows.columns, (flips_since_reset.bitwiseAND(1) == 1).alias(output_col)
        )

    def _carried(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding slices for each slice of a skewed key, giving roughly one row per boundary."""
        summaries = (
            rows.where(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    agg.in_slice(agg.value, self._position()).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _preceding_rows_window(self.keys, [_SLICE_COLUMN])
        return summaries.select(
            *self.keys,
            _SLICE_COLUMN,
            *(
                agg.in_window(col(name)).over(window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )

    def _position(self) -> Column:
        return struct(*self.order)


def number_rows(rows: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number by ``order``, using one range shuffle to avoid a single-partition sort."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return number_in_blocks(
        sorted_rows.withColumn("_range", spark_partition_id()), [], "_range", output_col
    )


def number_in_blocks(
    rows: DataFrame, keys: Sequence[str], block_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. Each block's rows must be contiguous and sorted within one partition."""
    rows = materialize(rows.withColumn("_id", monotonically_increasing_id()))
    block_stats = rows.groupBy(*keys, block_col).agg(
        count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_rows_window(keys, [block_col])), lit(0)
    )
    offsets = block_stats.select(
        *keys, block_col, (preceding_count + 1 - col("_first_id")).alias("_shift")
    )
    with_offsets = rows.join(broadcast_if_small(offsets), [*keys, block_col])
    return with_offsets.withColumn(output_col, col("_id") + col("_shift")).drop(
        block_col, "_id", "_shift"
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
