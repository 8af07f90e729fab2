"""Message volume over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    try_subtract,
    unix_millis,
    zeroifnull,
)

from tidewire.functions.times import UNIT_MS, floor_to, from_epoch_ms
from tidewire.operators.keys import task_group

_OVERALL = "all"

# A theta sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
# Unlike Spark's HyperLogLog sketch, its estimate does not depend on input order.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.05%.
_QUANTILE_SKETCH_SIZE = 8192
_MAX_DELAY_MS = 2**63 - 1


def per_second(messages: DataFrame) -> DataFrame:
    """Count characters and messages per second of the ``created_at`` timestamp, omitting empty seconds."""
    return messages.groupBy(
        floor_to(col("created_at"), "second").alias("window_start")
    ).agg(
        F.sum(length("message")).alias("total_characters"),
        count("*").alias("total_messages"),
    )


def rollup(messages: DataFrame) -> DataFrame:
    """Count messages, characters and distinct producers per minute, hour and day, and overall."""
    totals = [
        F.sum(name).alias(name) for name in ("total_messages", "total_characters")
    ]
    # Pre-aggregate by minute and producer before expanding the rows for each grain.
    minute_totals = messages.groupBy(
        _event_time("minute").alias("start"), "origin_id"
    ).agg(
        count("*").alias("total_messages"),
        F.sum(length("message")).alias("total_characters"),
    )
    return (
        _expand_by_grain(minute_totals, "start", ["minute", "hour", "day"])
        .groupBy("grain", "window_start", "origin_id")
        .agg(*totals)
        .groupBy("grain", "window_start")
        .agg(*totals, count("origin_id").alias("origins"))
        .fillna(0, ["total_messages"])
    )


def spike_scores(messages: DataFrame, baseline_minutes: int = 60) -> DataFrame:
    """Compute the z-score of each minute's message count against a trailing window. Empty minutes count as zero."""
    minute = floor(unix_millis("minute_start") / UNIT_MS["minute"])
    counts = (
        messages.groupBy(_event_time("minute").alias("minute_start"))
        .agg(count("*").alias("messages"))
        .dropna()
        .withColumn("minute", minute)
    )
    # Partition the timeline into blocks. Each block's last minutes are copied into the next as its initial baseline.
    block_minutes = 24 * baseline_minutes
    current_block = floor(col("minute") / block_minutes)
    overlap_block = floor((col("minute") + baseline_minutes) / block_minutes)
    baseline_window = (
        Window.partitionBy("block")
        .orderBy("minute")
        .rangeBetween(-baseline_minutes, -1)
    )

    # Integer sums make the standard deviation exactly 0 when all counts are equal.
    decimal_count = col("messages").cast("decimal(16,0)")
    sums = (
        counts.withColumn("block", explode(sequence(current_block, overlap_block)))
        .withColumn("sum", zeroifnull(F.sum(decimal_count).over(baseline_window)))
        .withColumn(
            "squares",
            zeroifnull(F.sum(decimal_count * decimal_count).over(baseline_window)),
        )
        .where(col("block") == current_block)
    )
    mean = col("sum").cast("double") / baseline_minutes
    stddev = (
        sqrt(col("squares") * baseline_minutes - col("sum") * col("sum"))
        / baseline_minutes
    )
    return sums.select(
        "minute_start",
        "messages",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        try_divide(col("messages") - mean, stddev).alias("z_score"),
    )


def hourly_activity(messages: DataFrame) -> DataFrame:
    """Compute hourly row counts and mergeable sketches of the distinct events and producers."""

    def build_sketch(column: str) -> Column:
        # Add a prefix because the sketch skips empty strings, which are valid ids here.
        return theta_sketch_agg(concat(lit("#"), column), _DISTINCT_SKETCH_BITS)

    return (
        messages.withColumn("hour_start", _event_time("hour"))
        .dropna(subset=["hour_start"])
        .groupBy("hour_start", task_group())
        .agg(
            count("*").alias("row_count"),
            build_sketch("event_id").alias("events"),
            build_sketch("origin_id").alias("origins"),
        )
        .transform(_merge_activity, "hour_start")
    )


def distinct_activity(hourly: DataFrame) -> DataFrame:
    """Estimate distinct events and producers per hour, per day and overall from ``hourly_activity`` output."""
    merged = _merge_activity(
        _expand_by_grain(hourly, "hour_start", ["hour", "day"]), "grain", "window_start"
    )
    return merged.withColumns(
        {name: theta_sketch_estimate(name) for name in ("events", "origins")}
    )


def delay_ms() -> Column:
    """Return the milliseconds from a message's ``created_at`` to its ``record_time``, or null on 64-bit overflow."""
    return try_subtract(unix_millis("record_time"), col("created_at"))


def delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate delay percentiles per hour of record time. Values are observed delays, not interpolated."""
    delay = coalesce(delay_ms(), lit(_MAX_DELAY_MS))
    hourly = (
        messages.groupBy(
            floor_to(col("record_time"), "hour").alias("hour_start"), task_group()
        )
        .agg(
            count("*").alias("records"),
            kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("records"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}_ms")
        for p in percentiles
    )
    return hourly.select("hour_start", "records", *quantiles)


def _merge_activity(summaries: DataFrame, *keys: str) -> DataFrame:
    sketches = (
        theta_union_agg(name, _DISTINCT_SKETCH_BITS).alias(name)
        for name in ("events", "origins")
    )
    return summaries.groupBy(*keys).agg(
        zeroifnull(F.sum("row_count")).alias("row_count"), *sketches
    )


def _event_time(unit: str) -> Column:
    return floor_to(from_epoch_ms(col("created_at")), unit)


def _expand_by_grain(
    df: DataFrame, time_column: str, grains: Sequence[str]
) -> DataFrame:
    """Emit each row once per grain and once overall. An extra null row preserves the overall group on empty input."""

    def build_window(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("timestamp").alias("window_start")
        )

    overall = build_window(_OVERALL, lit(None))
    windows = array(
        *(build_window(grain, floor_to(col(time_column), grain)) for grain in grains),
        overall,
    )
    placeholder = df.sparkSession.range(1).select(inline(array(overall)))
    return df.select("*", inline(windows)).unionByName(
        placeholder, allowMissingColumns=True
    )
