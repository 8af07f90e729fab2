"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, floor, lit, right

from tests.support import plain
from tests.support.compare import rows_of
from tests.support.records import NOON, NOON_MS
from tidewire.functions.times import MAX_EPOCH_MS, MIN_EPOCH_MS
from tidewire.operators import terms, volume
from tidewire.plans import trends


@pytest.fixture(params=["empty_tables", "odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def assert_quantiles(estimates, delays):
    delays = np.array(delays)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert estimate in delays
        assert (
            np.mean(delays <= estimate) >= quantile - 0.002
            and np.mean(delays < estimate) <= quantile + 0.002
        )


def assert_frequency_estimates(estimates: dict, counts: Counter):
    total = counts.total()
    assert estimates.keys() >= {
        token for token, count in counts.items() if count >= 0.002 * total
    }
    for token, estimate in estimates.items():
        assert (
            counts[token] >= 0.001 * total
            and abs(estimate - counts[token]) <= 0.0005 * total
        )


def test_distinct_activity(spark, tables):
    rows_by_period = defaultdict(list, {("all", None): []})
    for row in plain.table(tables, "lake_messages"):
        if (
            row["created_at"] is not None
            and MIN_EPOCH_MS <= row["created_at"] <= MAX_EPOCH_MS
        ):
            hour = truncate_to_hour(
                datetime(1970, 1, 1) + timedelta(milliseconds=row["created_at"])
            )
            for period in (
                ("hour", hour),
                ("day", hour.replace(hour=0)),
                ("all", None),
            ):
                rows_by_period[period].append(row)
    result = rows_of(trends.approx_distinct_activity(spark, tables))
    assert Counter(row[:3] for row in result) == Counter(
        (*period, len(rows)) for period, rows in rows_by_period.items()
    )
    for grain, start, _, *estimates in result:
        for column, estimate in zip(("event_id", "origin_id"), estimates, strict=True):
            exact_count = len(
                {row[column] for row in rows_by_period[grain, start]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_distinct_counts_above_sketch_capacity_ignore_duplicates(spark):
    id_str = col("id").cast("string")
    events_df = spark.range(200_000).select(
        id_str.alias("event_id"),
        right(id_str, lit(3)).alias("origin_id"),
        (col("id") * 100).alias("created_at"),
    )
    without_duplicates, with_duplicates = (
        sorted(
            rows_of(
                volume.distinct_activity(volume.hourly_activity(df)).drop("row_count")
            )
        )
        for df in (
            events_df,
            events_df.union(events_df.sample(0.3, seed=1)).repartition(5),
        )
    )
    assert without_duplicates[0][2:] == pytest.approx((200_000, 1110), rel=0.05)
    assert without_duplicates == with_duplicates


def test_delay_quantiles(spark, tables):
    delays_by_hour = defaultdict(list)
    for row in plain.valid_messages(tables):
        delay = (
            NOON_MS
            + (row["record_time"] - NOON) // timedelta(milliseconds=1)
            - row["created_at"]
        )
        delays_by_hour[truncate_to_hour(row["record_time"])].append(
            min(delay, 2**63 - 1)
        )
    result = rows_of(trends.approx_delay_quantiles(spark, tables))
    assert sorted(row[:2] for row in result) == sorted(
        (hour, len(delays)) for hour, delays in delays_by_hour.items()
    )
    for hour, _, *estimates in result:
        assert_quantiles(estimates, delays_by_hour[hour])


def test_quantiles_above_sketch_capacity(spark):
    created_at = NOON_MS - col("id") * col("id")
    ids_df = spark.range(500_000, numPartitions=260)
    messages_df = ids_df.select(
        lit(NOON).alias("record_time"), created_at.alias("created_at")
    )
    ((_, _, *estimates),) = rows_of(volume.delay_quantiles(messages_df))
    assert_quantiles(estimates, np.arange(500_000) ** 2)


def test_frequent_tokens(spark, tables):
    texts = (row["message"] or "" for row in plain.table(tables, "lake_messages"))
    counts = Counter(token for text in texts for token in text.lower().split())
    assert_frequency_estimates(
        dict(rows_of(trends.approx_frequent_tokens(spark, tables))), counts
    )


def test_frequent_tokens_with_long_tail_across_many_partitions(spark):
    ranks = floor(300_000 / (col("id") + 1))
    text = concat(lit("r"), ranks, lit(" u"), "id")
    messages_df = spark.range(300_000).repartition(260).select(text.alias("message"))
    counts = Counter(
        token
        for number in range(300_000)
        for token in (f"r{300_000 // (number + 1)}", f"u{number}")
    )
    assert_frequency_estimates(
        dict(rows_of(terms.frequent_tokens(messages_df))), counts
    )
