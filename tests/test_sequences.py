"""Tests for running aggregates and row numbering, including on skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, when, zeroifnull

from tests.support.compare import assert_same_rows, rows_of
from tests.support.records import create_df
from tidewire.operators.sequences import (
    KeyOrder,
    running_max,
    latest,
    number_rows,
    total,
)
from tidewire.workspace import materialize

ORDER = KeyOrder(["key"], ["time", "name"])


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half of the rows share a hot key, and half of those share a time value."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", f"k{rng.randrange(300)}"]),
            rng.choice([5, rng.choice([None, *range(50)])]),
            f"n{index}",
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for index in range(4000)
    ]
    return create_df(spark, rows, "key string, time int, name string, value int")


def test_sliced_aggregates_match_single_window_per_key(skewed, as_if_large):
    value = col("value")
    sparse_col = when(value == 7, col("name"))
    window = (
        Window.partitionBy("key")
        .orderBy("time", "name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "name",
        zeroifnull(F.sum(value).over(window)).alias("sum"),
        F.max(value).over(window).alias("max"),
        last(sparse_col, True).over(window).alias("last"),
    )
    actual_df = ORDER.look_back(
        ORDER.split(skewed),
        sum=total(value),
        max=running_max(value),
        last=latest(sparse_col),
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_hot_key_slices_have_bounded_size(skewed, as_if_large):
    sliced_df = ORDER.split(skewed).drop("time", "name", "value")
    assert max(Counter(rows_of(sliced_df)).values()) < 4000 / 8


def test_query_plan_stays_small_with_thousands_of_slices(spark, configure, capsys):
    configure({"spark.tidewire.minSliceRows": 8, "spark.sql.shuffle.partitions": 2000})
    df = spark.range(300_000).select(
        lit("hot").alias("key"), col("id").alias("time"), lit("").alias("name")
    )
    counted_df = ORDER.look_back(ORDER.split(materialize(df)), earlier=total(lit(1)))
    lagged_df = ORDER.look_back(counted_df, previous=latest(col("earlier")))
    lagged_df.explain()
    assert len(capsys.readouterr().out) < 50_000
    assert lagged_df.where("earlier != time OR previous != time - 1").isEmpty()


def test_split_is_noop_for_small_or_unskewed_input(spark, skewed, configure):
    assert ORDER.split(skewed) is skewed
    configure({"spark.tidewire.minSliceRows": 2})
    uniform_df = skewed.withColumn("key", col("name"))
    assert ORDER.split(uniform_df) is uniform_df


@pytest.mark.parametrize("broadcast_limit", [1, 1000])
def test_row_numbers_are_consecutive_across_range_partitions(
    skewed, configure, broadcast_limit
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.tidewire.maxBroadcastRows": broadcast_limit})
    numbered_df = number_rows(skewed.select("name"), [desc("name")], "number")
    names = sorted((name for (name,) in rows_of(skewed.select("name"))), reverse=True)
    assert_same_rows(
        numbered_df.select("number", "name"), list(enumerate(names, start=1))
    )
