"""Query plans for message volume, delay and term frequency metrics."""

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import terms, volume
from tidewire.operators.decode import valid_messages
from tidewire.plans.dataset import Dataset
from tidewire.tables.loads import write_latest_version
from tidewire.workspace import new_folder


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lake message volume by minute, hour and day, with a grand total.

    One table serves every dashboard granularity. Distinct producer counts are exact at each grain.
    """
    return volume.rollup(Dataset(spark, data_dir).table("lake_messages"))


def volume_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each minute's volume against the preceding hour.

    A high z-score indicates a spike. Minutes with no messages count as zero in the baseline.
    """
    return volume.spike_scores(Dataset(spark, data_dir).table("lake_messages"))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and producer counts from stored hourly sketches.

    Unlike exact distinct counts, sketches can be merged, so longer periods don't require a rescan.
    """
    hourly_df = volume.hourly_activity(Dataset(spark, data_dir).table("lake_messages"))
    return volume.distinct_activity(
        write_latest_version(hourly_df, new_folder(spark, "hourly-activity"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail quantiles of delay in the message topic.

    The delay between event time and record time indicates how long the watermark delay needs to be.
    """
    return volume.delay_quantiles(
        valid_messages(Dataset(spark, data_dir).messages.read(), keep=["record_time"])
    )


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in the lake with approximate counts.

    Finds heavy hitters and stop word candidates without counting the long tail.
    """
    return terms.frequent_tokens(Dataset(spark, data_dir).texts("lake_messages"))


def trending_terms_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing tokens for each hour.

    The growth ratio is smoothed so that new tokens with only a few occurrences don't dominate the ranking.
    """
    return terms.trending_terms(Dataset(spark, data_dir).texts("lake_messages"))
