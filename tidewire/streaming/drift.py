"""Drift monitoring for a deployed emotion model, to detect when it needs retraining."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    element_at,
    least,
    lit,
    size,
    try_divide,
)

from tidewire.functions.emotions import EMOTIONS, top_emotion
from tidewire.functions.text import tokens
from tidewire.functions.times import floor_to
from tidewire.models.emotion_model import CONTEXT_TOKENS
from tidewire.models.token_weights import BIAS_TOKEN, TokenWeightModel
from tidewire.operators.decode import valid_messages
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.tables.keyed import KeyedTable
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import materialize, temporary_tables

_COUNT_COLUMNS = ("messages", "tokens", "unknown", *EMOTIONS)
_METRIC_COLUMNS = ("unknown_share", "baseline_unknown_share", "drift")
_HOURLY_REPORT_SCHEMA = ", ".join(
    [
        "hour_start timestamp",
        *map("{} bigint".format, _COUNT_COLUMNS),
        *map("{} double".format, _METRIC_COLUMNS),
    ]
)


def start_drift_monitor(
    topic: Topic,
    history_df: DataFrame,
    weights_df: DataFrame,
    folder: str,
    settings: StreamSettings,
) -> RunningJob:
    """Maintain an hourly drift report comparing the topic's committed messages with the baseline ``history_df``.

    ``unknown_share`` is the fraction of scored tokens missing from ``weights_df``, and ``drift`` is the total
    variation distance between the two distributions of predicted emotions. The baseline is scored once, on the first
    run. Each batch adds its counts to the hourly totals, so the result does not depend on arrival order.
    """
    flagged_weights_df = weights_df.withColumn(
        "known", (col("token") != BIAS_TOKEN).cast("int")
    )
    model = TokenWeightModel(flagged_weights_df, outputs=(*EMOTIONS, "known"))
    baseline_table = LoadFolder(topic.spark, f"{folder}/baseline")
    if not baseline_table.has():
        with temporary_tables():
            baseline_table.append(
                _aggregate_counts(model, history_df.select("message").dropna()),
                "history",
            )
    metrics = dict(
        zip(_METRIC_COLUMNS, _compute_drift_metrics(baseline_table.read().first()))
    )
    hourly_table = KeyedTable(
        topic.spark, f"{folder}/hours", ["hour_start"], _HOURLY_REPORT_SCHEMA
    )

    def upsert_hourly_counts(batch_df: DataFrame, label: str) -> None:
        if not hourly_table.has(label):
            counts_df = materialize(_aggregate_counts(model, batch_df, "hour_start"))
            by_hour = counts_df.unionByName(
                hourly_table.read(wanted=counts_df).drop(*_METRIC_COLUMNS)
            ).groupBy("hour_start")
            hourly_table.upsert(
                by_hour.agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
                ).withColumns(metrics),
                label,
            )

    hour_start = floor_to(col("record_time"), "hour").alias("hour_start")
    messages_df = valid_messages(
        topic.stream(settings, committed_only=True), keep=[hour_start]
    ).select("hour_start", "message")
    query = settings.batch_writer(messages_df, upsert_hourly_counts).start()
    return RunningJob(
        query,
        lambda: hourly_table.read().select("hour_start", "messages", *_METRIC_COLUMNS),
    )


def _aggregate_counts(
    model: TokenWeightModel, messages_df: DataFrame, *group_keys: str
) -> DataFrame:
    scored_df = model.with_logits(messages_df).select(
        *group_keys,
        top_emotion(F.slice("logits", 1, len(EMOTIONS))).alias("emotion"),
        least(size(tokens(col("message"))), lit(CONTEXT_TOKENS)).alias("read"),
        element_at("logits", -1).cast("bigint").alias("known"),
    )
    return scored_df.groupBy(*group_keys).agg(
        count("*").alias("messages"),
        F.sum("read").alias("tokens"),
        (F.sum("read") - F.sum("known")).alias("unknown"),
        *(count_if(col("emotion") == name).alias(name) for name in EMOTIONS),
    )


def _compute_drift_metrics(baseline: Row) -> tuple[Column, Column, Column]:
    def baseline_ratio(numerator: str, denominator: str) -> Column:
        return lit(
            baseline[numerator] / baseline[denominator]
            if baseline[denominator]
            else None
        ).cast("double")

    drift = (
        sum(
            F.abs(col(name) / col("messages") - baseline_ratio(name, "messages"))
            for name in EMOTIONS
        )
        / 2
    )
    return try_divide("unknown", "tokens"), baseline_ratio("unknown", "tokens"), drift
