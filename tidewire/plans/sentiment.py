"""Plans for keyword-based sentiment analysis."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tidewire.models.lexicon import spread_polarity
from tidewire.models.subjects import discover_subjects
from tidewire.operators import sentiment
from tidewire.operators.changes import usable_changes, deduplicate_changes
from tidewire.operators.decode import decode_json
from tidewire.plans.dataset import PLAN_CLOCK, SENTIMENT_TOPIC, Dataset, create_topic
from tidewire.sources.schemas import (
    SENTIMENT_RESULT_SCHEMA,
    STORED_MESSAGE_SCHEMA,
    select_fields,
)
from tidewire.streaming import enrich
from tidewire.streaming.runtime import catch_up
from tidewire.streaming.sinks import start_rolling_text_sink, start_table_sink
from tidewire.workspace import materialize_result, new_folder


def sentiment_stream(
    spark: SparkSession, data_dir: str, clock: datetime = PLAN_CLOCK
) -> DataFrame:
    """Score the message stream and return the results published to the sentiment topic.

    Payloads that can't be scored are labelled Error, so the input and output topics have the same record count.
    """
    settings = catch_up(new_folder(spark, "sentiment"), consumer_group="sentiment")
    job = enrich.start_sentiment(
        Dataset(spark, data_dir).messages,
        create_topic(spark, SENTIMENT_TOPIC),
        settings,
        clock,
    )
    return decode_json(job.run().read(), SENTIMENT_RESULT_SCHEMA)


def sentiment_lake_append(
    spark: SparkSession, data_dir: str, clock: datetime = PLAN_CLOCK
) -> DataFrame:
    """Append the sentiment stream to a catalog table and count messages and characters per label.

    The table keeps results queryable in SQL beyond the topic's retention. Each run uses a unique namespace.
    """
    work_dir = new_folder(spark, "sentiment-table")
    settings = catch_up(work_dir)
    results = enrich.sentiment_stream(
        Dataset(spark, data_dir).messages, settings, clock
    )
    table = (
        start_table_sink(
            results,
            f"results_{uuid.uuid4().hex}.sentiment",
            settings,
            f"{work_dir}/tables",
        )
        .run()
        .read()
    )
    return table.groupBy("sentiment").agg(
        count("*").alias("messages"), F.sum(length("message")).alias("total_characters")
    )


def sentiment_rolling_text(
    spark: SparkSession, data_dir: str, clock: datetime = PLAN_CLOCK
) -> DataFrame:
    """Write sentiment results to rolling text files and read them back.

    The output is size-limited JSON Lines files, suitable for log tools.
    """
    work_dir = new_folder(spark, "sentiment-files")
    settings = catch_up(work_dir)
    results = enrich.sentiment_stream(
        Dataset(spark, data_dir).messages, settings, clock
    )
    return (
        start_rolling_text_sink(results, f"{work_dir}/files", settings)
        .run()
        .read()
        .select("message", "sentiment")
    )


def sentiment_by_origin_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sentiment distribution for each producer in the lake.

    Net sentiment ranges from -1 to 1, so producers can be compared regardless of message volume.
    """
    return sentiment.daily_sentiment_distribution(
        Dataset(spark, data_dir).texts("lake_messages")
    )


def sentiment_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's matches, co-occurrences with the opposite polarity, and misses due to punctuation.

    Use before editing the keyword lists to assess the impact of whole-token matching and negative keyword precedence.
    """
    return sentiment.keyword_report(Dataset(spark, data_dir).texts("lake_messages"))


def sentiment_negative_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive negative messages from the same producer.

    Unlike a single negative message, a streak suggests an incident. Duplicate and incomplete rows are dropped first.
    """
    return materialize_result(
        lambda: sentiment.find_negative_streaks(
            Dataset(spark, data_dir).table("lake_messages")
        )
    )


def sentiment_edit_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment transitions caused by message edits in the change topic.

    Shows how often the originally assigned label has become stale.
    """
    pruned_schema = select_fields(STORED_MESSAGE_SCHEMA, "event_id", "message")
    return sentiment.count_sentiment_transitions(
        deduplicate_changes(
            usable_changes(Dataset(spark, data_dir).changes.read(), pruned_schema)
        )
    )


def sentiment_lexicon_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity scores to the lake's non-keyword tokens to find candidates for the keyword lists.

    A token scores high if it co-occurs with known keywords, directly or transitively.
    """
    return spread_polarity(Dataset(spark, data_dir).table("lake_messages"))


def message_subject_model(
    spark: SparkSession, data_dir: str, num_subjects: int = 8
) -> DataFrame:
    """Discover subjects in the lake's messages and assign each message a subject and a sentiment.

    Subjects are learned unsupervised and named by their most frequent terms. ``clear`` is false for ambiguous matches.
    """
    lake_messages = Dataset(spark, data_dir).texts("lake_messages")
    messages = lake_messages.select("commit_id", "event_id", "message").dropna(
        subset=["message"]
    )
    return sentiment.with_sentiment(
        materialize_result(
            lambda: discover_subjects(messages, num_subjects).assign(messages)
        )
    )


def sentiment_by_subject(
    spark: SparkSession, data_dir: str, num_subjects: int = 8
) -> DataFrame:
    """Compute the sentiment distribution for each subject discovered in the lake's messages.

    Shows which subjects drive negative sentiment. Messages with an ambiguous subject are counted separately.
    """
    labelled_messages = message_subject_model(spark, data_dir, num_subjects)
    return sentiment.sentiment_distribution(
        labelled_messages, "subject", "subject_terms", "clear"
    )
