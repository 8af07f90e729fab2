"""Join the message stream with its results to measure latency and find messages with no response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tidewire.functions.times import UNIT_MS
from tidewire.operators.answers import match_responses
from tidewire.operators.decode import extract_response_ids, valid_messages
from tidewire.sources.schemas import OFFSET_COLUMNS
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.tables.keyed import KeyedTable
from tidewire.tables.loads import Load, LoadFolder
from tidewire.workspace import materialize

_MATCH_SCHEMA = "partition_id bigint, record_offset bigint, event_id string, answers bigint, latency_ms bigint"


def start_result_matching(
    message_topic: Topic,
    result_topic: Topic,
    folder: str,
    settings: StreamSettings,
    window_ms: int = 10 * UNIT_MS["minute"],
) -> RunningJob:
    """Maintain the response count and first-response latency for each committed message record.

    Spark's stream-stream join would drop records behind the watermark and delay unmatched messages. Instead, this
    job stores the IDs and timestamps of both streams, and each batch recomputes the matches it can affect.
    The result is therefore complete after every batch, regardless of which stream is ahead.
    """
    spark = message_topic.spark
    # Store epoch microseconds, since Spark's default Parquet timestamps have no statistics for row group pruning.
    metadata_columns = [
        *OFFSET_COLUMNS,
        unix_micros("record_time").alias("recorded_us"),
    ]
    messages_df = valid_messages(
        message_topic.stream(settings, committed_only=True), metadata_columns
    ).withColumn("is_answer", lit(False))
    responses_df = extract_response_ids(
        result_topic.stream(settings), metadata_columns
    ).withColumn("is_answer", lit(True))
    events_df = responses_df.union(messages_df.select(responses_df.columns))
    event_table = LoadFolder(spark, f"{folder}/seen", events_df.schema)
    match_table = KeyedTable(spark, f"{folder}/matches", OFFSET_COLUMNS, _MATCH_SCHEMA)
    recorded_us = col("recorded_us")
    window_us = window_ms * 1000

    def upsert_matches(batch_df: DataFrame, label: str) -> None:
        new_df = materialize(batch_df)
        min_us, max_us = new_df.agg(F.min(recorded_us), F.max(recorded_us)).first()
        if min_us is None:
            return
        # Suffix the label with the load's time range, so loads outside a batch's join window are never opened.
        event_table.append(new_df, f"{label}.{min_us}.{max_us}")
        lower_us = min_us - window_us
        upper_us = max_us + window_us

        def is_candidate_load(load: Load) -> bool:
            batch_label, start_us, end_us = load.label.rsplit(".", 2)
            return (
                batch_label != label
                and int(start_us) <= upper_us
                and int(end_us) >= lower_us
                and event_table.is_finished(load)
            )

        history_df = event_table.read(
            list(filter(is_candidate_load, event_table.attempts()))
        ).where(recorded_us.between(lower_us, upper_us))
        candidates_df = new_df.unionByName(
            history_df.join(
                new_df.select("event_id").distinct(), "event_id", "left_semi"
            )
        )
        match_table.upsert(
            match_responses(
                candidates_df.where(col("is_answer") | (recorded_us <= max_us)),
                window_us,
            ),
            label,
        )

    return RunningJob(
        settings.batch_writer(events_df, upsert_matches).start(), match_table.read
    )
