"""Plans that inspect, replay and archive topics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewire.jobs.replay import repair_and_replay
from tidewire.operators import topic_audit
from tidewire.operators.decode import with_payload_text
from tidewire.plans.dataset import MESSAGE_TOPIC, Dataset, create_topic
from tidewire.sources.schemas import OFFSET_COLUMNS, MESSAGE_SCHEMA
from tidewire.streaming import routing
from tidewire.streaming.consumers import OffsetStore, start_consumer
from tidewire.streaming.ingest import start_archive
from tidewire.streaming.runtime import catch_up
from tidewire.workspace import new_folder


def topic_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire message topic with keys and payloads decoded as text.

    Useful for inspecting raw producer output. Aborted records are included, and no offsets are committed.
    """
    return topic_audit.decode_records_as_text(
        Dataset(spark, data_dir, parses_text=False).messages.read()
    )


def topic_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last five records of the emotion topic, each ranked from its own end.

    A quick check that an output topic started correctly and is still receiving records.
    """
    return topic_audit.head_and_tail(
        Dataset(spark, data_dir, parses_text=False).emotions.read()
    )


def topic_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's record count and depth.

    Depth is the offset span, which a broker can report cheaply. It exceeds the record count when offsets have gaps.
    """
    dataset = Dataset(spark, data_dir, parses_text=False)
    topics = (dataset.messages, dataset.emotions, dataset.changes, dataset.lines)
    return topic_audit.topic_depths(
        reduce(DataFrame.union, (topic.read() for topic in topics))
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the message topic, with the record times before and after each gap.

    Helps locate and roughly date data loss reported by a consumer. Returns one row per contiguous missing range.
    """
    return topic_audit.find_offset_gaps(
        Dataset(spark, data_dir, parses_text=False).messages.read()
    )


def topic_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each message record's lateness against its partition's zero-delay watermark.

    Shows the watermark delay that a stateful job using record time would need to avoid dropping late data.
    """
    return topic_audit.watermark_audit(
        Dataset(spark, data_dir, parses_text=False).messages.read()
    )


def distinct_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct seconds that contain messages, by record time and by event time.

    Event-time seconds are the expected keys of the per-second view; record-time seconds show when producers ran.
    """
    return topic_audit.distinct_seconds(Dataset(spark, data_dir).messages.read())


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in message payloads against the declared schema.

    Returns one row per field and JSON type, with first-seen and last-seen times for tracking schema drift.
    """
    return topic_audit.profile_schema(
        Dataset(spark, data_dir).messages.read(), MESSAGE_SCHEMA
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per partition of the message topic.

    Without a committed offset, all records count as unread. Offsets that expired before being consumed count as lost.
    """
    dataset = Dataset(spark, data_dir, parses_text=False)
    return topic_audit.consumer_lag(
        dataset.messages.read(), dataset.table("saved_offsets")
    )


def topic_resume_from_offsets(
    spark: SparkSession, data_dir: str, consumer: str = "lake"
) -> DataFrame:
    """Resume a consumer from its committed offsets and return the records it receives.

    New offsets are committed to a working copy of the offset log after the records are delivered.
    """
    dataset = Dataset(spark, data_dir, parses_text=False)
    work_dir = new_folder(spark, "consumer")
    offset_store = OffsetStore(
        spark, f"{work_dir}/offsets", earlier=dataset.table("saved_offsets")
    )
    job = start_consumer(
        dataset.messages,
        consumer,
        offset_store,
        f"{work_dir}/delivered",
        catch_up(work_dir),
    )
    return with_payload_text(job.run().read()).select(
        *OFFSET_COLUMNS, "record_time", "payload_text"
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined message records separately and return each record's validation status.

    Strict jobs silently skip invalid records. Quarantining them with a failure reason helps to fix their producers.
    """
    work_dir = new_folder(spark, "validation")
    job = routing.start_validation(
        Dataset(spark, data_dir).messages, f"{work_dir}/records", catch_up(work_dir)
    )
    return job.run().read().select(*OFFSET_COLUMNS, "status", "bad_fields")


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and replay invalid message records and return each outcome: replayed, duplicate or rejected.

    Recovers events from a faulty producer without publishing duplicates.
    """
    source = Dataset(spark, data_dir).messages
    target = create_topic(spark, MESSAGE_TOPIC)
    outcomes = repair_and_replay(source, target, new_folder(spark, "repair"))
    return outcomes.select(*OFFSET_COLUMNS, "outcome", *MESSAGE_SCHEMA.names)


def decode_avro_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro line topic and flag corrupt records.

    Returns one row per record: corrupt records are retained and do not fail the stream.
    """
    work_dir = new_folder(spark, "lines")
    job = routing.start_line_decoding(
        Dataset(spark, data_dir).lines, f"{work_dir}/lines", catch_up(work_dir)
    )
    return job.run().read()


def topic_archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw message records as both JSON and Avro files and read them back.

    Archives preserve the raw bytes so records can be decoded with a newer schema after topic retention expires.
    """
    topic = Dataset(spark, data_dir, parses_text=False).messages
    jobs = {}
    for file_format in ("json", "avro"):
        work_dir = new_folder(spark, f"{file_format}-archive")
        jobs[file_format] = start_archive(
            topic, f"{work_dir}/files", file_format, catch_up(work_dir)
        )
    archives = (
        job.run().read().select(lit(fmt).alias("file_format"), "*")
        for fmt, job in jobs.items()
    )
    return reduce(DataFrame.union, archives)


def topic_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the decoded message topic for CSV-only tools and read the files back.

    Preserves quotes, line breaks, leading and trailing spaces, and the distinction between null and empty strings.
    """
    work_dir = new_folder(spark, "csv-export")
    job = start_archive(
        Dataset(spark, data_dir).messages,
        f"{work_dir}/files",
        "csv",
        catch_up(work_dir),
        MESSAGE_SCHEMA,
    )
    return job.run().read()
