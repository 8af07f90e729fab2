"""Incremental ingestion of new files into a topic."""

from pyspark.sql import DataFrame

from tidewire.jobs.load_files import publish_file_messages
from tidewire.operators.file_messages import (
    FILE_REPORT_SCHEMA,
    file_report,
    mixed_messages,
)
from tidewire.sources.files import FileSource
from tidewire.sources.topics import Topic
from tidewire.streaming.runtime import RunningJob, StreamSettings
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import materialize


def start_file_loading(
    source: FileSource, topic: Topic, report_path: str, settings: StreamSettings
) -> RunningJob:
    """Publish each new file once, parsed as text, CSV or JSON by file name, and report its message and byte counts."""
    report_table = LoadFolder(source.spark, report_path, FILE_REPORT_SCHEMA)

    def load_batch(batch_df: DataFrame, label: str) -> None:
        if new_files := source.arrived(batch_df, label, f"{settings.checkpoint}/files"):
            messages_df = materialize(mixed_messages(new_files))
            publish_file_messages(topic, messages_df, label)
            report_table.append(file_report(new_files.rows, messages_df), label)

    return RunningJob(
        settings.batch_writer(source.stream(), load_batch).start(), report_table.read
    )
