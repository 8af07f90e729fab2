"""Access to the platform's tables, stored as ``<name>.parquet`` in a single directory."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions.emotions import EMOTIONS
from tidewire.models.token_weights import TokenWeightModel
from tidewire.operators.lake import COMMITS_SCHEMA, REFS_SCHEMA, Lake
from tidewire.sources.files import FileTable
from tidewire.sources.schemas import SAVED_OFFSET_SCHEMA, STORED_MESSAGE_SCHEMA
from tidewire.sources.topics import FolderTopic
from tidewire.tables.branched import LakePaths
from tidewire.workspace import new_folder, get_small_table_parallelism

MESSAGE_TOPIC = "message"
SENTIMENT_TOPIC = "sentiment_analysis"
EMOTION_TOPIC = "message_emotions"
CHANGE_TOPIC = "cdc"
LINE_TOPIC = "text_lines"

# Default timestamp for plan output, fixed so that runs are reproducible.
PLAN_CLOCK = datetime(2024, 2, 1, tzinfo=UTC)

# Read schemas for all tables except the topics and the source files table.
TABLE_SCHEMAS = {
    "lake_messages": "commit_id bigint, event_id string, origin_id string, message string, created_at bigint",
    "lake_commits": COMMITS_SCHEMA,
    "lake_refs": REFS_SCHEMA,
    "saved_offsets": SAVED_OFFSET_SCHEMA,
    "db_messages": STORED_MESSAGE_SCHEMA,
    "db_writes": (
        "write_id bigint, written_at timestamp_ntz, rolled_back boolean, supplied array<string>, "
        "event_id string, origin_id string, message string, created_at bigint, updated_at timestamp_ntz"
    ),
    "emotion_weights": ", ".join(
        ["token string", *(f"{emotion} int" for emotion in EMOTIONS)]
    ),
    "documents": "doc_id bigint, text string",
}


@dataclass(frozen=True)
class Dataset:
    """Table reader. With ``parses_text``, small topics and ``texts`` tables are repartitioned to use all cores."""

    spark: SparkSession
    folder: str
    parses_text: bool = True

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def texts(self, name: str) -> DataFrame:
        """Read a table for tokenization or text search, repartitioning it if needed."""
        num_partitions = self._tasks(name)
        return (
            self.table(name).repartition(num_partitions)
            if num_partitions
            else self.table(name)
        )

    @property
    def messages(self) -> FolderTopic:
        return self._topic(MESSAGE_TOPIC, "message_topic")

    @property
    def emotions(self) -> FolderTopic:
        return self._topic(EMOTION_TOPIC, "emotion_topic")

    @property
    def changes(self) -> FolderTopic:
        return self._topic(CHANGE_TOPIC, "change_topic")

    @property
    def lines(self) -> FolderTopic:
        return self._topic(LINE_TOPIC, "line_topic")

    @property
    def files(self) -> FileTable:
        return FileTable(self.spark, self.path("source_files"))

    @property
    def lake_files(self) -> LakePaths:
        return LakePaths(
            self.path("lake_messages"),
            self.path("lake_commits"),
            self.path("lake_refs"),
        )

    def lake(self) -> Lake:
        return self.lake_files.read(self.spark, TABLE_SCHEMAS["lake_messages"])

    def emotion_model(self) -> TokenWeightModel:
        return TokenWeightModel(self.table("emotion_weights"))

    def _topic(self, topic: str, name: str) -> FolderTopic:
        return FolderTopic(self.spark, topic, self.path(name), tasks=self._tasks(name))

    def _tasks(self, name: str) -> int | None:
        return (
            get_small_table_parallelism(self.spark, self.path(name))
            if self.parses_text
            else None
        )


def create_topic(spark: SparkSession, name: str) -> FolderTopic:
    """Create an empty topic in the shared workspace directory."""
    return FolderTopic(spark, name, new_folder(spark, name))
