"""Table metadata, such as the schema, that can be read and updated without running a Spark job."""

import json
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidewire.workspace import resolve_hadoop_path, list_matching_names, write_new_file


@dataclass(frozen=True)
class Journal:
    """A directory of numbered JSON files, where the latest holds the current state. Appends are atomic."""

    spark: SparkSession
    path: str

    def latest(self) -> dict | None:
        if not (file_names := self._entries()):
            return None
        hadoop_path, file_system = resolve_hadoop_path(
            self.spark, f"{self.path}/{file_names[-1]}"
        )
        with closing(file_system.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def append(self, entry: dict) -> None:
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        write_new_file(self.spark, temp_path, json.dumps(entry).encode())
        final_path, file_system = resolve_hadoop_path(
            self.spark, f"{self.path}/{len(self._entries()):010d}.json"
        )
        if file_system.exists(final_path) or not file_system.rename(
            resolve_hadoop_path(self.spark, temp_path)[0], final_path
        ):
            raise FileExistsError(f"Another writer has just added to {self.path}")

    def _entries(self) -> list[str]:
        return list_matching_names(self.spark, self.path, "*.json")
