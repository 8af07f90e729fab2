"""An append-only directory of labelled loads."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, substring
from pyspark.sql.types import StructType

from tidewire.tables.formats import file_format
from tidewire.workspace import empty, list_matching_names, path_exists

_LOAD_ID_COLUMN = "load_id"
_LOAD_NUMBER_DIGITS = 10
_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Load:
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class LoadFolder:
    """An append-only table with one partition, ``load_id=<number>-<label>``, per write.

    A load is complete once Spark writes its ``_SUCCESS`` marker, and each label is committed at most once. Failed
    writes are therefore never read, retries are idempotent, and no file is renamed or deleted. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    stored_as: str = "parquet"

    def loads(self, label_pattern: str = "*") -> list[Load]:
        """List the completed loads whose label matches a glob pattern, oldest first."""
        return self._matching(f"{label_pattern}/_SUCCESS")

    def attempts(self, label_pattern: str = "*") -> list[Load]:
        """List all matching loads, including incomplete ones, using a single non-recursive directory listing."""
        return self._matching(label_pattern)

    def is_finished(self, load: Load) -> bool:
        return path_exists(self.spark, f"{load.path}/_SUCCESS")

    def newest_first(self, label_pattern: str = "*") -> Iterator[Load]:
        """Iterate over completed loads, newest first. Success markers are checked lazily so callers can stop early."""
        return filter(self.is_finished, reversed(self.attempts(label_pattern)))

    def has(self, label_pattern: str = "*") -> bool:
        return any(self.newest_first(label_pattern))

    def append(
        self,
        rows: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.save,
    ) -> bool:
        """Write ``rows`` unless a completed load with this label exists. Return whether they were written.

        Incomplete loads are left in place and their numbers are not reused.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        attempts = self.attempts()
        if any(load.label == label and self.is_finished(load) for load in attempts):
            return False
        output_format = file_format(self.stored_as)
        writer = (
            output_format.configure(output_format.storable(rows).write)
            .option(_MARK_SUCCESS_SETTING, "true")
            .partitionBy(*partition_by)
        )
        load_number = attempts[-1].number + 1 if attempts else 0
        save(
            writer,
            f"{self.path}/{_LOAD_ID_COLUMN}={load_number:0{_LOAD_NUMBER_DIGITS}d}-{label}",
        )
        return True

    def read(
        self, loads: list[Load] | None = None, number_column: str | None = None
    ) -> DataFrame:
        """Read ``loads`` (default: all completed loads), optionally adding the load number as ``number_column``."""
        loads = self.loads() if loads is None else loads
        if loads:
            paths = [load.path for load in loads]
            df = file_format(self.stored_as).read(
                self.spark, paths, self.schema, basePath=self.path
            )
        elif self.schema is not None:
            df = empty(self.spark, self.schema)
        else:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        if number_column:
            load_number = (
                substring(_LOAD_ID_COLUMN, 1, _LOAD_NUMBER_DIGITS)
                if _LOAD_ID_COLUMN in df.columns
                else lit(None)
            )
            df = df.withColumn(number_column, load_number.cast("bigint"))
        return df.drop(_LOAD_ID_COLUMN)

    def read_latest(self) -> DataFrame:
        """Read only the latest completed load, for tables where each load is a full refresh."""
        return self.read(list(islice(self.newest_first(), 1)))

    def _matching(self, pattern: str) -> list[Load]:
        loads = []
        for dir_name in list_matching_names(
            self.spark,
            self.path,
            f"{_LOAD_ID_COLUMN}={'?' * _LOAD_NUMBER_DIGITS}-{pattern}",
        ):
            load_number, _, label = dir_name.removeprefix(
                f"{_LOAD_ID_COLUMN}="
            ).partition("-")
            loads.append(Load(int(load_number), label, f"{self.path}/{dir_name}"))
        return loads


def write_latest_version(
    rows: DataFrame, path: str, stored_as: str = "parquet"
) -> DataFrame:
    """Write ``rows`` as the latest version of the table at ``path`` and read that version back."""
    versions = LoadFolder(rows.sparkSession, path, rows.schema, stored_as)
    versions.append(rows, uuid.uuid4().hex)
    return versions.read_latest()
