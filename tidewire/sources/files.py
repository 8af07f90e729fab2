"""File sources for ingestion, backed by a directory or by a table with one file per row."""

import codecs
import io
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    xxhash64,
    zeroifnull,
)

from tidewire.functions.binding import bind
from tidewire.functions.text import lines, utf8_text
from tidewire.operators.file_pieces import (
    parse_json_arrays,
    compute_array_splits,
    parse_csv_files,
    parse_csv_lines,
    cut,
    flat_map_rows,
    parse_array_splits,
)
from tidewire.operators.sequences import number_in_blocks
from tidewire.sources.storage import (
    entries,
    resolve_filesystem,
    read_block_masking_escape,
    read_line_aligned_range,
)
from tidewire.sources.topics import escape_stream_path
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import broadcast_if_small, checkpoint, materialize

_FILE_TABLE_SCHEMA = "file_id bigint, file_name string, file_text string"
_DIR_ENTRY_SCHEMA = "path string, file_size bigint"
_LISTING_SCHEMA = "file_id bigint, file_name string, file_size bigint, path string"
_TEXT_BLOCK_BYTES = 512 << 10


@dataclass(frozen=True)
class FileSet(ABC):
    """A set of input files. ``rows`` holds each file's ``file_id``, ``file_name`` and ``file_size`` in bytes.

    Parsed records have the columns ``file_id``, ``position`` (1-based) and ``piece``. If ``num_partitions`` is set,
    records from files parsed by a single task are repartitioned to that many partitions.
    """

    rows: DataFrame

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def without(self, excluded_df: DataFrame) -> Self:
        return replace(
            self,
            rows=self.rows.join(
                excluded_df.select("file_id").distinct(), "file_id", "left_anti"
            ),
        )

    @abstractmethod
    def lines(self, num_partitions: int | None = None) -> DataFrame:
        """Return one row per line."""

    @abstractmethod
    def csv_rows(self, num_partitions: int | None = None) -> DataFrame:
        """Return one row per CSV data record, with the file's header in ``columns``."""

    @abstractmethod
    def json_elements(self, num_partitions: int | None = None) -> DataFrame:
        """Return one row per element of each file's JSON array.

        A file that is not a single JSON array yields one row with a null position.
        """


class FileSource(ABC):
    """Base class for batch and streaming file discovery."""

    spark: SparkSession

    @abstractmethod
    def current(self) -> FileSet:
        """Return the files currently in the source."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a stream that triggers a micro-batch whenever new files may be available."""

    @abstractmethod
    def arrived(
        self, batch_df: DataFrame, label: str, state_path: str
    ) -> FileSet | None:
        """Return the new files for a micro-batch of ``stream()``. A replayed batch returns the same files."""


@dataclass(frozen=True)
class FileTable(FileSource):
    """A file source backed by a Parquet table of ``file_id``, ``file_name`` and ``file_text``."""

    spark: SparkSession
    path: str

    def current(self):
        return _InlineFileSet(
            _with_size(self.spark.read.schema(_FILE_TABLE_SCHEMA).parquet(self.path))
        )

    def stream(self):
        return _with_size(
            self.spark.readStream.schema(_FILE_TABLE_SCHEMA).parquet(
                escape_stream_path(self.path)
            )
        )

    def arrived(self, batch_df, label, state_path):
        return _InlineFileSet(materialize(batch_df))


@dataclass(frozen=True)
class FileFolder(FileSource):
    """A file source for a single file or all files in a directory tree, regardless of name or size.

    A file's ID is a hash of its path. Files are decoded as UTF-8 with any leading byte order mark stripped, and
    lines are read in blocks of ``block_bytes``. There is no naming convention for in-progress files, so write new
    files to a staging location and then move them in.
    """

    spark: SparkSession
    path: str
    block_bytes: int = 8 << 20

    def current(self):
        file_system, root = resolve_filesystem(self.spark, self.path)
        return _StoredFileSet(
            checkpoint(_list_files(self.spark, file_system, root)),
            file_system,
            self.block_bytes,
        )

    def stream(self):
        # Spark's file stream skips hidden and empty files, so use a rate source as a trigger and list files per batch.
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def arrived(self, batch_df, label, state_path):
        file_system, root = resolve_filesystem(self.spark, self.path)
        file_log = LoadFolder(self.spark, state_path, _LISTING_SCHEMA)
        if not file_log.has(label):
            new_df = materialize(
                _list_files(self.spark, file_system, root).join(
                    file_log.read(), "file_id", "left_anti"
                )
            )
            if new_df.isEmpty():
                return None
            file_log.append(new_df, label)
        return _StoredFileSet(
            file_log.read(file_log.loads(label)), file_system, self.block_bytes
        )


class _InlineFileSet(FileSet):
    def lines(self, num_partitions=None):
        return cut(self.rows, lines(col("file_text")), num_partitions)

    def csv_rows(self, num_partitions=None):
        return parse_csv_files(self.rows, num_partitions)

    def json_elements(self, num_partitions=None):
        texts_df = self.rows.select("file_id", "file_text")
        is_large = octet_length("file_text") > _TEXT_BLOCK_BYTES
        if not num_partitions or texts_df.where(is_large).isEmpty():
            return parse_json_arrays(texts_df, io.StringIO, num_partitions)
        small_elements_df = parse_json_arrays(
            texts_df.where(~is_large.eqNullSafe(True)), io.StringIO, num_partitions
        )
        return small_elements_df.union(
            _parse_large_json_texts(texts_df.where(is_large), num_partitions)
        )


@dataclass(frozen=True)
class _StoredFileSet(FileSet):
    file_system: fs.FileSystem
    block_bytes: int

    def lines(self, num_partitions=None):
        file_system = self.file_system
        block_bytes = self.block_bytes

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                _, start, path, size = block.to_pylist()[0].values()
                with file_system.open_input_file(path) as file:
                    content = read_line_aligned_range(
                        file, start, start + block_bytes, size
                    )
                content = content if start else content.removeprefix(codecs.BOM_UTF8)
                yield block.select(["file_id", "block"]).append_column(
                    "content", pa.array([content])
                )

        block_start = explode(
            sequence(lit(0), col("file_size") - 1, lit(block_bytes))
        ).alias("block")
        blocks_df = self.rows.where(col("file_size") > 0).select(
            "file_id", block_start, "path", "file_size"
        )
        contents_df = blocks_df.repartition(self._readers()).mapInArrow(
            read_blocks, "file_id bigint, block bigint, content binary"
        )
        lines_df = contents_df.select(
            "file_id", "block", explode(lines(utf8_text(col("content")))).alias("piece")
        )
        return number_in_blocks(lines_df, ["file_id"], "block", "position")

    def csv_rows(self, num_partitions=None):
        records_df = parse_csv_lines(self.lines())
        return records_df.repartition(num_partitions) if num_partitions else records_df

    def json_elements(self, num_partitions=None):
        is_large = col("file_size") > self.block_bytes
        if self.rows.where(is_large).isEmpty():
            return self._whole_elements(num_partitions)
        return (
            self.where(~is_large)
            ._whole_elements(num_partitions)
            .union(self.where(is_large)._block_elements())
        )

    def _block_elements(self) -> DataFrame:
        file_system = self.file_system
        block_bytes = self.block_bytes
        num_partitions = self._readers()

        def read_block(start: int, path: str, size: int) -> bytes:
            with file_system.open_input_file(path) as file:
                return read_block_masking_escape(
                    file, start, min(start + block_bytes, size)
                )

        @contextmanager
        def open_text(
            start: int, end: int | None, path: str, size: int
        ) -> Iterator[io.TextIOWrapper]:
            with file_system.open_input_file(path) as file:
                split_stream = file.get_stream(start, (end or size) - start)
                yield io.TextIOWrapper(
                    split_stream, "utf-8-sig", errors="replace", newline=""
                )

        block_start = explode(
            sequence(lit(0), col("file_size") - 1, lit(block_bytes))
        ).alias("block")
        blocks_df = self.rows.select(
            "file_id", block_start, "path", "file_size"
        ).repartition(num_partitions)
        splits_df = compute_array_splits(blocks_df, read_block).join(
            self.rows.select("file_id", "path", "file_size"), "file_id"
        )
        return parse_array_splits(splits_df.repartition(num_partitions), open_text)

    def _whole_elements(self, num_partitions: int | None) -> DataFrame:
        file_system = self.file_system

        def open_text(path: str) -> io.TextIOWrapper:
            return io.TextIOWrapper(
                file_system.open_input_file(path),
                "utf-8-sig",
                errors="replace",
                newline="",
            )

        return parse_json_arrays(
            self.rows.select("file_id", "path").repartition(self._readers()),
            open_text,
            num_partitions,
        )

    def _readers(self) -> int:
        """Return the read parallelism: one task per 16 blocks, and at least one per core given enough input."""
        num_files, total_bytes = self.rows.agg(
            count("*"), zeroifnull(F.sum("file_size"))
        ).first()
        num_blocks = total_bytes // self.block_bytes
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(num_blocks // 16, min(num_files + num_blocks, num_cores), 1)


def _parse_large_json_texts(texts_df: DataFrame, num_partitions: int) -> DataFrame:
    """Parse large inline JSON arrays in parallel.

    The task that reads a row only slices its bytes. Scanning and parsing run across ``num_partitions`` tasks.
    """

    def split_into_blocks(file_id: int, content: bytes) -> Iterator[tuple]:
        file = pa.BufferReader(content)
        size = len(content)
        for start in range(0, size, _TEXT_BLOCK_BYTES):
            yield file_id, start, read_block_masking_escape(
                file, start, min(start + _TEXT_BLOCK_BYTES, size)
            )

    def populate_splits(content: Column) -> Column:
        def add_content(split: Column) -> Column:
            length = coalesce(split["end"], octet_length(content)) - split["start"]
            return split.withField(
                "content", substring(content, split["start"] + 1, length)
            )

        return transform("sections", add_content)

    def open_text(start: int, end: int | None, content: bytes) -> io.StringIO:
        return io.StringIO(content.decode(errors="replace"))

    contents_df = texts_df.select(
        "file_id", col("file_text").cast("binary").alias("content")
    )
    blocks_df = flat_map_rows(
        contents_df,
        split_into_blocks,
        "file_id bigint, block bigint, content binary",
        per_batch=1,
    )
    ranges_df = compute_array_splits(
        blocks_df.repartition(num_partitions), lambda _, content: content
    )
    ranges_df = ranges_df.groupBy("file_id").agg(
        collect_list(struct("start", "end")).alias("sections")
    )
    splits_df = contents_df.join(broadcast_if_small(ranges_df), "file_id")
    splits_df = splits_df.select(
        "file_id", inline(bind(col("content"), populate_splits))
    )
    return parse_array_splits(splits_df.repartition(num_partitions), open_text)


def _with_size(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("file_size", octet_length("file_text").cast("bigint"))


def _list_files(
    spark: SparkSession, file_system: fs.FileSystem, root: str
) -> DataFrame:
    """Recursively list the files under ``root``.

    One task lists the root, then its subdirectories are listed in parallel. A null size marks a directory.
    """

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_null()
                for directory in batch.filter(batch["file_size"].is_null())[
                    "path"
                ].to_pylist():
                    file_infos = entries(file_system, directory, recursive)
                    rows = [
                        {"path": entry.path, "file_size": entry.size}
                        for entry in file_infos
                    ]
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return entries_df.mapInArrow(expand_batches, _DIR_ENTRY_SCHEMA)

    root_df = (
        spark.range(1, numPartitions=1)
        .select(lit(root), lit(None).cast("bigint"))
        .toDF("path", "file_size")
    )
    top_level_df = expand_directories(root_df, recursive=False).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    file_name = substring_index("path", "/", -1).alias("file_name")
    files_df = expand_directories(top_level_df, recursive=True).dropna()
    return files_df.select(
        xxhash64("path").alias("file_id"), file_name, "file_size", "path"
    )
