"""Executor-side access to files that Spark's built-in readers would skip or load entirely into memory."""

import posixpath
import re
from collections.abc import Iterator

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from tidewire.workspace import resolve_hadoop_path

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_LOOK_AHEAD_BYTES = 1 << 16


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an existing ``path`` as Spark would, returning a serializable file system and the path within it."""
    hadoop_path, hadoop_fs = resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    uri = hadoop_fs.resolvePath(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return fs.LocalFileSystem(), uri.getPath()
    return fs.FileSystem.from_uri(uri.toASCIIString())


def entries(
    file_system: fs.FileSystem, path: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """List the file or directory contents at ``path``, excluding Hadoop's ``.crc`` sidecar files."""
    path_info = file_system.get_file_info(path)
    listing = (
        [path_info]
        if path_info.is_file
        else file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
    )
    checksum_paths = {
        posixpath.join(posixpath.dirname(entry.path), f".{entry.base_name}.crc")
        for entry in listing
    }
    return (entry for entry in listing if entry.path not in checksum_paths)


def read_line_aligned_range(file: NativeFile, start: int, end: int, size: int) -> bytes:
    """Read the lines that begin in the byte range ``[start, end)``, including their line terminators.

    Only the first ``size`` bytes of the file are considered.
    """

    def find_line_start(offset: int) -> int:
        while 0 < offset < size:
            if terminator := _LINE_END.search(
                file.read_at(_LOOK_AHEAD_BYTES + 1, offset - 1)
            ):
                return min(offset - 1 + terminator.end(), size)
            offset += _LOOK_AHEAD_BYTES
        return min(offset, size)

    aligned_start = find_line_start(start)
    return file.read_at(find_line_start(end) - aligned_start, aligned_start)


def read_block_masking_escape(file: NativeFile, start: int, end: int) -> bytes:
    """Read bytes ``[start, end)``, replacing the first byte with a space if a preceding backslash escapes it."""
    backslash_start = start
    while backslash_start and file.read_at(1, backslash_start - 1) == b"\\":
        chunk_start = max(backslash_start - _LOOK_AHEAD_BYTES, 0)
        backslash_start = chunk_start + len(
            file.read_at(backslash_start - chunk_start, chunk_start).rstrip(b"\\")
        )
    block = file.read_at(end - start, start)
    return b" " + block[1:] if (start - backslash_start) % 2 else block
