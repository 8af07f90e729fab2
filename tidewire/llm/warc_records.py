"""Random-access scanning and parsing of WARC records (ISO 28500), uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_BUFFER_BYTES = 1 << 16


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record. ``headers`` has lowercase keys, and ``successor`` is the offset of the next record."""

    headers: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it contains an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


class WarcFile:
    """A WARC file on any file system that Arrow can read."""

    def __init__(self, uri: str):
        parts = urlsplit(uri)
        is_local = parts.scheme == "file"
        file_system, path = (
            (fs.LocalFileSystem(), unquote(parts.path))
            if is_local
            else fs.FileSystem.from_uri(uri)
        )
        raw = file_system.open_input_file(path)
        self._size = raw.size()
        self._file = io.BufferedReader(raw, _BUFFER_BYTES)
        self._gzipped = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def close(self) -> None:
        self._file.close()

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each parseable record starting in the range, including inside payloads."""
        magic = _GZIP_MAGIC if self._gzipped else _MAGIC
        self._file.seek(start)
        for match in re.finditer(
            re.escape(magic), self._file.read(end - start + len(magic) - 1)
        ):
            if record := self.record_at(start + match.start(), with_block=False):
                yield start + match.start(), record.successor

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        self._file.seek(offset)
        if not self._gzipped:
            return _parse_record(self._file, self._size, with_block)
        decompressor = zlib.decompressobj(wbits=31)
        content = io.BytesIO()
        try:
            while not decompressor.eof and (
                compressed := self._file.read(_BUFFER_BYTES // 8)
            ):
                content.write(decompressor.decompress(compressed))
        except zlib.error:
            return None
        size = content.tell()
        content.seek(0)
        record = _parse_record(content, size, with_block)
        if not decompressor.eof or record is None or record.successor != size:
            return None
        return WarcRecord(
            record.headers,
            record.block,
            self._file.tell() - len(decompressor.unused_data),
        )


def _parse_record(file: BinaryIO, size: int, with_block: bool) -> WarcRecord | None:
    if file.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    headers, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        elif field := _FIELD.fullmatch(line):
            name = field[1].lower()
            headers[name] = field[2].strip(" \t\r\n")
        else:
            return None
    length = headers.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or (end := file.tell() + int(length)) > size
    ):
        return None
    block = file.read(int(length)) if with_block else b""
    file.seek(end)
    return (
        WarcRecord(headers, block, file.tell())
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )
