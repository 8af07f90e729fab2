"""Incrementally split a JSON array of any size into the raw text of its elements."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

import numpy as np

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
# A parse error this close to the end of the buffer may just be a truncated literal or escape sequence.
_MAX_TOKEN_LENGTH = 16


def element_texts(
    file: TextIO, chunk_size: int = 1 << 20, first: bool = True, last: bool = True
) -> Iterator[str]:
    """Yield each element's raw text. Raises ``ValueError`` on reaching input that is not part of one valid array.

    ``file`` may be a split of an array. All splits but the ``first`` start with a comma, and only the ``last`` has
    the closing bracket.
    """
    scanner = _Scanner(file, chunk_size)
    if scanner.take() != ("[" if first else ","):
        raise ValueError("Not an array")
    separator = scanner.take() if first and scanner.peek() == "]" else ","
    while separator == ",":
        yield scanner.value()
        separator = scanner.take()
    if separator != ("]" if last else "") or scanner.peek():
        raise ValueError("Not exactly one array")


def scan_block_structure(
    block: bytes,
) -> tuple[int, list[tuple[int, int | None, int | None]]]:
    """Return a block's unescaped quote count and two nesting summaries, for starting outside and inside a string.

    Each summary holds the net change in bracket depth, and the relative depth and offset of the first outermost
    comma, if any. The block's boundaries must not split an escape sequence.
    """
    data = np.frombuffer(block.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    offsets = np.flatnonzero(np.isin(data, list(b'"[]{},')))
    tokens = data[offsets]
    is_quote = tokens == ord('"')
    in_string = np.logical_xor.accumulate(is_quote)
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int8) - np.isin(
        tokens, list(b"]}")
    )

    def summarize_nesting(
        outside_string: np.ndarray,
    ) -> tuple[int, int | None, int | None]:
        depth_change = int(depth_deltas[outside_string].sum())
        comma_indices = np.flatnonzero(outside_string & (tokens == ord(",")))
        if not len(comma_indices):
            return depth_change, None, None
        comma_depths = np.cumsum(depth_deltas * outside_string)[comma_indices]
        return (
            depth_change,
            int(comma_depths.min()),
            int(offsets[comma_indices[comma_depths.argmin()]]),
        )

    return int(is_quote.sum()), [
        summarize_nesting(~in_string),
        summarize_nesting(in_string),
    ]


class _Scanner:
    def __init__(self, file: TextIO, chunk_size: int):
        self._file = file
        self._chunk_size = chunk_size
        self._text = ""
        self._at = 0
        # Skip numeric conversion to avoid digit limits. `int` rejects NaN and Infinity, which aren't valid JSON.
        self._decoder = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def take(self) -> str:
        char = self.peek()
        self._at += len(char)
        return char

    def value(self) -> str:
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except RecursionError as error:
                raise ValueError("Nested too deeply") from error
            except json.JSONDecodeError as error:
                if not (
                    (error.msg.startswith("Unterminated") or self._near_end(error.pos))
                    and self._read_on()
                ):
                    raise
            else:
                if not (self._near_end(end) and self._read_on()):
                    start, self._at = self._at, end
                    return self._text[start:end]

    def _near_end(self, position: int) -> bool:
        return position > len(self._text) - _MAX_TOKEN_LENGTH

    def _read_on(self) -> bool:
        if chunk := self._file.read(max(self._chunk_size, len(self._text) - self._at)):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
