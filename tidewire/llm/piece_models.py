"""Parser for the vocabulary of a SentencePiece model file."""

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# Protobuf field numbers for the model, a piece, and the trainer and normalizer specs.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _LEADING_MARKER = 3, 3
_UNIGRAM = 1


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    log_score: float = 0.0
    kind: int = PieceKind.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by id. With ``leading_marker``, a dummy space is prepended to each text."""

    pieces: list[Piece]
    leading_marker: bool = True

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a ``.model`` file. Its normalisation rules are ignored to keep encoding lossless.

        A unigram model stores log probabilities. A BPE model only orders its pieces by descending frequency, so
        its log scores are estimated from rank using Zipf's law.
        """
        fields = list(_read_fields(content))
        trainer, normalizer = (
            dict(_read_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_read_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        if trainer.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM:
            scores = [
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ]
        else:
            ranks = range(1, len(entries) + 1)
            harmonic_sum = sum(1 / rank for rank in ranks)
            scores = [-math.log(rank * harmonic_sum) for rank in ranks]
        pieces = [
            Piece(entry[_TEXT].decode(), score, entry.get(_KIND, PieceKind.NORMAL))
            for entry, score in zip(entries, scores)
        ]
        return cls(pieces, bool(normalizer.get(_LEADING_MARKER, True)))


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
