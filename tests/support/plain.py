"""Row-by-row Python reference implementations of the library's Spark transformations."""

import csv
import io
import json

import pyarrow.parquet as pq

from tidewire.functions.emotions import EMOTIONS

INVALID_JSON = object()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_json(text: str | bytes | None):
    """Parse ``text`` as a single strict JSON value, returning ``INVALID_JSON`` on failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode(errors="replace") if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def valid_messages(data_dir: str, topic: str = "message_topic") -> list[dict]:
    """Return the valid records in arrival order, each merged with its parsed payload fields."""
    valid_records = []
    for record in table(data_dir, topic):
        parsed = parse_json(record["payload"])
        if (
            isinstance(parsed, dict)
            and all(
                isinstance(parsed.get(name), str)
                for name in ("message", "event_id", "origin_id")
            )
            and type(parsed.get("created_at")) is int
            and -(2**63) <= parsed["created_at"] < 2**63
        ):
            valid_records.append(parsed | record)
    return sorted(
        valid_records,
        key=lambda row: (row["record_time"], row["partition_id"], row["record_offset"]),
    )


def labelled_events(data_dir: str) -> list[dict]:
    first_by_event_id = {}
    for result in valid_messages(data_dir, "emotion_topic"):
        if result.get("emotion") in EMOTIONS:
            first_by_event_id.setdefault(result["event_id"], result)
    return list(first_by_event_id.values())


def lines(text: str) -> list[str]:
    return [line.strip() for line in io.StringIO(text, newline=None)]


def csv_objects(text: str) -> list[dict]:
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline=None)) if record
    ] or [[]]
    objects = []
    for record in records:
        fields = dict(zip(header, record + [None] * len(header)))
        if extra_values := record[len(header) :]:
            fields["null"] = json.dumps(
                extra_values, separators=(",", ":"), ensure_ascii=False
            )
        objects.append(fields)
    return objects


def encode_avro_line(line: int, text: str) -> bytes:
    def encode_zigzag_varint(number: int) -> bytes:
        bits = 2 * number if number >= 0 else -2 * number - 1
        groups = [
            bits >> shift & 0x7F for shift in range(0, max(bits.bit_length(), 1), 7)
        ]
        return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])

    return (
        encode_zigzag_varint(line)
        + encode_zigzag_varint(len(text.encode()))
        + text.encode()
    )


def parse_avro_line(payload: bytes | None) -> tuple[int, str] | None:
    stream, numbers = io.BytesIO(payload), []
    bits = shift = 0
    while len(numbers) < 2 and (byte := stream.read(1)):
        bits = bits | (byte[0] & 0x7F) << shift
        shift = shift + 7
        if byte[0] < 0x80:
            numbers.append(-(bits + 1) // 2 if bits % 2 else bits // 2)
            bits = shift = 0
    text = stream.read()
    if len(numbers) == 2 and -(2**31) <= numbers[0] < 2**31 and numbers[1] == len(text):
        return numbers[0], text.decode(errors="replace")
    return None


def history(parents: dict, commit: int | None) -> set:
    visited = set()
    while commit is not None and commit not in visited:
        visited.add(commit)
        commit = parents.get(commit)
    return visited
