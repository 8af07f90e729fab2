"""Small edge-case datasets for every table. All text and corrupt data are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.records import (
    TIMESTAMP_UTC,
    MESSAGE_RECORD_SCHEMA,
    NOON,
    NOON_MS,
    RECORD_SCHEMA,
    encode_payload,
    message,
)
from tidewire.functions.emotions import EMOTIONS

TEXT = pa.string()
NUMBER = pa.int64()
WALL_CLOCK = pa.timestamp("us")

TEXTS = [
    "a GREAT day",
    "love and hate",
    "it was good.",
    "(good) good, BAD!",
    "not good",
    "unhappy",
    "so\tsad",
    "awful",
    "bad bad day",
    "sad\u00a0news\u3000today\x1fagain\u2028and\x85again",
    "go\u200bod ＧＯＯＤ Café 😀",
    "ﬁ sad",
    "😀 sad",
    "",
    " \t ",
    " padded ",
    'comma, "quote" and back\\slash\\',
    "one\ntwo\r\nthree\rfour\n",
    "\r",
    '""',
    "#hash",
    "nul\x00byte",
    "null",
    "true",
    "12.5",
    '{"message": "inner"}',
    "[sad]",
    " ".join(["day"] * 512),
    " " + " ".join(["day"] * 511 + ["sad", "café", "love"]),
]

# Values on both sides of the minute and gap boundaries, pre-epoch timestamps, and the datetime and int64 limits.
EPOCH_MS = [
    *(
        NOON_MS + offset
        for offset in (
            0,
            1,
            999,
            60_000,
            120_001,
            -60_001,
            -3_600_000,
            -43_200_001,
            -43_140_000,
        )
    ),
    *(0, -1, -1000, -60_001, 1_706_702_400, -62_135_590_000_000, 253_402_300_000_000),
    *(-62_135_596_800_001, 253_402_300_800_000, 2**63 - 1, -(2**63)),
]

_VALID_PAYLOAD = json.dumps(message("good", event_id="e1"))
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "plain bad text",
    "true love",
    "5 good things",
    "[1] a good note",
    "[1]",
    '"good"',
    "5",
    "null",
    "NaN",
    "{}",
    '{"x":"a good day"}',
    '{"message":"good",}',
    "{'message':'good'}",
    '{"message":"a","event_id":{"a":tru},"created_at":1}',
    '{"message":"a","event_id":"\t}',
    f" \n{_VALID_PAYLOAD}\r\n",
    f"\ufeff{_VALID_PAYLOAD}",
    f"[{_VALID_PAYLOAD}]",
    _VALID_PAYLOAD[:-1],
    _VALID_PAYLOAD[:40],
    *(
        _VALID_PAYLOAD + suffix
        for suffix in (" x", "{}", "}", "]", ",1", ',"a":2', "]}")
    ),
    _VALID_PAYLOAD.encode().replace(b"good", b"go\xffod \xe9 sad"),
    *(
        json.dumps({**message(), name: value}, separators=(",", ":"))
        for name, values in {
            "message": (None, 5, True, ["good"], {"body": "bad"}),
            "created_at": (None, "12", 1.5, 1e3, 2**63, [1], {"message": "in"}),
            "event_id": (None, 7, "12345678901234567890123456789e12", ""),
            "origin_id": (None, False, ""),
            "id": ("other",),
            "Message": ("sad",),
            "client": ({"message": 1, "tags": []},),
        }.items()
        for value in values
    ),
]

FILES = {
    "plain.txt": " a \n\nb",
    "endings.log": "one\r\ntwo\rthree\n\r\n",
    "spaces and+plus%20.txt": "\u00a0sad\u2028news\x0bhere\u3000\n\x1f\n",
    "empty.txt": "",
    "blank.txt": "\n",
    "long.txt": "é" * 9000 + "\n" + "day\n" * 130,
    "upper.CSV": "a,b\n1,2\n",
    "simple.csv": "a,b\n1,\n1,\n,\n",
    "quoted.csv": '"a","b c"\r\n"x,y","say ""hi"""\r\n"line\r\nbreak", back\\slash \r\r\n"",""""\r\n5" nail,"\n"',
    "ragged.csv": '\na,b,a\n1\n1,2\n1,2,3\n1,2,3,4,"é ""q""",\n \n',
    "named.csv": "null,,x\n1,2,3\n1,2,3,4\n",
    "header.csv": "a,b\n",
    "empty.csv": "",
    "array.json": '\n[{"message": "hi", "n": null}, null, 1.5, -7, "x", true, [1, [2]], {"message": 5}, {}, "x"]\n',
    "none.json": "[ ]",
    "object.json": '{"rows": [1]}',
    "trailing.json": "[1] [2]",
    "two.json": "[1],[2]",
    "closed.json": "[1]]",
    "cut.json": '[{"message": "a"}, {"message": "b',
    "null.json": "null",
    "empty.json": "",
}

AVRO_PAYLOADS = [
    *map(
        bytes.fromhex, ("02046869", "0200", "0100", "820000", "0204ff69", "0284006869")
    ),
    *map(bytes.fromhex, ("feffffff0f00", "ffffffff0f00")),
    *map(
        bytes.fromhex,
        (
            "",
            "02",
            "82",
            "020468",
            "0204686900",
            "0201",
            "808080801000",
            "02feffffffffffffffff01",
        ),
    ),
    bytes.fromhex("8001d804") + b" x " * 100,
    b'{"line": 1, "text": "hi"}',
    None,
]

DOCUMENTS = [
    None,
    "Dr. Who isn't here!  Really?\nYes... 3.14\u00a0e\u0301lan_2. ",
    *TEXTS,
]
DOCUMENTS += ["no\nend", "?! . x.\u3000😀😀"]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write the tables to ``output_dir`` and return its path. If ``empty`` is true, write only their schemas."""
    rng = random.Random(7)
    snapshot = make_stored_rows(rng)
    tables = {
        "message_topic": _topic(
            rng,
            "message",
            [*MALFORMED_PAYLOADS, *_make_messages(rng, 150)],
            MESSAGE_RECORD_SCHEMA,
        ),
        "emotion_topic": _topic(
            rng, "message_emotions", [*MALFORMED_PAYLOADS, *_make_emotion_results(rng)]
        ),
        "change_topic": _topic(
            rng,
            "cdc",
            [*MALFORMED_PAYLOADS, *_make_change_events(rng, snapshot.to_pylist())],
        ),
        "line_topic": _topic(rng, "text_lines", AVRO_PAYLOADS),
        "saved_offsets": _make_saved_offsets(),
        "source_files": _make_table(
            zip(range(len(FILES)), FILES, FILES.values()),
            file_id=NUMBER,
            file_name=TEXT,
            file_text=TEXT,
        ),
        "documents": _make_table(enumerate(DOCUMENTS), doc_id=NUMBER, text=TEXT),
        "db_messages": snapshot,
        "db_writes": writes(rng, 150),
        "emotion_weights": _weights(rng),
        **_make_lake_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_stored_rows(rng: random.Random) -> pa.Table:
    rows = []
    for key in range(0, 40, 2):
        timestamps = (
            _random_timestamp(rng),
            _random_timestamp(rng),
            _random_timestamp(rng) if key % 7 else None,
        )
        rows.append(
            (
                f"e{key}",
                _maybe_null(rng, _random_origin_id(rng)),
                _maybe_null(rng, rng.choice(TEXTS)),
                *timestamps,
            )
        )
    timestamp_columns = dict.fromkeys(
        ("created_at", "inserted_at", "updated_at"), WALL_CLOCK
    )
    return _make_table(
        rows, event_id=TEXT, origin_id=TEXT, message=TEXT, **timestamp_columns
    )


def writes(rng: random.Random, count: int) -> pa.Table:
    """Generate writes with low-cardinality timestamps so that supplied and stored values often match."""
    rows = [
        (
            write_id,
            _random_timestamp(rng) or datetime(2024, 1, 31),
            _maybe_null(rng, _random_event_id(rng)),
            [
                name
                for name in ("origin_id", "message", "created_at")
                if rng.random() < 0.4
            ]
            + (["updated_at"] if rng.random() < 0.8 else []),
            _maybe_null(rng, _random_origin_id(rng)),
            _maybe_null(rng, rng.choice(TEXTS)),
            _maybe_null(rng, rng.choice(EPOCH_MS)),
            _random_timestamp(rng),
            rng.random() < 0.1,
        )
        for write_id in rng.sample(range(-50, 10 * count), count)
    ]
    return _make_table(
        rows,
        write_id=NUMBER,
        written_at=WALL_CLOCK,
        event_id=TEXT,
        supplied=pa.list_(TEXT),
        origin_id=TEXT,
        message=TEXT,
        created_at=NUMBER,
        updated_at=WALL_CLOCK,
        rolled_back=pa.bool_(),
    )


def _make_table(rows, **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.1 else value


def _random_event_id(rng: random.Random) -> str:
    return "e0" if rng.random() < 0.35 else f"e{rng.randrange(60)}"


def _random_origin_id(rng: random.Random) -> str:
    return "o0" if rng.random() < 0.5 else f"o{rng.randrange(12)}"


def _random_timestamp(rng: random.Random) -> datetime | None:
    return _maybe_null(
        rng,
        datetime(2024, 1, 31, 12)
        + timedelta(microseconds=rng.choice([-250_000, 0, 1])),
    )


def _make_messages(rng: random.Random, count: int) -> list[dict]:
    valid_messages = [
        message(
            rng.choice(TEXTS),
            rng.choice(EPOCH_MS),
            _random_event_id(rng),
            _random_origin_id(rng),
        )
        for _ in range(count)
    ]
    return valid_messages + [
        dict(reversed(duplicate.items())) for duplicate in valid_messages[:10]
    ]


def _make_emotion_results(rng: random.Random) -> list[dict]:
    labels = [*EMOTIONS[1:] * 4, "JOY", " joy", "", "bored", None, 3]
    return [
        {**payload, "emotion": rng.choice(labels)}
        for payload in _make_messages(rng, 110)
    ]


def _make_change_events(rng: random.Random, snapshot: list[dict]) -> list[dict]:
    """Generate a valid CDC history, then drop, corrupt or duplicate some events. Duplicates may differ in content."""

    def to_row_image(row: dict | None) -> dict | None:
        return json.loads(json.dumps(row, default=datetime.isoformat))

    state = {row["event_id"]: row for row in snapshot}
    events = []
    for seq in range(-3, 140):
        key = _random_event_id(rng)
        old_row = state.get(key)
        new_row = {**rng.choice(snapshot), "event_id": key}
        action = (
            rng.choice(["update", "update", "delete", "read"]) if old_row else "insert"
        )
        state[key] = {"delete": None, "read": old_row}.get(action, new_row)
        committed_at = datetime(2024, 1, 31, 12) + timedelta(seconds=seq - 70)
        before = None if action == "read" else old_row
        event = {"action": action, "seq": seq, "committed_at": committed_at.isoformat()}
        event |= {"before": to_row_image(before), "after": to_row_image(state[key])}
        corruptions = [
            {"seq": str(seq)},
            {"action": action.upper()},
            {"committed_at": "2024-02-30T00:00:00"},
            {"committed_at": "2024-01-31T00:00:00Z"},
            {"before": 5},
            {
                "after": {
                    "event_id": key,
                    "message": 7,
                    "created_at": "soon",
                    "updated_at": 1,
                }
            },
            {"after": to_row_image(new_row)},
        ]
        dropped = []
        duplicated = [event, event | rng.choice([{}, corruptions[-1]])]
        corrupted = [event | rng.choice(corruptions)]
        events += rng.choices([[event], dropped, duplicated, corrupted], [6, 1, 2, 2])[
            0
        ]
    return events


def _topic(
    rng: random.Random, name: str, payloads: list, schema: pa.Schema = RECORD_SCHEMA
) -> pa.Table:
    offsets = {0: 0, 1: 2**32, 7: 500}
    time_deltas = [
        timedelta(hours=-2),
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(microseconds=1500),
    ]
    time_deltas += [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(minutes=70),
    ]
    headers = [None, [], [("k", b"\xff\x00"), ("k", None), (None, b"")]]
    records = []
    for payload in rng.sample(payloads, len(payloads)):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 40])
        values = (
            partition,
            offsets[partition],
            name,
            NOON + rng.choice(time_deltas),
            rng.choice([None, b"", b"k\xff"]),
        )
        values += (encode_payload(payload), rng.choice(headers), rng.random() < 0.05)
        records.append(dict(zip(schema.names, values)))
    return pa.Table.from_pylist(records, schema)


def _make_saved_offsets() -> pa.Table:
    offset_commits = [
        ("lake", 0, 900),
        ("lake", 0, 300),
        ("lake", 1, 5),
        ("lake", 9, 1),
        ("emotion", 7, 10**6),
        ("idle", 9, 0),
    ]
    rows = ((save_id, *commit, NOON) for save_id, commit in enumerate(offset_commits))
    return _make_table(
        rows,
        save_id=NUMBER,
        consumer=TEXT,
        partition_id=NUMBER,
        next_offset=NUMBER,
        saved_at=TIMESTAMP_UTC,
    )


def _weights(rng: random.Random) -> pa.Table:
    tokens = [
        "",
        "sad",
        "good",
        "good.",
        "love",
        "day",
        "café",
        "😀",
        "ｇｏｏｄ",
        "again",
        "bad",
    ]
    rows = ((token, *(rng.randint(-2, 2) for _ in EMOTIONS)) for token in tokens)
    return _make_table(rows, token=TEXT, **dict.fromkeys(EMOTIONS, pa.int32()))


def _make_lake_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Build a lake with mainline commits 1-12, branches from 3 and 8, and a branch whose base is missing from the log."""
    start = datetime(2024, 1, 29, tzinfo=UTC)
    parents = {
        1: None,
        **{commit: commit - 1 for commit in range(2, 13)},
        20: 3,
        21: 20,
        30: 8,
        31: 30,
        41: 40,
    }
    commits = [
        (commit, parent, start + timedelta(hours=rng.randrange(6)))
        for commit, parent in parents.items()
    ]
    ref_updates = [("main", None, 0), ("main", 2, 24), ("main", 6, 48), ("main", 7, 50)]
    ref_updates += [("staging", 31, 25), ("staging", 12, 49)]
    ref_updates += [
        ("side", 21, 1),
        ("level", 12, 1),
        ("emptied", 30, 1),
        ("emptied", None, 2),
    ]
    rows = [
        (
            rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 20, 30, 30, 40, 41, 99]),
            _maybe_null(rng, _random_event_id(rng) + rng.choice(["", "x"])),
            _maybe_null(rng, _random_origin_id(rng)),
            _maybe_null(rng, rng.choice(TEXTS + ["so sad", "awful"] * 12)),
            _maybe_null(rng, rng.choice(EPOCH_MS)),
        )
        for _ in range(200)
    ]
    return {
        "lake_commits": _make_table(
            commits, commit_id=NUMBER, parent_id=NUMBER, committed_at=TIMESTAMP_UTC
        ),
        "lake_refs": _make_table(
            (
                (move_id, name, head, start + timedelta(hours=hours))
                for move_id, (name, head, hours) in enumerate(ref_updates)
            ),
            move_id=NUMBER,
            ref_name=TEXT,
            commit_id=NUMBER,
            moved_at=TIMESTAMP_UTC,
        ),
        "lake_messages": _make_table(
            rows + rows[:15],
            commit_id=NUMBER,
            event_id=TEXT,
            origin_id=TEXT,
            message=TEXT,
            created_at=NUMBER,
        ),
    }
