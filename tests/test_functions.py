"""Tests comparing the column functions with Python's text, JSON, CSV and datetime handling."""

import json
import math
import sys
from datetime import UTC, date, datetime
from functools import partial
from io import StringIO

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, size, to_json, transform
from pyspark.sql.types import StructType

from tests.support import plain
from tests.support.odd_tables import AVRO_PAYLOADS, MALFORMED_PAYLOADS, TEXTS
from tests.support.records import evaluate, message
from tidewire.functions import (
    avro,
    csv_text,
    emotions,
    json_arrays,
    json_values,
    text,
    times,
)
from tidewire.functions.sentiment import sentiment
from tidewire.sources.schemas import (
    MESSAGE_SCHEMA,
    NUMBERED_LINE_SCHEMA,
    STORED_MESSAGE_SCHEMA,
)

# Each Spark job checks a whole batch of values, so a few large batches are more efficient than many small ones.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

csv_fields = st.sampled_from(["", "a", "b", " a\\", '""', '"a,""b"""', '"\r\n"'])


def parse_array_elements(json_text: str, chunk_size: int) -> list[str] | None:
    try:
        return list(json_arrays.element_texts(StringIO(json_text), chunk_size))
    except ValueError:
        return None


def encode_avro(record, schema):
    """Encode a struct column as Avro, mapping its Spark types to the equivalent Avro types."""
    fields = [
        {
            "name": field.name,
            "type": field.dataType.typeName().replace("integer", "int"),
        }
        for field in schema
    ]
    strings = {
        field["name"]: record[field["name"]]
        for field in fields
        if field["type"] == "string"
    }
    return avro.encode_fields(
        fields,
        strings,
        {name: record[name] for name in schema.names if name not in strings},
    )


def batches_of(strategy):
    return st.lists(strategy, min_size=100, max_size=100)


def strings_from(*fragments: str):
    return st.lists(st.sampled_from(fragments), max_size=14).map("".join)


def test_whitespace_definition_matches_python(spark):
    chars = "x".join(
        chr(code)
        for code in range(sys.maxunicode + 1)
        if not 0xD800 <= code <= 0xDFFF and code < 0x20000
    )
    assert evaluate(spark, lambda value: size(text.tokens(value)), [chars]) == [
        len(chars.split())
    ]


def test_tokens_and_stripping(spark):
    assert evaluate(spark, text.tokens, [*TEXTS, None]) == [
        value.lower().split() for value in TEXTS
    ] + [None]
    assert evaluate(spark, text.strip, TEXTS) == [value.strip() for value in TEXTS]


@batch_settings
@given(batches_of(strings_from("a", " ", "\n", "\r", "\x0b", " ")))
def test_lines_end_at_lf_crlf_or_cr_only(spark, texts):
    stripped = evaluate(
        spark, lambda value: transform(text.lines(value), text.strip), texts
    )
    assert stripped == list(map(plain.lines, texts))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    assert evaluate(spark, text.utf8_text, [b"a\xffb\xe9 ", b"", None], "binary") == [
        "a�b� ",
        "",
        None,
    ]


def test_sentiment_matches_whole_tokens_and_negative_takes_precedence(spark):
    expected = {
        "a GREAT day": "Positive",
        "love and hate": "Negative",
        "it was good.": "Neutral",
        "not good": "Positive",
        "unhappy": "Neutral",
        "unhappy yet happy": "Positive",
        "so sad": "Negative",
        "sad\u200b": "Neutral",
        "": "Neutral",
        None: None,
    }
    assert evaluate(spark, sentiment, expected) == list(expected.values())


@batch_settings
@given(
    batches_of(
        strings_from(
            "{",
            "}",
            "[",
            "]",
            ",",
            ":",
            " ",
            '"message"',
            '{"message":',
            '"a"',
            "1",
            "true",
            "null",
            '"',
        )
    )
)
def test_valid_json_requires_exactly_one_value(spark, texts):
    texts = texts + [
        payload for payload in MALFORMED_PAYLOADS if not isinstance(payload, bytes)
    ]
    values = [plain.parse_json(value) for value in texts]

    def get_validity_flags(value):
        parsed_object = json_values.exact_object(value, MESSAGE_SCHEMA)
        return array(
            json_values.parse_json_value(value).isNotNull(), parsed_object.isNotNull()
        )

    expected = [
        [value is not plain.INVALID_JSON, isinstance(value, dict)] for value in values
    ]
    assert dict(zip(texts, evaluate(spark, get_validity_flags, texts))) == dict(
        zip(texts, expected)
    )
    assert [parse_array_elements(text or "", 3) is not None for text in texts] == [
        isinstance(value, list) for value in values
    ]


@pytest.mark.parametrize("chunk_size", [1, 5, 1000])
def test_array_elements_are_preserved_verbatim(chunk_size):
    raw_elements = ["1" * 43, "1e-999", "1e999", "-0.10", "9" * 5000]
    raw_elements += ['{"a":1, "a":2}', '"\\u00e9 ], \\" ' + "x" * 99 + '"', "[ ]"]
    assert (
        parse_array_elements(" [" + " ,\n".join(raw_elements) + "]\r\n", chunk_size)
        == raw_elements
    )
    # Intentionally malformed JSON.
    for text in (
        "[1,]",
        "[NaN]",
        "[-Infinity]",
        "[01]",
        "[1.]",
        '["a\tb"]',
        "[1] 2",
        "[" * 100_000,
        f"[1 2{'':99}]",
    ):
        assert parse_array_elements(text, chunk_size) is None


def test_nested_fields_are_parsed_independently(spark):
    schema = StructType.fromDDL(
        "retry boolean, tags array<string>, client struct<kind: string>, last string"
    )
    expected = {
        '{"retry":true,"tags":[1e999,null,"a",[1.10]],"client":{"kind":2.50},"last":"z"}': (
            [True, ["1e999", None, "a", "[1.10]"], {"kind": "2.50"}, "z"]
        ),
        '{"retry":"true","tags":{"last":"y"},"client":[{"kind":"k"}],"last":"z"}': [
            None,
            None,
            None,
            "z",
        ],
        '{"retry":[1],"tags":"a","client":"","last":7}': [None, None, None, "7"],
    }
    actual = evaluate(
        spark, partial(json_values.leading_object, schema=schema), expected
    )
    assert [list(fields.values()) for fields in actual] == list(expected.values())


@pytest.mark.parametrize(
    ("payload", "leading", "exact"),
    [
        ('{"message":"m","created_at":12,"extra":1}', ("m", 12), ("m", 12)),
        ('{"message":"m","created_at":1.5}', ("m", None), ("m", None)),
        ('{"message":"12","created_at":"12"}', ("12", None), ("12", None)),
        ('{"message":5,"created_at":-0}', ("5", 0), (None, 0)),
        ('{"message":1e999}', ("1e999", None), (None, None)),
        (
            '{"created_at":7,"message":12345678901234567890.125} 1 "',
            ("12345678901234567890.125", 7),
            None,
        ),
        (
            '{"message":{"a":[1e-999,"2.0 \\" 3"]}}',
            ('{"a":[1e-999,"2.0 \\" 3"]}', None),
            (None, None),
        ),
        ('{"message":"[1.50]"}', ("[1.50]", None), ("[1.50]", None)),
        ('{"message":"m"} and more', ("m", None), None),
        ('{"message":"m","created_at":12', None, None),
        ("not json", None, None),
    ],
)
def test_lenient_and_strict_json_parsing(spark, payload, leading, exact):
    for parse, expected in (
        (json_values.leading_object, leading),
        (json_values.exact_object, exact),
    ):
        (fields,) = evaluate(
            spark,
            lambda value, parse=parse: parse(value, MESSAGE_SCHEMA[:2]),
            [payload],
        )
        assert (fields and tuple(fields.values())) == expected


def test_json_types(spark):
    expected = {
        '"a"': "string",
        "1": "number",
        "1.5": "number",
        "1e400": "number",
        "true": "boolean",
        "null": "null",
    }
    expected |= {"[]": "array", "{}": "object", "x": None}
    actual = evaluate(
        spark,
        lambda value: json_values.json_type(json_values.parse_json_value(value)),
        expected,
    )
    assert actual == list(expected.values())


@batch_settings
@given(batches_of(st.lists(st.lists(csv_fields, max_size=4), max_size=4)))
def test_csv_objects(spark, files):
    texts = ["\r\n".join(map(",".join, records)) for records in files]

    def csv_to_json(value):
        records = csv_text.split_csv_records(value)
        columns = csv_text.parse_csv_header(get(records, 0))
        rows = F.slice(records, 2, size(records))
        return to_json(
            transform(rows, lambda row: csv_text.csv_record_to_map(columns, row))
        )

    assert list(map(json.loads, evaluate(spark, csv_to_json, texts))) == list(
        map(plain.csv_objects, texts)
    )


def test_long_csv_field_is_not_truncated(spark):
    field = 'say ""hi"", ' * 50_000
    (fields,) = evaluate(
        spark,
        lambda value: csv_text.split_csv_fields(csv_text.split_csv_records(value)[0]),
        [f'"{field}",b'],
    )
    assert fields == [field.replace('""', '"'), "b"]


@batch_settings
@given(
    batches_of(
        st.tuples(
            st.integers(-(2**31), 2**31 - 1),
            st.text(max_size=5),
            st.sampled_from([1, 40, 9000]),
        )
    )
)
def test_avro_lines_round_trip(spark, samples):
    records = [
        {"line": line_no, "text": fragment * repeats}
        for line_no, fragment, repeats in samples
    ]
    encoded = evaluate(
        spark,
        partial(encode_avro, schema=NUMBERED_LINE_SCHEMA),
        records,
        NUMBERED_LINE_SCHEMA.simpleString(),
    )
    assert encoded == [plain.encode_avro_line(**record) for record in records]
    assert (
        evaluate(
            spark,
            partial(avro.decode_avro, schema=NUMBERED_LINE_SCHEMA),
            encoded,
            "binary",
        )
        == records
    )


def test_avro_longs_support_full_64_bit_range(spark):
    records = [
        message("é", number, "", "o")
        for number in (0, -1, 63, 64, 2**62, -(2**62), 2**63 - 1, -(2**63))
    ]
    encoded = evaluate(
        spark,
        partial(encode_avro, schema=MESSAGE_SCHEMA),
        records,
        MESSAGE_SCHEMA.simpleString(),
    )
    assert encoded == [
        b"\x04\xc3\xa9" + plain.encode_avro_line(record["created_at"], "") + b"\x02o"
        for record in records
    ]
    assert (
        evaluate(
            spark, partial(avro.decode_avro, schema=MESSAGE_SCHEMA), encoded, "binary"
        )
        == records
    )
    with pytest.raises(ValueError, match="created_at"):
        avro.decode_avro(col("payload"), STORED_MESSAGE_SCHEMA)


def test_corrupt_avro_decodes_to_null(spark):
    decoded = evaluate(
        spark,
        partial(avro.decode_avro, schema=NUMBERED_LINE_SCHEMA),
        AVRO_PAYLOADS,
        "binary",
    )
    assert decoded[0] == {"line": 1, "text": "hi"}
    assert [record and tuple(record.values()) for record in decoded] == list(
        map(plain.parse_avro_line, AVRO_PAYLOADS)
    )


@pytest.mark.parametrize(
    ("topic", "name"),
    [
        ("my-topic", "my_topic"),
        ("9x", "_9x"),
        ("---", "_"),
        (".a..1b.", "a._1b"),
        ("café", "caf"),
    ],
)
def test_avro_record_names(topic, name):
    assert avro.avro_schema(topic, [])["name"] == name


@pytest.mark.usefixtures("as_if_large")
def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    def evaluate_ms(function, *epoch_ms):
        return evaluate(spark, function, epoch_ms, "bigint")

    assert evaluate_ms(
        times.from_epoch_ms, times.MAX_EPOCH_MS + 1, times.MIN_EPOCH_MS
    ) == [None, datetime.min]
    assert evaluate_ms(
        lambda ms: times.floor_to(times.from_epoch_ms(ms), "hour"), -1
    ) == [datetime(1969, 12, 31, 23)]
    dates = evaluate_ms(
        lambda ms: times.utc_date(times.from_epoch_ms(ms)), -1, 86_399_999
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]
    assert evaluate_ms(times.whole_seconds, 1700000000999, -999) == [
        datetime(2023, 11, 14, 22, 13, 20),
        datetime(1970, 1, 1),
    ]
    assert evaluate_ms(
        lambda _: times.fixed_or_current_timestamp(datetime(2024, 2, 1, tzinfo=UTC)), 0
    ) == [datetime(2024, 2, 1)]


def test_parse_wall_clock_requires_iso_format_without_time_zone(spark):
    texts = [
        "2024-01-31T01:02:03.000004",
        "2024-01-31T01:02:03Z",
        "2024-02-30T00:00:00",
        "2024",
        "now",
    ]
    assert evaluate(spark, times.parse_wall_clock, texts) == [
        datetime(2024, 1, 31, 1, 2, 3, 4),
        None,
        None,
        None,
        None,
    ]


def test_fixed_timestamp_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        times.fixed_or_current_timestamp(datetime(2024, 2, 1))


def test_tied_logits_resolve_to_first_label(spark):
    logits = [[1, 3, 3, 0, 0, 0, 0], [0, 0, 0, 0, 0, 0, 5000]]
    assert evaluate(spark, emotions.top_emotion, logits, "array<bigint>") == [
        "disgust",
        "surprise",
    ]
    expected = [1 / (2 + math.exp(-2) + 4 * math.exp(-3)), 1]
    assert evaluate(
        spark, emotions.confidence, logits, "array<bigint>"
    ) == pytest.approx(expected)
