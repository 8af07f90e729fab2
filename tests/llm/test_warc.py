import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_same_rows
from tidewire.llm import plans, plans_sql
from tidewire.llm.warc import index_pages, write_archives
from tidewire.llm.warc_reader import read_archives

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 31, 12, tzinfo=UTC)


def record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


def read_payloads(spark, path, **options) -> list[bytes]:
    records = read_archives(spark, str(path), **options).orderBy("file", "offset")
    return [bytes(row.payload) for row in records.collect()]


def test_all_pages_round_trip(spark, medium_tables):
    assert_matches_sql(
        plans.archived_pages(spark, medium_tables),
        plans_sql.ARCHIVED_PAGES,
        medium_tables,
    )


@pytest.mark.parametrize("split_bytes", [40_000, 1 << 24])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, split_bytes):
    # Synthetic pages, some with content that mimics WARC records or headers.
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_records = "\r\n\r\n" + record(b"decoy").decode() * 900
    long_html = generate_text(0, 40_000)
    cases = [
        (5, "http://a", at_threshold, "revisit", 3),
        (3, "http://b\r\nWARC-Type: revisit\r\n\r\n", at_threshold, "response", None),
        (None, None, at_threshold, "revisit", 3),
        (5, "http://a", at_threshold, "revisit", 3),
        (6, "", below_threshold, "response", None),
        (7, "http://c", below_threshold, "response", None),
        (8, "http://d", None, "response", None),
        (9, "http://e", "", "response", None),
        (10, "http://f", embedded_records, "response", None),
        (11, "http://g", long_html, "response", None),
        (11, "http://g", long_html, "response", None),
        (12, "http://h", long_html, "revisit", 11),
    ]
    pages = with_conflicting_columns(
        table(spark, [row[:3] for row in cases], PAGE_SCHEMA), "uri", "original"
    )
    write_archives(pages, f"{tmp_path}/with space", NOON)
    actual = index_pages(
        read_archives(spark, f"{tmp_path}/with space", split_bytes)
    ).drop("file", "offset")
    bodies = [(html or "").encode() for _, _, html, _, _ in cases]
    expected = [
        (row[0], len(body), hashlib.sha256(body).hexdigest(), *row[3:])
        for row, body in zip(cases, bodies)
    ]
    assert_same_rows(actual, expected)
    assert {file.suffix for file in (tmp_path / "with space").glob("part-*")} == {
        ".warc"
    }


@pytest.mark.parametrize(
    "pack", [bytes, lambda content: gzip.compress(content, 0)], ids=["plain", "gzip"]
)
def test_does_not_parse_records_embedded_in_payloads(spark, tmp_path, pack):
    # The last embedded record in the second block ends where its enclosing record does, so a real record follows it.
    blocks = [
        b"first",
        pack(record(b"decoy")) * 4 + record(b"joins the chain")[:-4],
        b"",
        *[b"WARC/1.0\r\n" * 3] * 6,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(pack(record(block)) for block in blocks))
    (tmp_path / "empty.warc").touch()
    assert read_payloads(spark, tmp_path, split_bytes=97) == blocks
    assert read_archives(spark, str(tmp_path)).first().headers["note"] == "two lines"


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(
        record(b"whole") + record(b"cut short")[:-7] + record(b"unreachable")
    )
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_payloads(spark, tmp_path)
    assert read_payloads(spark, tmp_path, strict=False, split_bytes=70) == [b"whole"]


def test_empty_input(spark, tmp_path):
    write_archives(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/none", NOON)
    assert index_pages(read_archives(spark, f"{tmp_path}/none")).collect() == []
