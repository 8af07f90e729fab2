"""Tests for loading files and text columns into topics."""

import json
import random
import re
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of
from tests.support.odd_tables import FILES
from tests.support.records import create_df
from tidewire.functions.headers import header_value
from tidewire.functions.json_arrays import element_texts
from tidewire.jobs.load_files import MESSAGE_FORMATS, load_files
from tidewire.jobs.publish_texts import publish_texts
from tidewire.plans import files, topics
from tidewire.plans.dataset import PLAN_CLOCK, Dataset, create_topic
from tidewire.sources.files import FileFolder, FileTable
from tidewire.streaming.file_arrivals import start_file_loading
from tidewire.streaming.runtime import catch_up


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_stored_files(tables_dir: str, suffix: str = "") -> list[tuple[int, str]]:
    rows = plain.table(tables_dir, "source_files")
    return [
        (row["file_id"], row["file_text"])
        for row in rows
        if row["file_name"].endswith(suffix)
    ]


def write_files(folder, contents_by_name: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_rows(spark, tables):
    expected = [
        (file_id, row_no, *field)
        for file_id, text in read_stored_files(tables, ".csv")
        for row_no, row in enumerate(plain.csv_objects(text), start=1)
        for field in row.items()
    ]
    assert_same_rows(files.ingest_csv_rows(spark, tables), expected)


def test_json_arrays(spark, tables):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    expected = []
    for file_id, text in read_stored_files(tables, ".json"):
        elements = plain.parse_json(text)
        for element_no, element in enumerate(
            elements if isinstance(elements, list) else [], start=1
        ):
            message = element.get("message") if isinstance(element, dict) else None
            element_type = json_types.get(type(element), "null")
            expected.append(
                (
                    file_id,
                    element_no,
                    element_type,
                    message if isinstance(message, str) else None,
                    element,
                )
            )
    actual = [
        (*row[:-1], json.loads(row[-1]))
        for row in rows_of(files.ingest_json_array(spark, tables))
    ]
    assert_same_rows(actual, expected)


def test_numbered_avro(spark, tables):
    expected = [
        (file_id, line_no, plain.encode_avro_line(line_no, line))
        for file_id, text in read_stored_files(tables)
        for line_no, line in enumerate(plain.lines(text), start=1)
    ]
    assert_same_rows(files.ingest_numbered_avro(spark, tables), expected)


def test_decode_avro_lines(spark, tables):
    expected = []
    for record in plain.table(tables, "line_topic"):
        line = plain.parse_avro_line(record["payload"])
        expected.append(
            (
                record["partition_id"],
                record["record_offset"],
                line is not None,
                *(line or (None, None)),
            )
        )
    assert_same_rows(topics.decode_avro_lines(spark, tables), expected)


@pytest.mark.parametrize("message_format", MESSAGE_FORMATS)
def test_folder_and_table_sources_produce_same_records(
    spark, odd_tables, tmp_path, message_format
):
    results = []
    for source in (
        Dataset(spark, odd_tables).files,
        FileFolder(spark, write_files(tmp_path, FILES)),
    ):
        topic = create_topic(spark, "my-topic")
        report = load_files(topic, source, message_format)
        results.append(
            rows_of(
                topic.read().select("record_key", "payload", header_value("position"))
            )
        )
        assert report.messages == len(results[-1]) > 0
        assert report.file_bytes == sum(len(text.encode()) for text in FILES.values())
    assert_same_rows(*results)


def test_csv_records_are_reassembled_when_file_is_split_across_tasks(
    spark, as_if_large, tmp_path
):
    rng = random.Random(5)
    fields = [
        "",
        "a",
        '5" nail',
        '""',
        '"a,b"',
        '"\n"',
        '"""\r\n\n"","',
        '"x\n"",""\ny"',
    ]
    long_text = "\n".join(
        ",".join(rng.choices(fields, k=rng.randrange(5))) for _ in range(2000)
    )
    texts = {name: text for name, text in FILES.items() if name.endswith(".csv")} | {
        "long.csv": f"a,b,c\n{long_text}"
    }
    topic = create_topic(spark, "rows")
    load_files(
        topic, FileFolder(spark, write_files(tmp_path, texts), block_bytes=4001), "csv"
    )
    published = rows_of(topic.read().select(header_value("position", "int"), "payload"))
    numbered_rows = (
        row
        for text in texts.values()
        for row in enumerate(plain.csv_objects(text), start=1)
    )
    expected = [
        (position, sorted(fields.items())) for position, fields in numbered_rows
    ]
    assert_same_rows(
        [
            (position, sorted(json.loads(payload).items()))
            for position, payload in published
        ],
        expected,
    )


@pytest.mark.parametrize("block_bytes", [2, 1 << 20])
def test_bom_is_stripped_from_csv_header_at_any_block_size(
    spark, tmp_path, block_bytes
):
    topic = create_topic(spark, "rows")
    load_files(
        topic,
        FileFolder(
            spark, write_files(tmp_path, {"a.csv": '\ufeff"a,1",b\r\n1,2'}), block_bytes
        ),
        "csv",
    )
    assert rows_of(topic.read().select("payload")) == [(b'{"a,1":"1","b":"2"}',)]


def test_loads_hidden_nested_and_empty_files(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {"_notes.txt": "a", ".b.txt": "b", "empty.txt": "", "empty.json": ""},
    )
    write_files(
        tmp_path / "in/_below", {"c.txt": "c\n" * 9, ".c.txt.crc": "a checksum"}
    )
    folder = FileFolder(spark, str(tmp_path / "in"), block_bytes=5)
    topic = create_topic(spark, "mixed")
    assert load_files(create_topic(spark, "lines"), folder).messages == 11
    job = start_file_loading(
        folder, topic, str(tmp_path / "report"), catch_up(str(tmp_path))
    ).run()
    expected = [("_notes.txt", 1, False), (".b.txt", 1, False), ("c.txt", 9, False)]
    expected += [("empty.txt", 0, False), ("empty.json", 0, True)]
    assert_same_rows(job.read().select("file_name", "messages", "rejected"), expected)


def test_file_arriving_during_outage_is_loaded_after_restart(spark, tmp_path):
    topic = create_topic(spark, "lines")

    def run_loader(new_files):
        folder = FileFolder(spark, write_files(tmp_path / "in", new_files))
        return start_file_loading(
            folder, topic, str(tmp_path / "report"), catch_up(str(tmp_path))
        ).run()

    with patch("tidewire.streaming.file_arrivals.file_report", None), pytest.raises(
        StreamingQueryException
    ):
        run_loader({"a.txt": "a"})
    run_loader({"b.txt": "b"})
    assert_same_rows(
        run_loader({}).read().select("file_name"), [("a.txt",), ("b.txt",)]
    )
    assert_same_rows(topic.read().select("payload"), [(b"a",), (b"b",)])


def test_json_values_are_published_verbatim(spark, tmp_path):
    types_by_literal = {
        "1" * 43: "number",
        "1e999": "number",
        '{"a":1,"a":2}': "object",
        "false": "boolean",
    }
    file_rows = [(1, "a.json", f"[{','.join(types_by_literal)}]")]
    files_df = create_df(
        spark, file_rows, "file_id long, file_name string, file_text string"
    )
    files_df.write.parquet(f"{tmp_path}/source_files.parquet")
    published_df = files.ingest_json_array(spark, str(tmp_path)).orderBy("element_no")
    assert rows_of(published_df.select("payload", "element_type")) == list(
        types_by_literal.items()
    )


def test_avro_encoding_with_field_list(spark, odd_tables):
    def encode_record(line_no: int, line: str) -> bytes:
        return (
            plain.encode_avro_line(0, line)[1:]
            + b"\2"
            + plain.encode_avro_line(line_no, "")
        )

    assert encode_record(1, "hi").hex() == "046869020200"
    texts = read_stored_files(odd_tables)
    numbered_lines = (
        (file_id, *line)
        for file_id, text in texts
        for line in enumerate(plain.lines(text), start=1)
    )
    expected = [
        (file_id, line_no, encode_record(line_no, line))
        for file_id, line_no, line in numbered_lines
    ]
    assert_same_rows(files.ingest_avro_field_list(spark, odd_tables), expected)


@pytest.mark.parametrize(
    "types",
    [
        {"line": "int"},
        {"line": "string", "text": "string"},
        {"line": "int", "text": ["null", "long"]},
        {"line": ["int", "long"], "text": "string"},
        {"line": "int", "text": "string", "note": "string"},
        {"line": "int", "text": "string", "note": ["null", "double"]},
    ],
    ids=str,
)
def test_incompatible_avro_field_list_raises_before_publishing(
    spark, odd_tables, types
):
    topic = create_topic(spark, "lines")
    fields = [{"name": name, "type": dtype} for name, dtype in types.items()]
    with pytest.raises(ValueError):
        load_files(topic, Dataset(spark, odd_tables).files, "avro", fields=fields)
    assert topic.read().isEmpty()


def test_non_array_json_files_are_reported_without_failing_load(
    spark, tmp_path, caplog
):
    folder = write_files(tmp_path, {"good.json": "[1, 2]", "bad one.json": "{}"})
    report = load_files(create_topic(spark, "items"), FileFolder(spark, folder), "json")
    assert (report.messages, rows_of(report.rejected.select("file_name"))) == (
        2,
        [("bad one.json",)],
    )
    assert "bad one.json" in caplog.text


def test_unknown_format_is_rejected(spark, odd_tables):
    with pytest.raises(ValueError, match="Unknown format"):
        load_files(
            create_topic(spark, "items"), Dataset(spark, odd_tables).files, "yaml"
        )


def test_line_numbers_are_continuous_across_file_blocks(spark, tmp_path):
    text = "".join(
        f"{line_no}{('\n', '\r\n', '\r')[line_no % 3]}" for line_no in range(1, 5001)
    )
    topic = create_topic(spark, "lines")
    load_files(
        topic,
        FileFolder(
            spark,
            write_files(tmp_path, {"a.txt": text, "b.txt": text}),
            block_bytes=201,
        ),
        "json",
    )
    assert topic.read().select("partition_id").distinct().count() > 1
    published = [
        tuple(json.loads(payload).values())
        for (payload,) in rows_of(topic.read().select("payload"))
    ]
    assert_same_rows(
        published, [(line_no, str(line_no)) for line_no in range(1, 5001)] * 2
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "rows.csv",
            "number\n" + "".join(f"{number}\n" for number in range(1, 100_001)),
        ),
        (
            "rows.json",
            json.dumps([{"number": str(number)} for number in range(1, 100_001)]),
        ),
    ],
    ids=["csv", "json"],
)
def test_large_file_records_are_distributed_across_partitions(
    spark, tmp_path, name, text
):
    topic = create_topic(spark, "rows")
    report = load_files(
        topic,
        FileFolder(spark, write_files(tmp_path, {name: text})),
        name.partition(".")[2],
    )
    published = rows_of(
        topic.read().select("partition_id", header_value("position"), "payload")
    )
    assert report.messages == len({position for _, position, _ in published}) == 100_000
    assert all(
        json.loads(payload) == {"number": position}
        for _, position, payload in published
    )
    assert (
        len({partition for partition, _, _ in published})
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("place", ["folder", "table"])
def test_large_json_array_is_parsed_by_multiple_tasks(spark, tmp_path, place):
    elements = [
        json.dumps({"n": [n, {}], "text": 'é\\",]' * (n % 40)}, ensure_ascii=False)
        for n in range(12_000)
    ]
    texts = {
        "large.json": f"[{', '.join(elements)}]",
        "cut.json": f"[{', '.join(elements)}",
        "small.json": "[7]",
    }
    if place == "folder":
        source = FileFolder(spark, write_files(tmp_path, texts), block_bytes=1 << 18)
    else:
        source = FileTable(spark, str(tmp_path / "files"))
        file_rows = [(file_id, *file) for file_id, file in enumerate(texts.items())]
        create_df(
            spark, file_rows, "file_id long, file_name string, file_text string"
        ).write.parquet(source.path)

    def parse_with_partition_id(file, **options):
        return (
            f"{TaskContext.get().partitionId()} {text}"
            for text in element_texts(file, **options)
        )

    snapshot = source.current()
    with patch("tidewire.operators.file_pieces.element_texts", parse_with_partition_id):
        element_rows = (
            snapshot.json_elements(4)
            .join(snapshot.rows.select("file_id", "file_name"), "file_id")
            .collect()
        )
    actual = [
        (row.file_name, row.position, row.piece and row.piece.partition(" ")[2])
        for row in element_rows
    ]
    expected = [("large.json", *element) for element in enumerate(elements, start=1)]
    assert_same_rows(
        actual, [*expected, ("cut.json", None, None), ("small.json", 1, "7")]
    )
    assert (
        len(
            {
                row.piece.partition(" ")[0]
                for row in element_rows
                if row.file_name == "large.json"
            }
        )
        > 1
    )


def test_json_array_parsing_is_independent_of_block_boundaries(spark, tmp_path):
    valid = [
        '[1,"\\\\\\\\\\",]","\\\\",{"a":[2,3],"é,":"\\u00e9"} , [[],4],null]',
        "[     ]",
    ]
    # Synthetic, intentionally malformed inputs.
    invalid = [
        "[1,2,3,]",
        "[,1,2,3]",
        "[1,2,,3]",
        "[1,2],[3,4]",
        '[1,"2,3]',
        '{"a":1,"b":2}',
        "[1,2,3}",
        "[1,\\,2]",
    ]
    texts = {
        f"{n}-{pad}.json": " " * pad + text
        for n, text in enumerate(valid + invalid)
        for pad in range(5)
    }
    folder = write_files(
        tmp_path,
        texts | {"marked.json": "\ufeff[1,2,3]", "inner.json": "[1,2,\ufeff3]"},
    )
    unsplit_rows = rows_of(FileFolder(spark, folder).current().json_elements())
    assert_same_rows(
        FileFolder(spark, folder, block_bytes=5).current().json_elements(), unsplit_rows
    )


def test_new_files_are_loaded_exactly_once(spark, tmp_path):
    topic = create_topic(spark, "mixed")
    for batch in (
        {"a+b %20.txt": "x\n\ny", "cut.json": "[1,"},
        {"rows.csv": "h\n1\n", "items.json": "[null]"},
        {},
    ):
        folder = FileFolder(spark, write_files(tmp_path / "in", batch))
        job = start_file_loading(
            folder, topic, str(tmp_path / "report"), catch_up(str(tmp_path))
        ).run()
    expected = [
        ("a+b %20.txt", "text", 3, 4, False),
        ("cut.json", "json", 0, 3, True),
        ("rows.csv", "csv", 1, 4, False),
        ("items.json", "json", 1, 6, False),
    ]
    assert_same_rows(job.read().drop("file_id"), expected)
    assert_same_rows(
        topic.read().select("payload"),
        [(b"x",), (b"",), (b"y",), (b'{"h":"1"}',), (b"null",)],
    )


def test_texts_are_published_as_events_from_one_producer(spark, tables):
    published = rows_of(files.publish_text_messages(spark, tables))
    expected = [
        (row["doc_id"], row["text"], 1706745600000)
        for row in plain.table(tables, "documents")
    ]
    assert_same_rows([row[:3] for row in published], expected)
    event_ids = {row[3] for row in published}
    origin_ids = {row[4] for row in published}
    assert (len(event_ids), len(origin_ids)) == (len(expected), 1)
    assert all(
        re.fullmatch("[0-9a-f]{32}", identifier)
        for identifier in event_ids | origin_ids
    )


def test_republishing_preserves_event_ids_and_null_fields(spark):
    topic = create_topic(spark, "message")
    df = create_df(spark, [(1, None)], "id bigint, body string")
    origin_id = publish_texts(topic, df, "body", "id", PLAN_CLOCK)
    publish_texts(topic, df, "body", "id", PLAN_CLOCK, origin_id)
    first, second = (
        json.loads(payload) for (payload,) in rows_of(topic.read().select("payload"))
    )
    assert first == second
    assert list(first) == ["message", "created_at", "event_id", "origin_id"]
