"""End-to-end tests that chain CLI commands into typical user workflows."""

import json
import shlex

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.records import message, send_payloads
from tidewire.cli import main
from tidewire.sources.topics import FolderTopic
from tidewire.streaming.replica import Replica
from tidewire.tables.keyed import KeyedTable


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. ``@`` expands to a temporary directory."""

    def run_command(
        command: str, topic: str | None = None, streaming: bool = False
    ) -> str:
        if topic:
            command += f" --kind folder --location @/topics --topic {topic}"
        if streaming:
            command += f" --catch-up --checkpoint @/checkpoints/{command.split()[0]}"
        main(shlex.split(command.replace("@", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


def test_sentiment_pipeline_from_file_to_published_table(spark, run, tmp_path):
    (tmp_path / "notes.txt").write_text("a good day\nso sad\n")
    assert json.loads(run("load --files @/notes.txt", "notes")) == {
        "messages": 2,
        "file_bytes": 18,
        "rejected": 0,
    }
    run("sentiment --group readers", "notes", streaming=True)
    sql = "SELECT lower(sentiment) AS label FROM sentiment_analysis"
    run(
        f"""query --schema '{{"sentiment": "VARCHAR"}}' --sql '{sql}' --output @/answer""",
        "sentiment_analysis",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answer")), [("positive",), ("negative",)]
    )

    table_args = """--table @/lake --schema '{"sentiment": "string"}'"""
    run(
        f"ingest {table_args} --progress @/progress",
        "sentiment_analysis",
        streaming=True,
    )
    assert json.loads(run("publish --table @/lake --audit-only")) == {"published": 2}
    assert json.loads(run("publish --table @/lake")) == {"published": 2}
    main_ref, staging_ref, snapshot = map(
        json.loads, run("refs --table @/lake").splitlines()
    )
    assert main_ref["head_id"] == staging_ref["head_id"] == snapshot["commit_id"]
    assert "Negative" in run(
        "sql --table @/lake --name results --sql 'SELECT * FROM results'"
    )


def test_repair_is_idempotent(spark, run, tmp_path):
    malformed = {"message": "hi", "id": "lost", "created_at": "12"}
    send_payloads(
        tmp_path / "topics/message",
        message(),
        malformed,
        json.dumps(message()) + " again",
        "no json",
        malformed,
    )
    for _ in range(2):
        outcomes = json.loads(run("repair --to repaired --output @/repair", "message"))
        assert outcomes == {"replayed": 1, "duplicate": 2, "rejected": 1}
    (payload,) = rows_of(
        FolderTopic(spark, "repaired", str(tmp_path / "topics/repaired"))
        .read()
        .select("payload")
    )
    assert json.loads(*payload) == message("hi", 12, "lost", "unknown")


def test_emotion_pipeline_from_training_to_archive_and_view(spark, run, tmp_path):
    send_payloads(
        tmp_path / "topics/labels",
        message("sun sun", emotion="joy"),
        message("rain rain", emotion="sadness"),
    )
    send_payloads(tmp_path / "topics/message", message("rain", created_at=1500))
    run("train --model @/model", "labels")
    run("emotions --model @/model --model-kind trained", "message", streaming=True)
    run(
        """archive --output @/archive --schema '{"emotion": "string"}'""",
        "message_emotions",
        streaming=True,
    )
    assert rows_of(spark.read.json(str(tmp_path / "archive")).select("emotion")) == [
        ("sadness",)
    ]
    assert "1970-01-01 00:00:01" in run(
        "view --output @/view", "message", streaming=True
    )
    assert "00:00:01" in run(
        "sql --view @/view --name messages_per_second --sql 'FROM messages_per_second'"
    )


def test_drift(run, tmp_path, odd_tables):
    send_payloads(tmp_path / "topics/message", message("rain"))
    table_args = f"--model {odd_tables}/emotion_weights.parquet --history {odd_tables}/lake_messages.parquet"
    assert "2024-01-31 12:00:00" in run(
        f"drift {table_args} --output @/drift", "message", streaming=True
    )


def test_cdc_pipeline_replicates_upserts(
    spark, run, tmp_path, small_tables, empty_tables
):
    run(f"upsert --table @/table --writes {small_tables}/db_writes.parquet", "cdc")
    run(
        f"replicate --database {empty_tables} --table db_messages --output @/replica",
        "cdc",
        streaming=True,
    )
    source = KeyedTable(spark, str(tmp_path / "table"), ["event_id"]).read()
    assert not source.isEmpty()
    assert_same_rows(Replica(spark, str(tmp_path / "replica")).rows(), source)


def test_extract_backfill_and_plan(run, odd_tables):
    database_args = f"--database {odd_tables} --table db_messages"
    assert json.loads(run(f"extract {database_args} --output @/copy")) == {"rows": 20}
    assert json.loads(run(f"backfill {database_args} --cursor @/cursor", "cdc")) == {
        "rows": 20
    }
    assert "message_emotions" in run(f"plan topic_depth --data {odd_tables}")


def test_rejects_unknown_plan(run):
    with pytest.raises(SystemExit):
        run("plan nonsense --data @")
