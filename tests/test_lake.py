"""Tests for commit history and the write-audit-publish workflow."""

import random
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of
from tests.support.odd_tables import AVRO_PAYLOADS
from tests.support.records import NOON, create_df, message, send_payloads
from tidewire.jobs import lake_upkeep
from tidewire.jobs.lake_upkeep import BranchSize, publish_passing, write_audit_publish
from tidewire.operators.ancestry import Ancestry
from tidewire.operators.gate import AuditError
from tidewire.operators.lake import list_branches
from tidewire.plans.dataset import Dataset
from tidewire.plans.lake import lake_ingest_binary_avro
from tidewire.sources.relational import ExportedDatabase
from tidewire.sources.schemas import MESSAGE_SCHEMA
from tidewire.sources.topics import FolderTopic
from tidewire.streaming.ingest import start_lake_ingest
from tidewire.streaming.runtime import catch_up
from tidewire.tables.branched import BranchedTable, DivergedBranchError, commit_id_of
from tidewire.tables.iceberg import IcebergTable
from tidewire.tables.loads import LoadFolder
from tidewire.tables.named import register_lake
from tidewire.workspace import create_isolated_session


def messages(spark, *event_ids):
    return create_df(
        spark, [("hello", 0, event_id, "o") for event_id in event_ids], MESSAGE_SCHEMA
    )


def data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.fixture
def table(spark, tmp_path):
    return BranchedTable(spark, str(tmp_path), MESSAGE_SCHEMA).create()


@pytest.mark.parametrize("commits_per_batch", [1, 40, 10_000])
def test_ancestry_handles_deep_history_cycles_and_missing_parents(
    spark, configure, commits_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": commits_per_batch})
    rng = random.Random(commits_per_batch)
    parents = {commit: commit - rng.choice([1, 1, 1, 4]) for commit in range(1, 200)}
    parents |= {
        60: None,
        300: 300,
        301: 300,
        **{400 + step: 400 + (step + 1) % 9 for step in range(12)},
    }
    amounts = {
        commit: rng.randrange(5)
        for commit in [*range(-3, 200, 2), 300, *range(400, 412)]
    }
    log = [
        (commit, parent, NOON + timedelta(seconds=rng.randrange(50)))
        for commit, parent in parents.items()
    ]
    ancestry = Ancestry(
        create_df(
            spark, log, "commit_id bigint, parent_id bigint, committed_at timestamp"
        )
    )

    heads = {
        "tip": 199,
        "old": 59,
        "looping": 411,
        "itself": 301,
        "empty": None,
        "unknown": 999,
    }
    histories_df = ancestry.histories(
        create_df(spark, heads.items(), "name string, commit_id bigint"), "name"
    )
    expected_histories = [
        (name, commit)
        for name, head in heads.items()
        for commit in plain.history(parents, head)
    ]
    assert_same_rows(histories_df, expected_histories)

    ancestors = {commit: plain.history(parents, commit) for commit in parents}
    expected = [
        (commit, len(ids), sum(amounts.get(id_, 0) for id_ in ids))
        for commit, ids in ancestors.items()
    ]
    totals_df = ancestry.totals(
        create_df(spark, amounts.items(), "commit_id bigint, amount bigint")
    )
    assert_same_rows(totals_df.select("commit_id", "depth", "total"), expected)


def test_main_advances_only_on_publish_without_copying_data(spark, table, tmp_path):
    assert table.stage(messages(spark, "a", "b", None), "first")
    assert table.stage(messages(spark, "a", "c"), "second")
    assert not table.stage(messages(spark, "x"), "second")
    assert lake_upkeep.audit(table) == {
        "main": BranchSize(0, 0),
        "staging": BranchSize(5, 3),
    }

    files_before = data_files(tmp_path / "rows")
    assert table.create().publish()
    assert not table.publish()
    assert data_files(tmp_path / "rows") == files_before
    branches_df = list_branches(table.snapshot()).select(
        "ref_name", "snapshots", "row_count", "table_snapshots"
    )
    assert_same_rows(branches_df, [("main", 2, 5, 2), ("staging", 2, 5, 2)])


def test_failed_audit_leaves_rows_in_staging(spark, table):
    with pytest.raises(AuditError):
        write_audit_publish(
            table,
            messages(spark, "a", "a"),
            "load",
            lambda sizes: sizes["staging"].event_ids == 2,
        )
    assert (table.read("main").count(), table.read("staging").count()) == (0, 2)
    with pytest.raises(AuditError, match="failed its audit"):
        write_audit_publish(table, messages(spark, "b"), "unchecked")
    _, after = write_audit_publish(
        table, messages(spark, "c"), "checked", lambda sizes: sizes["staging"].rows == 4
    )
    assert after["main"] == BranchSize(4, 3)


def test_branch_head_is_audited_only_once(spark, table):
    with patch.object(
        lake_upkeep, "audit_branches", wraps=lake_upkeep.audit_branches
    ) as audit_spy:
        write_audit_publish(table, messages(spark, "a"), "load")
    assert [call.args[1] for call in audit_spy.call_args_list] == [["staging"]]


def test_commit_staged_during_publish_is_preserved(spark, table, tmp_path):
    def append_with_concurrent_commit(folder, *args, **kwargs):
        if folder.path.endswith("publishes"):
            table.stage(messages(spark, "two"), "two")
        return original_append(folder, *args, **kwargs)

    original_append = LoadFolder.append
    table.stage(messages(spark, "one"), "one")
    with patch.object(LoadFolder, "append", append_with_concurrent_commit):
        BranchedTable.open(create_isolated_session(spark), str(tmp_path)).publish()
    table.stage(messages(spark, "three"), "three")
    assert rows_of(table.read().select("event_id")) == [("one",)]
    assert_same_rows(
        table.read("staging").select("event_id"), [("one",), ("two",), ("three",)]
    )


def test_failed_commit_blocks_later_commits_until_it_passes_audit(spark, table):
    def publish_and_get_outcomes(**kwargs):
        return dict(
            rows_of(publish_passing(table, **kwargs).select("commit_id", "outcome"))
        )

    for label, event_ids in {"good": "ab", "bad": ["c", None], "later": "d"}.items():
        table.stage(messages(spark, *event_ids), label)
    good_id, bad_id, later_id = map(commit_id_of, ("good", "bad", "later"))
    assert publish_and_get_outcomes() == {
        good_id: "published",
        bad_id: "failed",
        later_id: "held",
    }
    assert publish_and_get_outcomes() == {bad_id: "failed", later_id: "held"}
    with pytest.raises(AuditError):
        table.publish()
    assert table.snapshot().head("main") == good_id
    assert publish_and_get_outcomes(allowed_share=0.5) == {
        bad_id: "published",
        later_id: "published",
    }
    assert table.snapshot().head("main") == later_id


def test_second_session_reads_branches_refs_and_snapshots_by_name(
    spark, table, tmp_path
):
    def get_row_counts():
        register_lake(reader, str(tmp_path), "notes")
        return [
            reader.table(f"notes{suffix}").count()
            for suffix in ("", "_branch_staging", "_refs", "_snapshots")
        ]

    reader = create_isolated_session(spark)
    table.stage(messages(spark, "a", "b", "c"), "load")
    assert get_row_counts() == [0, 3, 2, 1]
    table.publish()
    assert get_row_counts() == [3, 3, 2, 1]
    with pytest.raises(AnalysisException):
        reader.sql("SELECT * FROM notes_branch_other")
    with pytest.raises(FileNotFoundError):
        register_lake(reader, str(tmp_path / "elsewhere"), "notes")


def test_schema_evolution_is_additive_only_and_does_not_rewrite_data(spark, tmp_path):
    def create_table(ddl: str) -> BranchedTable:
        return BranchedTable(spark, str(tmp_path), StructType.fromDDL(ddl)).create()

    old_ddl = "client struct<kind: string>"
    new_ddl = "tags array<string>, client struct<kind: string, version: int>"
    create_table(old_ddl).stage(create_df(spark, [(("app",),)], old_ddl), "first")
    files_before = data_files(tmp_path / "rows")
    create_table(new_ddl).stage(
        create_df(spark, [(["new"], ("web", 2))], new_ddl), "second"
    )
    for incompatible_ddl in (old_ddl, new_ddl.replace("int", "bigint")):
        with pytest.raises(ValueError, match="drops or retypes"):
            create_table(incompatible_ddl)
    assert files_before < data_files(tmp_path / "rows")
    staged_df = (
        BranchedTable.open(spark, str(tmp_path))
        .read("staging")
        .select("tags", "client.*")
    )
    assert_same_rows(staged_df, [(None, "app", None), (["new"], "web", 2)])


def test_commits_after_audit_are_not_published(spark, table):
    table.stage(messages(spark, "audited"), "first")
    audited_snapshot = table.snapshot()
    table.stage(messages(spark, "later"), "second")
    table.publish(audited=audited_snapshot)
    assert rows_of(table.read().select("event_id")) == [("audited",)]


def test_fast_forward_rejects_diverged_branches_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    clone = BranchedTable(
        spark, str(tmp_path), MESSAGE_SCHEMA, base=Dataset(spark, odd_tables).lake_files
    ).create()
    with pytest.raises(DivergedBranchError):
        clone.publish("side")
    first_run, second_run = (
        dict(rows_of(clone.fast_forward().select("ref_name", "outcome")))
        for _ in range(2)
    )
    assert first_run == {
        "main": "moved",
        "emptied": "moved",
        "level": "unchanged",
        "side": "refused",
    }
    assert second_run == {
        "main": "unchanged",
        "emptied": "unchanged",
        "level": "unchanged",
        "side": "refused",
    }
    assert not (tmp_path / "rows").exists()


def test_merge_new_events_is_idempotent(spark, odd_tables, tmp_path):
    dataset = Dataset(spark, odd_tables)
    clone = BranchedTable(
        spark, str(tmp_path), MESSAGE_SCHEMA, base=dataset.lake_files
    ).create()
    initial_count = clone.read("staging").count()
    first_count, second_count = (
        lake_upkeep.merge_new_events(dataset.messages, clone).count() for _ in range(2)
    )
    assert first_count > 0 == second_count
    assert clone.read("staging").count() == initial_count + first_count


def test_ingest_writes_zstd_parquet_or_avro_to_staging_only(spark, tmp_path):
    send_payloads(tmp_path / "in", message("hi"), "not json")
    topic = FolderTopic(spark, "message", str(tmp_path / "in"))
    for kind, schema in {
        "json": {"message": "string"},
        "avro": [{"name": "message", "type": "string"}],
    }.items():
        output_path = str(tmp_path / kind)
        staged_df = (
            start_lake_ingest(topic, schema, kind, output_path, catch_up(output_path))
            .run()
            .read()
        )
        assert_same_rows(staged_df, [("hi",), (None,)])
        assert BranchedTable.open(spark, output_path).read("main").isEmpty()
    (parquet_file,), (avro_file,) = data_files(tmp_path / "json/rows"), data_files(
        tmp_path / "avro/rows"
    )
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert avro_file.read_bytes().startswith(b"Obj\x01")


def test_ingests_binary_avro_topic(spark, odd_tables):
    expected = [
        plain.parse_avro_line(payload) or (None, None) for payload in AVRO_PAYLOADS
    ]
    assert_same_rows(lake_ingest_binary_avro(spark, odd_tables), expected)


def test_compacted_daily_partition_can_be_read_directly(spark, odd_tables, tmp_path):
    lake = Dataset(spark, odd_tables).lake()
    compacted_df = lake_upkeep.compact_by_day(
        lake.rows, lake.commits, str(tmp_path / "days")
    )
    partition_df = spark.read.parquet(str(tmp_path / "days/event_day=2024-01-31"))
    assert_same_rows(
        partition_df,
        compacted_df.where("event_day = DATE '2024-01-31'").drop("event_day"),
    )


def test_extract_overwrites_previous_output(spark, odd_tables, small_tables, tmp_path):
    for tables in (small_tables, odd_tables):
        extracted_df = lake_upkeep.extract_table(
            ExportedDatabase(spark, tables), "db_messages", str(tmp_path)
        )
    assert_same_rows(extracted_df, Dataset(spark, odd_tables).table("db_messages"))


def test_iceberg_table_issues_expected_sql(spark):
    session, mock_df = MagicMock(), MagicMock()
    table = IcebergTable(
        session, "lake.raw.message", MESSAGE_SCHEMA[:2], "avro"
    ).create()
    table.stage(mock_df, "batch-1")
    session.catalog.tableExists.return_value = False
    table.publish(audited=MagicMock(head=lambda _: 42))
    assert [call.args[0] for call in session.sql.call_args_list] == [
        "CREATE NAMESPACE IF NOT EXISTS lake.raw",
        "CREATE TABLE IF NOT EXISTS lake.raw.message (message STRING,created_at BIGINT) USING iceberg "
        "TBLPROPERTIES ('write.format.default' = 'avro', 'write.parquet.compression-codec' = 'zstd')",
        "ALTER TABLE lake.raw.message CREATE BRANCH IF NOT EXISTS main",
        "ALTER TABLE lake.raw.message CREATE BRANCH IF NOT EXISTS staging",
        "ALTER TABLE lake.raw.message CREATE OR REPLACE BRANCH audited AS OF VERSION 42",
        "CALL lake.system.fast_forward('raw.message', 'main', 'audited')",
    ]
    mock_df.writeTo.assert_called_once_with("lake.raw.message.branch_staging")
    with pytest.raises(ValueError):
        IcebergTable(session, "lake.raw.message; --", MESSAGE_SCHEMA)


def test_iceberg_audit_uses_metadata_tables(spark):
    """Mock Iceberg tables with DataFrames: main is at commit 1, and commit 3 duplicates that commit's event."""
    records = [
        ("hello", 0, event_id, "o", f"file{commit_id}")
        for commit_id, event_id in enumerate("aba", start=1)
    ]
    metadata = {
        "refs": create_df(
            spark,
            [("main", "BRANCH", 1), ("staging", "BRANCH", 3)],
            "name string, type string, snapshot_id long",
        ),
        "snapshots": create_df(
            spark,
            [(1, None, NOON), (2, 1, NOON), (3, 2, NOON)],
            "snapshot_id long, parent_id long, committed_at timestamp",
        ),
        "all_entries": create_df(
            spark,
            [(1, commit_id, (f"file{commit_id}",)) for commit_id in (1, 1, 2, 3)],
            "status int, snapshot_id long, data_file struct<file_path: string>",
        ),
    }

    def make_snapshot_reader(_, snapshot_id):
        df = create_df(
            spark, records[:snapshot_id], f"{MESSAGE_SCHEMA.toDDL()}, _file string"
        )
        return MagicMock(
            table=lambda name: (
                df.withColumnRenamed("_file", "file_path") if "files" in name else df
            )
        )

    session = MagicMock(
        table=lambda name: metadata[name.rpartition(".")[2]],
        createDataFrame=spark.createDataFrame,
    )
    session.read.option = make_snapshot_reader
    table = IcebergTable(session, "lake.raw.message", MESSAGE_SCHEMA)
    with patch.object(table, "record_findings"), patch.object(
        table, "publish"
    ) as mock_publish:
        assert_same_rows(
            publish_passing(table), [(2, 1, 0, "published"), (3, 1, 1, "failed")]
        )
    assert mock_publish.call_args.kwargs["audited"].head("staging") == 2
