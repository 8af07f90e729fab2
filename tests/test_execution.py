"""Tests for physical plan properties that matter at scale, and for the shared directory."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows
from tests.support.plans import PLANS
from tidewire.operators.changes import usable_changes
from tidewire.operators.decode import (
    extract_labelled_events,
    extract_new_messages,
    valid_messages,
)
from tidewire.operators.sentiment import sentiment_results
from tidewire.operators.upsert import changes_from_writes
from tidewire.plans.dataset import Dataset
from tidewire.tables.branched import BranchedTable
from tidewire.tables.keyed import KeyedTable
from tidewire.workspace import (
    SHARED_DIR_SETTING,
    broadcast_if_small,
    materialize,
    get_shared_dir,
    get_small_table_parallelism,
    temporary_tables,
)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def data(spark, small_tables):
    return Dataset(spark, small_tables)


@pytest.mark.parametrize("decode", [valid_messages, sentiment_results, usable_changes])
def test_decoding_parses_json_once_in_jvm_without_shuffle(data, decode):
    plan = explain_plan(decode(data.messages.read()))
    assert (plan.count("from_json("), count_shuffles(plan), "Python" in plan) == (
        1,
        0,
        False,
    )


def test_small_model_scoring_uses_one_python_pass_without_shuffle(spark, small_tables):
    plan = explain_plan(PLANS["emotion_score_lake"](spark, small_tables))
    assert (plan.count("score("), count_shuffles(plan)) == (1, 0)


def test_partial_deduplication_runs_before_single_shuffle(data):
    new_messages_df = extract_new_messages(
        data.messages.read(), data.table("lake_messages")
    )
    for df in (extract_labelled_events(data.emotions.read()), new_messages_df):
        plan = explain_plan(df)
        assert count_shuffles(plan) == 1
        assert re.search(r"row_number\(\), 1, Partial", plan)


def test_offset_reports_prune_payload_column(spark, small_tables):
    for name in (
        "topic_depth",
        "topic_offset_gaps",
        "topic_watermark_audit",
        "consumer_lag",
    ):
        schemas = re.findall(
            r"ReadSchema: .*", explain_plan(PLANS[name](spark, small_tables))
        )
        assert schemas and not any("payload" in schema for schema in schemas)


def test_small_commit_filter_on_large_log_is_pushed_down_without_shuffle(
    data, as_if_large
):
    lake = data.lake()
    plan = explain_plan(lake.rows_of(lake.commits.select("commit_id").limit(3)))
    assert count_shuffles(plan) == 0 and re.search(
        r"PushedFilters: .*In\(commit_id", plan
    )


@pytest.mark.parametrize(
    ("commits", "pruning"), [(2, " IN "), (5000, "dynamicpruning")]
)
def test_branched_table_prunes_partitions_by_commit(spark, tmp_path, commits, pruning):
    table = BranchedTable(spark, str(tmp_path), spark.range(1).schema).create()
    table.stage(spark.range(9), "load")
    plan = explain_plan(
        table.snapshot().rows_of(spark.range(commits).toDF("commit_id"))
    )
    assert re.search(f"PartitionFilters: .*{pruning}", plan)


def test_large_key_lookup_shuffles_only_lookup_keys(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(1000))
    matched_df = table.read(wanted=spark.range(990, 1010))
    plan = explain_plan(matched_df)
    assert (
        "Bucketed: true" in plan
        and len(re.findall(r"hashpartitioning\(_key_hash", plan)) == 1
    )
    assert_same_rows(matched_df, spark.range(990, 1000))
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_upsert_with_skewed_key_uses_single_scan(spark, odd_tables, as_if_large):
    data = Dataset(spark, odd_tables)
    plan = explain_plan(
        changes_from_writes(
            data.table("db_messages"), data.table("db_writes"), ["event_id"]
        )
    )
    assert "_slice" in plan and (plan.count("ReadSchema"), count_shuffles(plan)) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    ("name", "results"),
    [
        ("change_history_versions", 0),
        ("emotion_token_model", 0),
        ("sentiment_negative_streaks", 1),
    ],
)
def test_plans_clean_up_intermediate_tables(spark, odd_tables, name, results):
    def list_materialized_tables() -> set[Path]:
        return set(Path(urlparse(get_shared_dir(spark)).path).glob("rows-*"))

    existing_tables = list_materialized_tables()
    PLANS[name](spark, odd_tables)
    assert len(list_materialized_tables() - existing_tables) == results


def test_aborted_record_filter_is_pushed_down(data):
    assert re.search(
        r"PushedFilters: .*aborted",
        explain_plan(data.messages.read(committed_only=True)),
    )


@pytest.mark.parametrize(
    ("rows", "join"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcast_depends_on_row_count(spark, as_if_large, rows, join):
    assert join in explain_plan(
        spark.range(100).join(broadcast_if_small(spark.range(rows)), "id")
    )


@pytest.mark.parametrize(
    ("size", "shared_out"), [(1000, False), (1 << 20, True), (1 << 30, False)]
)
def test_only_megabyte_scale_tables_are_repartitioned_for_parallelism(
    spark, tmp_path, size, shared_out
):
    with (tmp_path / "sparse").open("wb") as file:
        file.truncate(size)
    assert (get_small_table_parallelism(spark, str(tmp_path)) is not None) == shared_out


def test_repartitioning_topic_preserves_records(data):
    assert_same_rows(replace(data.messages, tasks=3).read(), data.messages.read())


def test_intermediate_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    def create_table_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_table_file()
    with temporary_tables():
        temp_file = create_table_file()
        assert temp_file.exists()
    assert [
        path.exists() for path in (existing_file, temp_file, create_table_file())
    ] == [True, False, True]


def test_shared_dir_is_read_from_session_config():
    session = MagicMock()
    session.conf = {SHARED_DIR_SETTING: "hdfs://cluster/shared/"}
    assert get_shared_dir(session) == "hdfs://cluster/shared"


def test_missing_shared_dir_raises_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(session)
