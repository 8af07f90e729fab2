"""Tests for hourly counts across branches with shared history. All lake data and event IDs are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.shuffles import count_shuffled_rows
from tidewire.plans.lake import lake_sql_by_name
from tidewire.plans.lake_sql import LAKE_SQL_BY_NAME
from tidewire.workspace import MAX_BROADCAST_ROWS_SETTING

NINE = datetime(2024, 1, 29, 9)
TEN = datetime(2024, 1, 29, 10)


def write_lake(
    output_dir: Path, rows: list[tuple], commits: list[tuple], heads: dict
) -> str:
    long_type = pa.int64()
    string_type = pa.string()
    timestamp_type = pa.timestamp("us", "UTC")
    ref_updates = [(move_id, *head, TEN) for move_id, head in enumerate(heads.items())]
    tables = {
        "lake_messages": (rows, {"commit_id": long_type, "event_id": string_type}),
        "lake_commits": (
            commits,
            {
                "commit_id": long_type,
                "parent_id": long_type,
                "committed_at": timestamp_type,
            },
        ),
        "lake_refs": (
            ref_updates,
            {
                "move_id": long_type,
                "ref_name": string_type,
                "commit_id": long_type,
                "moved_at": timestamp_type,
            },
        ),
    }
    for name, (values, columns) in tables.items():
        pq.write_table(
            pa.table(list(zip(*values)), schema=pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(("broadcast_rows", "moves_per_row"), [(1000, 1), (3, 2)])
def test_shared_rows_are_not_reshuffled_per_branch(
    spark, configure, tmp_path, broadcast_rows, moves_per_row
):
    """A commit log that is too large to broadcast requires one extra shuffle, keyed by commit."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            MAX_BROADCAST_ROWS_SETTING: broadcast_rows,
        }
    )
    rows = [(1 + index % 20, f"e{index}") for index in range(20_000)]
    commits = [
        (commit, commit - 1 or None, NINE + timedelta(minutes=30 * commit))
        for commit in range(1, 21)
    ]
    data_dir = write_lake(
        tmp_path, rows, commits, {f"at_{head}": head for head in range(15, 21)}
    )
    shuffled_rows = count_shuffled_rows(
        spark,
        tmp_path,
        lambda: assert_matches_sql(
            lake_sql_by_name(spark, data_dir), LAKE_SQL_BY_NAME, data_dir
        ),
    )
    assert len(rows) <= shuffled_rows < (moves_per_row + 0.5) * len(rows)


@pytest.mark.parametrize("broadcast_rows", [1000, 3])
def test_branches_diverging_within_an_hour_are_counted_separately(
    spark, configure, tmp_path, broadcast_rows
):
    """Commits 2 and 3 fork from 1, 5 is empty, 6 has a null timestamp, 7 is logged twice, and 90 and 91 are not logged."""
    configure({MAX_BROADCAST_ROWS_SETTING: broadcast_rows})
    commits = [
        (1, None, NINE),
        (2, 1, NINE),
        (3, 1, NINE),
        (4, 2, TEN),
        (5, 3, TEN),
        (6, 90, None),
    ]
    commits += [(7, None, TEN)] * 2
    events = {
        1: ["a", "a", None],
        2: ["a", "b"],
        3: ["c", ""],
        4: [None],
        6: "ab",
        7: "a",
        90: "a",
        91: "z",
        99: "y",
    }
    heads = {
        "main": 2,
        "Main": 1,
        "staging": 4,
        "side": 5,
        "cut": 6,
        "cut_too": 6,
        "lost": 91,
        "twice": 7,
        "new": None,
    }
    rows = [
        (commit, event_id)
        for commit, event_ids in events.items()
        for event_id in event_ids
    ]
    expected = [
        ("main", NINE, 2, 2, 5, 2),
        ("Main", NINE, 1, 1, 3, 1),
        ("staging", NINE, 4, 2, 5, 2),
        ("staging", TEN, 4, 1, 1, 0),
        ("side", NINE, 5, 2, 5, 3),
        ("cut", None, 6, 2, 3, 2),
        ("cut_too", None, 6, 2, 3, 2),
        ("lost", None, 91, 1, 1, 1),
        ("twice", TEN, 7, 1, 2, 1),
        ("new", None, None, 0, 0, 0),
    ]
    assert_same_rows(
        lake_sql_by_name(spark, write_lake(tmp_path, rows, commits, heads)), expected
    )


def test_empty_lake_returns_no_rows(spark, empty_tables):
    assert_same_rows(lake_sql_by_name(spark, empty_tables), [])
