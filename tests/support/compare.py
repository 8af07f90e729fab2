"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timezone-aware timestamps are converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, data) if isinstance(data, list) else rows_of(data), key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        may_be_empty or expected.num_rows > 0
    ), "the tables give this query nothing to find"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _normalize_value(value):
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _approx_equal(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
