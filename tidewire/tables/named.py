"""Register lake tables as temporary views for Spark SQL."""

import re
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tidewire.operators.lake import MAIN, Lake, branch_heads
from tidewire.sources.schemas import identifier
from tidewire.tables.branched import BranchedTable
from tidewire.tables.iceberg import IcebergTable

ICEBERG_PREFIX = "iceberg:"


def open_table(spark: SparkSession, location: str) -> BranchedTable | IcebergTable:
    """Open an existing table from a directory path or an ``iceberg:catalog.namespace.table`` identifier."""
    if location.startswith(ICEBERG_PREFIX):
        table_name = location.removeprefix(ICEBERG_PREFIX)
        return IcebergTable(spark, table_name, spark.table(table_name).schema)
    return BranchedTable.open(spark, location)


def register_lake(spark: SparkSession, location: str, name: str) -> Lake:
    """Register temporary views over the table's current snapshot and return it. Call again to refresh the views.

    ``name`` reads ``main``, and ``name_branch_<branch>`` reads any branch whose name has only ASCII letters, digits
    and underscores. ``name_branches`` reads all branches with their ``ref_name`` and ``commit_id``. ``name_refs``
    lists the branch heads and ``name_snapshots`` lists the commits.
    """
    name, lake = identifier(name), open_table(spark, location).snapshot()
    heads_df = branch_heads(lake.refs).select(
        "ref_name", col("commit_id").alias("head_id"), "moved_at"
    )
    branch_data_df = lake.rows_of(lake.branch_commits)
    views = {
        f"{name}_refs": heads_df,
        f"{name}_snapshots": lake.commits,
        f"{name}_branches": branch_data_df,
    }

    # SQL identifiers are case-insensitive, so skip per-branch views for names that differ only by case.
    valid_branches = [
        branch
        for (branch,) in heads_df.select("ref_name").collect()
        if re.fullmatch(r"\w+", branch, re.ASCII)
    ]
    name_counts = Counter(map(str.lower, valid_branches))
    branch_by_view = {
        f"{name}_branch_{branch}": branch
        for branch in valid_branches
        if name_counts[branch.lower()] == 1
    }
    for view_name, branch in (branch_by_view | {name: MAIN}).items():
        views[view_name] = branch_data_df.where(col("ref_name") == branch).drop(
            "ref_name", "commit_id"
        )
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return lake
