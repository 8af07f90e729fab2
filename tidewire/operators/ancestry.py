"""Traverse parent links in a commit log of arbitrary depth.

Pointer doubling with self-joins takes log2(depth) iterations. To reduce this, commits are first grouped into
runs: chains of parent links within one Arrow batch. Commits are sorted by commit time before batching because
parents tend to be close in time; this improves performance but does not affect the result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    struct,
    zeroifnull,
)

from tidewire.workspace import checkpoint

_RUN_POSITION_COLUMNS = ("commit_id", "run_id", "position", "ancestor")


class Ancestry:
    """Ancestry queries over a commit log with ``commit_id``, ``parent_id`` and ``committed_at`` columns.

    A commit's history is the commit itself plus every distinct ID reachable through parent links. An ID missing
    from the log is treated as having no parent.
    """

    def __init__(self, commits: DataFrame):
        self._commits = commits
        edges = commits.orderBy(desc("committed_at"), "commit_id").select(
            "commit_id", "parent_id"
        )
        self._places = checkpoint(
            edges.mapInArrow(
                _assign_runs,
                ", ".join(f"{name} bigint" for name in _RUN_POSITION_COLUMNS),
            )
        )
        is_cross_run_edge = (col("position") == 0) & col("ancestor").isNotNull()
        self.size, num_cross_run_edges = self._places.agg(
            count("*"), count_if(is_cross_run_edge)
        ).first()
        self._doublings = num_cross_run_edges.bit_length()

    def histories(self, heads: DataFrame, key_col: str) -> DataFrame:
        """Expand each (``key_col``, ``commit_id``) row of ``heads`` into one row per commit in its history.

        Pointer doubling finds the commits where a history enters each run; older commits in that run are then included.
        """
        entry_points = heads.select(key_col, "commit_id").dropna(subset=["commit_id"])
        pointers = self._places.select("commit_id", "ancestor").dropna()
        entry_count = None
        for _ in range(self._doublings):
            ancestors = entry_points.join(pointers, "commit_id").select(
                key_col, col("ancestor").alias("commit_id")
            )
            entry_points = entry_points.unionByName(ancestors)
            doubled_pointers = pointers.toDF("commit_id", "via").join(
                pointers.toDF("via", "ancestor"), "via"
            )
            pointers = checkpoint(doubled_pointers.select("commit_id", "ancestor"))
            if pointers.isEmpty():
                break
            entry_points = checkpoint(entry_points.distinct())
            previous_count = entry_count
            entry_count = entry_points.count()
            if entry_count == previous_count:
                break

        visited_runs = (
            entry_points.join(self._places, "commit_id")
            .groupBy(key_col, "run_id")
            .agg(F.max("position").alias("entry"))
        )
        members = self._places.join(visited_runs, "run_id").where(
            col("position") <= col("entry")
        )
        return members.select(key_col, "commit_id").unionByName(entry_points).distinct()

    def totals(self, amounts: DataFrame) -> DataFrame:
        """Return the log with the ``depth`` of each commit's history and the ``total`` of ``amount`` over it."""
        missing_parents = (
            self._places.select(
                col("ancestor").alias("commit_id"), col("ancestor").alias("run_id")
            )
            .dropna()
            .distinct()
            .join(self._places, "commit_id", "left_anti")
        )
        nodes = self._places.unionByName(
            missing_parents, allowMissingColumns=True
        ).join(amounts, "commit_id", "left")
        sums = self._accumulate(
            nodes.withColumns({"depth": lit(1), "total": zeroifnull("amount")})
        )
        return self._commits.join(sums, "commit_id")

    def _accumulate(self, nodes: DataFrame) -> DataFrame:
        """Sum ``depth`` and ``total`` over each commit's history. ``nodes`` must include the run assignments."""
        run_window = Window.partitionBy("run_id").orderBy("position")
        sums = checkpoint(
            nodes.select(
                "commit_id",
                "ancestor",
                col("ancestor").alias("lowest"),
                F.sum("depth").over(run_window).alias("depth"),
                F.sum("total").over(run_window).alias("total"),
            )
        )
        is_unresolved = col("ancestor").isNotNull()
        for _ in range(self._doublings):
            ancestor_sums = sums.select(
                col("commit_id").alias("ancestor"), struct("*").alias("far")
            )
            updated_sums = sums.join(ancestor_sums, "ancestor").select(
                "commit_id",
                "far.ancestor",
                least("lowest", "far.lowest").alias("lowest"),
                (col("depth") + col("far.depth")).alias("depth"),
                (col("total") + col("far.total")).alias("total"),
            )
            sums = checkpoint(sums.where(~is_unresolved).unionByName(updated_sums))
            if sums.where(is_unresolved).isEmpty():
                break
        else:
            if self._doublings:
                return self._accumulate_with_loops(nodes, sums)
        return sums.select("commit_id", "depth", "total")

    def _accumulate_with_loops(self, nodes: DataFrame, sums: DataFrame) -> DataFrame:
        """Handle traversals that did not terminate because they reached a cycle.

        Assign each cycle's sums to all of its commits, remove their parent links and accumulate again.
        """
        cycle_nodes = sums.join(
            sums.select(col("ancestor").alias("commit_id")).distinct(), "commit_id"
        )
        cycles = cycle_nodes.select(
            col("lowest").alias("loop"), col("lowest").alias("commit_id")
        ).distinct()
        members = checkpoint(self.histories(cycles, "loop"))
        nodes = nodes.select("commit_id", "depth", "total")
        cycle_sums = (
            nodes.join(members, "commit_id")
            .groupBy("loop")
            .agg(F.sum("depth").alias("depth"), F.sum("total").alias("total"))
        )
        nodes = nodes.join(members, "commit_id", "left_anti").unionByName(
            members.join(cycle_sums, "loop").drop("loop")
        )
        edges = self._commits.join(members, "commit_id", "left_anti")
        acyclic_ancestry = Ancestry(
            nodes.select("commit_id").join(edges, "commit_id", "left")
        )
        return acyclic_ancestry._accumulate(
            acyclic_ancestry._places.join(nodes, "commit_id")
        )


def _assign_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each commit a run ID, its position in the run (oldest first) and the parent of the run's oldest commit."""
    for batch in batches:
        commits = batch["commit_id"].to_pylist()
        unassigned = dict(zip(commits, batch["parent_id"].to_pylist()))
        rows = []
        for head in commits:
            run, ancestor = [], head
            while ancestor in unassigned:
                run.append(ancestor)
                ancestor = unassigned.pop(ancestor)
            rows += [
                (commit, head, position, ancestor)
                for position, commit in enumerate(reversed(run))
            ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                names=_RUN_POSITION_COLUMNS,
            )
