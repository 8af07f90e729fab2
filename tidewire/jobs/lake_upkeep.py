"""Batch jobs for lake tables: write-audit-publish, replay, compaction and database extraction."""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidewire.operators.decode import extract_new_messages
from tidewire.operators.gate import (
    FAILED,
    PUBLISHED,
    AuditError,
    audit_pending_commits,
    find_publishable_commit,
)
from tidewire.operators.lake import (
    MAIN,
    STAGING,
    Lake,
    audit_branches,
    deduplicate_events,
)
from tidewire.sources.relational import Database
from tidewire.sources.topics import Topic
from tidewire.tables.branched import BranchedTable, commit_id_of
from tidewire.tables.formats import file_format
from tidewire.tables.iceberg import IcebergTable
from tidewire.tables.journal import Journal
from tidewire.tables.loads import write_latest_version
from tidewire.workspace import checkpoint, temporary_tables

ALLOWED_BAD_SHARE = 0.1


@dataclass(frozen=True)
class BranchSize:
    rows: int
    event_ids: int


Audit = dict[str, BranchSize]


def audit(table: BranchedTable, snapshot: Lake | None = None) -> Audit:
    """Return the sizes of ``main`` and ``staging`` in ``snapshot``, which defaults to the current snapshot.

    The data at a head commit is immutable, so its size is computed once and cached alongside the table.
    """
    lake = snapshot or table.snapshot()
    heads = {
        branch: head
        for branch in (MAIN, STAGING)
        if (head := lake.head(branch)) is not None
    }
    journals = {
        branch: Journal(table.spark, f"{table.path}/sizes/{head}")
        for branch, head in heads.items()
    }
    if uncached_branches := [
        branch for branch, journal in journals.items() if journal.latest() is None
    ]:
        for row in audit_branches(lake, uncached_branches).collect():
            journals[row.ref_name].append(
                asdict(BranchSize(row.row_count, row.distinct_values))
            )
    default_sizes = dict.fromkeys((MAIN, STAGING), BranchSize(0, 0))
    return default_sizes | {
        branch: BranchSize(**journal.latest()) for branch, journal in journals.items()
    }


def write_audit_publish(
    table: BranchedTable,
    rows: DataFrame,
    label: str,
    accept: Callable[[Audit], bool] | None = None,
) -> tuple[Audit, Audit]:
    """Stage ``rows`` and publish unless ``accept`` rejects them. Return the audits before and after publishing.

    A rejected load stays in ``staging`` for inspection and blocks later loads from being published until a check
    passes for all pending loads. Repeated calls are idempotent.
    """
    table.stage(rows, label)
    staged_snapshot = table.snapshot()
    audit_before = audit(table, staged_snapshot)
    if accept is not None:
        outcome = PUBLISHED if accept(audit_before) else FAILED
        finding = lit(commit_id_of(label)).cast("bigint").alias("commit_id"), lit(
            outcome
        ).alias("outcome")
        table.record_findings(table.spark.range(1).select(*finding))
        if outcome == FAILED:
            raise AuditError(f"Load {label} was not published: {audit_before}")
    table.publish(audited=staged_snapshot)
    return audit_before, audit(table)


@temporary_tables()
def publish_passing(
    table: BranchedTable | IcebergTable,
    allowed_share: float = ALLOWED_BAD_SHARE,
    dry_run: bool = False,
) -> DataFrame:
    """Audit pending commits, record the findings and publish up to the first failure. Return the findings.

    The audit uses a single snapshot, so concurrently staged commits are left for the next run. With ``dry_run``,
    nothing is recorded or published.
    """
    if not 0 <= allowed_share <= 1:
        raise ValueError("The allowed share of bad rows must be between 0 and 1")
    lake = table.snapshot()
    findings = checkpoint(audit_pending_commits(lake, allowed_share))
    if not dry_run:
        table.record_findings(findings)
        if (publishable_commit := find_publishable_commit(lake, findings)) is not None:
            table.publish(audited=lake.with_head(STAGING, publishable_commit))
    return findings


def merge_new_events(topic: Topic, table: BranchedTable) -> DataFrame:
    """Stage the topic's events that are not on any branch of the table as a single commit, and return them."""
    label = f"merge-{uuid.uuid4().hex}"
    table.stage(
        extract_new_messages(
            topic.read(committed_only=True), known=table.snapshot().rows
        ),
        label,
    )
    return table.read_commit(label)


def compact_by_day(rows: DataFrame, commits: DataFrame, path: str) -> DataFrame:
    """Write deduplicated events to a new table at ``path``, partitioned by ``event_day``, and return it."""
    compacted = deduplicate_events(rows, commits)
    parquet = file_format("parquet")
    # Rebalancing coalesces small partitions and splits large ones to produce evenly sized files.
    parquet.configure(compacted.hint("rebalance", "event_day").write).partitionBy(
        "event_day"
    ).save(path)
    return parquet.read(rows.sparkSession, path, compacted.schema)


def extract_table(database: Database, name: str, path: str) -> DataFrame:
    """Copy a relational table to the lake and return the copy. It replaces the previous one only once complete."""
    return write_latest_version(database.table(name), path)
