"""Audit pending commits in staging to decide which can be published (write-audit-publish)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from tidewire.operators.lake import (
    MAIN,
    STAGING,
    Lake,
    summarize_commit_events,
    get_pending_commits,
)
from tidewire.workspace import checkpoint

DIVERGED = "diverged"
FAILED = "failed"
HELD = "held"
PUBLISHED = "published"

FINDINGS_SCHEMA = "commit_id bigint, row_count bigint, bad_rows bigint, outcome string"


class AuditError(RuntimeError):
    """Raised when staged rows fail their audit."""


def audit_pending_commits(lake: Lake, max_bad_ratio: float) -> DataFrame:
    """Audit each pending commit and return findings matching ``FINDINGS_SCHEMA``.

    A row is bad if a field is missing or its event is already in ``main``. A commit whose bad-row ratio exceeds
    ``max_bad_ratio`` fails and blocks its descendants. Nothing is published if ``main`` has diverged.
    """
    pending_commits = checkpoint(get_pending_commits(lake))
    bad_row_count = when(col("held_elsewhere"), col("row_count")).otherwise(
        col("incomplete_rows")
    )
    events = summarize_commit_events(
        lake, pending_commits, compared_with=lake.commits_of(MAIN)
    )
    counts = events.groupBy("commit_id").agg(
        F.sum("row_count").alias("row_count"), F.sum(bad_row_count).alias("bad_rows")
    )
    counts = checkpoint(pending_commits.join(counts, "commit_id", "left").fillna(0))

    exceeds_threshold = try_divide("bad_rows", "row_count") > max_bad_ratio
    cumulative_failures = lake.ancestry.totals(
        counts.where(exceeds_threshold).select("commit_id", lit(1).alias("amount"))
    )
    main_head = lake.head(MAIN)
    has_diverged = (
        main_head is not None
        and lake.commits_of(STAGING).where(col("commit_id") == main_head).isEmpty()
    )
    outcome = (
        when(lit(has_diverged), DIVERGED)
        .when(exceeds_threshold, FAILED)
        .when(col("total") > 0, HELD)
        .otherwise(PUBLISHED)
    )
    return counts.join(cumulative_failures, "commit_id", "left").select(
        *counts.columns, outcome.alias("outcome")
    )


def find_publishable_commit(lake: Lake, findings: DataFrame) -> int | None:
    """Return the commit to publish, if any: the head of ``staging``, or the parent of the first blocked commit."""
    passed = col("outcome") == PUBLISHED
    parents_of_blocked = (
        findings.where(~passed)
        .join(lake.commits, "commit_id")
        .select(col("parent_id").alias("commit_id"))
    )
    staging_head = findings.where(col("commit_id") == lake.head(STAGING)).select(
        "commit_id"
    )
    publishable_commit = (
        findings.where(passed)
        .join(parents_of_blocked.union(staging_head), "commit_id", "left_semi")
        .first()
    )
    return publishable_commit and publishable_commit.commit_id


def raise_on_failed_commits(lake: Lake, findings: DataFrame) -> None:
    """Raise ``AuditError`` if ``staging`` contains a commit that ``findings`` marks as failed."""
    failed_commit = (
        findings.where(col("outcome") == FAILED)
        .join(lake.commits_of(STAGING), "commit_id")
        .first()
    )
    if failed_commit:
        raise AuditError(
            f"Commit {failed_commit.commit_id} failed its audit, and must pass one before it is published"
        )
