"""Read and audit a lake table with snapshots and branches."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tidewire.functions.times import fixed_or_current_timestamp, from_epoch_ms, utc_date
from tidewire.operators.ancestry import Ancestry
from tidewire.operators.keys import find_matching_keys, first_per_key, join_on_ids
from tidewire.sources.schemas import MESSAGE_SCHEMA
from tidewire.workspace import broadcast_if_small, checkpoint, materialize

MAIN = "main"
STAGING = "staging"

UNCHANGED = "unchanged"
MOVED = "moved"
REFUSED = "refused"

COMMITS_SCHEMA = "commit_id bigint, parent_id bigint, committed_at timestamp"
REFS_SCHEMA = "move_id bigint, ref_name string, commit_id bigint, moved_at timestamp"


@dataclass(frozen=True)
class Lake:
    """A point-in-time view of a table with branches.

    ``rows`` holds the data, tagged with the ``commit_id`` that added each row. ``commits`` holds each snapshot's
    ``commit_id``, ``parent_id`` and ``committed_at``. ``refs`` is the log of branch updates: ``move_id``,
    ``ref_name``, ``commit_id`` and ``moved_at``. Within a branch, later updates have a higher ``move_id``.
    """

    rows: DataFrame
    commits: DataFrame
    refs: DataFrame

    @cached_property
    def ancestry(self) -> Ancestry:
        return Ancestry(self.commits)

    @cached_property
    def branch_commits(self) -> DataFrame:
        """One (``ref_name``, ``commit_id``) row for each commit in each branch's history."""
        return checkpoint(self.ancestry.histories(branch_heads(self.refs), "ref_name"))

    def commits_of(self, branch: str) -> DataFrame:
        return self.branch_commits.where(col("ref_name") == branch).select("commit_id")

    def rows_of(self, commits: DataFrame) -> DataFrame:
        """Return the rows added by ``commits``, including any extra columns from ``commits``."""
        return join_on_ids(self.rows, commits, "commit_id")

    def head(self, branch: str) -> int | None:
        latest_ref = (
            self.refs.where(col("ref_name") == branch).orderBy(desc("move_id")).first()
        )
        return latest_ref and latest_ref.commit_id

    def with_head(self, branch: str, commit_id: int) -> "Lake":
        """Return a copy of this lake with an existing branch pointing to ``commit_id``."""
        head = when(col("ref_name") == branch, commit_id).otherwise(col("commit_id"))
        return replace(self, refs=self.refs.withColumn("commit_id", head))

    def commit_sizes(self) -> DataFrame:
        """Return the ``row_count`` of each non-empty commit."""
        return self.rows.groupBy("commit_id").agg(count("*").alias("row_count"))


def branch_heads(refs: DataFrame) -> DataFrame:
    """Return the latest ref update for each branch."""
    return first_per_key(refs, ["ref_name"], [desc("move_id")])


def read_branch(lake: Lake, branch: str = MAIN) -> DataFrame:
    """Read the table at a branch's head. An empty or unknown branch returns no rows."""
    head = branch_heads(lake.refs.where(col("ref_name") == branch))
    return lake.rows_of(lake.ancestry.histories(head, "ref_name").select("commit_id"))


def read_increment(
    lake: Lake, branch: str, since: datetime, until: datetime
) -> DataFrame:
    """Return the rows visible on a branch at ``until`` but not at ``since``."""

    def get_head_as_of(as_of: datetime, seen_before: bool) -> DataFrame:
        refs = lake.refs.where(
            (col("ref_name") == branch)
            & (col("moved_at") <= fixed_or_current_timestamp(as_of))
        )
        return branch_heads(refs).withColumn("seen_before", lit(seen_before))

    histories = lake.ancestry.histories(
        get_head_as_of(since, True).unionByName(get_head_as_of(until, False)),
        "seen_before",
    )
    commits = histories.groupBy("commit_id").agg(
        bool_or("seen_before").alias("seen_before")
    )
    return lake.rows_of(commits.where(~col("seen_before")).select("commit_id"))


def list_branches(lake: Lake) -> DataFrame:
    """List each branch's head, snapshot count and row count, along with the table's total snapshot count."""
    branch_sizes = (
        lake.branch_commits.join(lake.commit_sizes(), "commit_id", "left")
        .groupBy("ref_name")
        .agg(count("*").alias("snapshots"), F.sum("row_count").alias("row_count"))
    )
    return (
        branch_heads(lake.refs)
        .join(branch_sizes, "ref_name", "left")
        .select(
            "ref_name",
            col("commit_id").alias("head_id"),
            "moved_at",
            zeroifnull("snapshots").alias("snapshots"),
            zeroifnull("row_count").alias("row_count"),
            lake.commits.agg(count("*")).scalar().alias("table_snapshots"),
        )
    )


def audit_branches(
    lake: Lake, branches: Sequence[str] = (MAIN, STAGING), column: str = "event_id"
) -> DataFrame:
    """Count each branch's rows and distinct values of ``column`` in a single scan."""
    flags = {branch: f"in_branch_{index}" for index, branch in enumerate(branches)}
    commits = lake.branch_commits.groupBy("commit_id").agg(
        *(
            bool_or(col("ref_name") == branch).alias(flag)
            for branch, flag in flags.items()
        )
    )
    value_counts = (
        lake.rows_of(commits)
        .groupBy(column)
        .agg(*(count_if(flag).alias(flag) for flag in flags.values()))
    )
    branch_stats = (
        struct(
            lit(branch).alias("ref_name"),
            zeroifnull(F.sum(flag)).alias("row_count"),
            count_if(col(column).isNotNull() & (col(flag) > 0)).alias(
                "distinct_values"
            ),
        )
        for branch, flag in flags.items()
    )
    return value_counts.agg(array(*branch_stats).alias("sizes")).select(inline("sizes"))


def commit_lineage(lake: Lake) -> DataFrame:
    """Return each snapshot with its depth, added row count and cumulative row count."""
    added_counts = checkpoint(
        lake.commit_sizes().withColumnRenamed("row_count", "amount")
    )
    return (
        lake.ancestry.totals(added_counts)
        .join(added_counts, "commit_id", "left")
        .select(
            "commit_id",
            "parent_id",
            "committed_at",
            "depth",
            zeroifnull("amount").alias("added_rows"),
            col("total").alias("total_rows"),
        )
    )


def fast_forward_outcomes(
    lake: Lake, targets: DataFrame, source: str = STAGING
) -> DataFrame:
    """Compute the outcome of fast-forwarding each other branch head in ``targets`` to the lake's ``source``.

    A branch advances only if it is empty or its head is an ancestor of ``source``, so no branch loses rows.
    """
    is_source = col("ref_name") == source
    old_head = col("commit_id")
    source_head = col("source_head")
    outcome = (
        when(old_head.eqNullSafe(source_head), UNCHANGED)
        .when(old_head.isNull() | col("is_ancestor"), MOVED)
        .otherwise(REFUSED)
    )
    return (
        targets.where(~is_source)
        .withColumn(
            "source_head",
            lake.refs.where(is_source).agg(max_by("commit_id", "move_id")).scalar(),
        )
        .join(
            lake.commits_of(source).withColumn("is_ancestor", lit(True)),
            "commit_id",
            "left",
        )
        .select(
            "ref_name",
            outcome.alias("outcome"),
            old_head.alias("old_head"),
            when(outcome == MOVED, source_head).otherwise(old_head).alias("new_head"),
        )
    )


def fast_forward_report(
    lake: Lake, outcomes: DataFrame, source: str = STAGING
) -> DataFrame:
    """Add before and after row counts to ``outcomes``. ``lake`` must be the state before the fast-forward."""
    branch_sizes = checkpoint(
        list_branches(lake).select("ref_name", col("row_count").alias("rows_before"))
    )
    source_row_count = (
        branch_sizes.where(col("ref_name") == source).agg(F.max("rows_before")).scalar()
    )
    rows_after = when(col("outcome") == MOVED, source_row_count).otherwise(
        col("rows_before")
    )
    return outcomes.join(branch_sizes, "ref_name").withColumn("rows_after", rows_after)


def get_pending_commits(lake: Lake) -> DataFrame:
    """Return the commits that are on ``staging`` but not on ``main``."""
    return lake.commits_of(STAGING).join(
        lake.commits_of(MAIN), "commit_id", "left_anti"
    )


def audit_staged(lake: Lake) -> DataFrame:
    """Count the incomplete, duplicate and already published rows in each pending commit."""
    pending_commits = get_pending_commits(lake)
    commit_stats = (
        summarize_commit_events(
            lake, pending_commits, compared_with=lake.commits_of(MAIN)
        )
        .groupBy("commit_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            F.sum(when(col("event_id").isNotNull(), col("row_count") - 1)).alias(
                "repeated_rows"
            ),
            F.sum(when(col("held_elsewhere"), col("row_count"))).alias(
                "published_rows"
            ),
        )
    )
    return pending_commits.join(commit_stats, "commit_id", "left").fillna(0)


def find_abandoned_commits(lake: Lake) -> DataFrame:
    """Find commits unreachable from any branch, and count their events that exist in no reachable commit."""
    reachable = lake.branch_commits.select("commit_id").distinct()
    abandoned = lake.commits.select("commit_id", "committed_at").join(
        reachable, "commit_id", "left_anti"
    )
    is_lost = col("event_id").isNotNull() & ~col("held_elsewhere")
    commit_stats = (
        summarize_commit_events(lake, abandoned, compared_with=reachable)
        .groupBy("commit_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if(is_lost).alias("lost_events"),
        )
    )
    return abandoned.join(commit_stats, "commit_id", "left").fillna(0)


def deduplicate_events(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep the latest committed row per ``event_id`` and all rows with a null id, then add ``event_day``."""
    has_id = col("event_id").isNotNull()
    commit_times = broadcast_if_small(commits.select("commit_id", "committed_at"))
    with_commit_time = rows.where(has_id).join(commit_times, "commit_id", "left")
    tiebreakers = map(
        asc_nulls_last, ("commit_id", "created_at", "origin_id", "message")
    )
    latest_rows = first_per_key(
        with_commit_time, ["event_id"], [desc_nulls_last("committed_at"), *tiebreakers]
    )
    deduplicated = latest_rows.select(rows.columns).unionByName(rows.where(~has_id))
    return deduplicated.withColumn(
        "event_day", utc_date(from_epoch_ms(col("created_at")))
    )


def summarize_commit_events(
    lake: Lake, commits: DataFrame, compared_with: DataFrame
) -> DataFrame:
    """Count rows per commit and event, flagging events also found in ``compared_with`` as ``held_elsewhere``.

    A row is incomplete if any message field present in the table's schema is null. If the table has no
    ``event_id`` column, ``held_elsewhere`` is always false.
    """
    fields = [name for name in MESSAGE_SCHEMA.names if name in lake.rows.columns]
    is_incomplete = array_contains(
        array(lit(False), *(col(name).isNull() for name in fields)), True
    )
    event_id = (
        col("event_id")
        if "event_id" in fields
        else lit(None).cast("string").alias("event_id")
    )
    event_counts = materialize(
        lake.rows_of(commits)
        .groupBy("commit_id", event_id)
        .agg(
            count("*").alias("row_count"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )
    )
    matched_ids = find_matching_keys(
        lake.rows_of(compared_with).select(event_id), event_counts, "event_id"
    )
    return event_counts.join(
        matched_ids.withColumn("held_elsewhere", lit(True)), "event_id", "left"
    ).fillna(False)
