"""Plans that load, read, audit and maintain branched lake tables."""

from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidewire.jobs import lake_upkeep
from tidewire.operators import lake
from tidewire.operators.decode import decode_json
from tidewire.plans.dataset import Dataset
from tidewire.sources.relational import ExportedDatabase
from tidewire.sources.schemas import MESSAGE_SCHEMA
from tidewire.streaming.ingest import start_lake_ingest
from tidewire.streaming.progress import ProgressLog
from tidewire.streaming.runtime import StreamSettings, catch_up
from tidewire.tables.branched import BranchedTable
from tidewire.tables.named import register_lake
from tidewire.workspace import (
    broadcast_if_small,
    checkpoint,
    materialize_result,
    new_folder,
    create_isolated_session,
)

_MESSAGE_TYPES = {
    "message": "string",
    "created_at": "number",
    "event_id": "string",
    "origin_id": "string",
}
_MESSAGE_FIELD_LIST = [
    {"name": "message", "type": "string"},
    {"name": "created_at", "type": "long"},
    {"name": "id", "type": "string"},
]
_LINE_FIELD_LIST = [{"name": "line", "type": "int"}, {"name": "text", "type": "string"}]

_COMMIT_HOUR = "timestamp_micros(unix_micros(committed_at) - pmod(unix_micros(committed_at), 3600000000))"

# Branches with the same commits in an hour have identical counts, so aggregate only one representative branch.
_BRANCH_HOURS = f"""
WITH hours AS (
    SELECT ref_name, {_COMMIT_HOUR} AS commit_hour, sort_array(collect_set(commit_id)) AS commit_ids
    FROM {{histories}} LEFT JOIN message_snapshots USING (commit_id) GROUP BY ALL
)
SELECT *, min(ref_name) OVER (PARTITION BY commit_hour, commit_ids) AS counted_ref FROM hours
"""

# Use commit_id as the only join key, so rows partitioned by commit for the branch lookup avoid a second shuffle.
_COUNTED_COMMITS = f"""
WITH counted AS (
    SELECT commit_id, collect_list(ref_name) AS counted_refs
    FROM (SELECT ref_name, explode(commit_ids) AS commit_id FROM {{branch_hours}} WHERE ref_name = counted_ref)
    GROUP BY commit_id
)
SELECT commit_id, counted_refs, {_COMMIT_HOUR} AS commit_hour FROM counted LEFT JOIN message_snapshots USING (commit_id)
"""

_BRANCHES_BY_HOUR = """
WITH counts AS (
    SELECT ref_name, commit_hour,
           count(DISTINCT commit_id) AS commits, count(*) AS row_count, count(DISTINCT event_id) AS event_ids
    FROM message_branches JOIN {counted_commits} USING (commit_id)
    WHERE array_contains(counted_refs, ref_name) GROUP BY ALL
), hours AS (
    SELECT branch.ref_name, branch.commit_hour, commits, row_count, event_ids
    FROM {branch_hours} AS branch
    JOIN counts ON branch.counted_ref = counts.ref_name AND branch.commit_hour <=> counts.commit_hour
)
SELECT ref_name, commit_hour, head_id, zeroifnull(commits) AS commits, zeroifnull(row_count) AS row_count,
       zeroifnull(event_ids) AS event_ids
FROM message_refs LEFT JOIN hours USING (ref_name)
"""

SECOND_LOAD_START = datetime(2024, 1, 31, 12, tzinfo=UTC)
INCREMENT_START = datetime(2024, 1, 30, tzinfo=UTC)
INCREMENT_END = datetime(2024, 1, 31, tzinfo=UTC)


def lake_ingest_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message topic into a new Parquet table and return its staging branch.

    Every record produces a row, even if malformed. The main branch stays empty until the rows are audited.
    """
    topic = Dataset(spark, data_dir).messages
    work_dir = new_folder(spark, "ingest")
    return (
        start_lake_ingest(
            topic, _MESSAGE_TYPES, "json", f"{work_dir}/table", catch_up(work_dir)
        )
        .run()
        .read()
    )


def lake_ingest_field_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message topic into an Avro table defined by a field list and return its staging branch.

    The payloads are still JSON; only the schema declaration and storage format differ.
    """
    topic = Dataset(spark, data_dir).messages
    work_dir = new_folder(spark, "ingest")
    return (
        start_lake_ingest(
            topic, _MESSAGE_FIELD_LIST, "avro", f"{work_dir}/table", catch_up(work_dir)
        )
        .run()
        .read()
    )


def lake_ingest_binary_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Avro line topic into a new table and return its staging branch.

    Corrupt records become all-null rows so that the audit can count them.
    """
    topic = Dataset(spark, data_dir).lines
    work_dir = new_folder(spark, "ingest")
    return (
        start_lake_ingest(
            topic,
            _LINE_FIELD_LIST,
            "avro-binary",
            f"{work_dir}/table",
            catch_up(work_dir),
        )
        .run()
        .read()
    )


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ingest job until caught up and report row count, offsets, duration and throughput per micro-batch.

    A job keeps up as long as its batch duration stays below the trigger interval.
    """
    topic = Dataset(spark, data_dir).messages
    work_dir = new_folder(spark, "ingest")
    rate_limited_topic = replace(
        topic, files_per_batch=spark.sparkContext.defaultParallelism
    )
    settings = StreamSettings(f"{work_dir}/checkpoint", interval_seconds=0.2)
    progress = ProgressLog(spark, f"{work_dir}/progress")
    query = start_lake_ingest(
        rate_limited_topic,
        _MESSAGE_TYPES,
        "json",
        f"{work_dir}/table",
        settings,
        progress=progress,
    ).query
    try:
        query.processAllAvailable()
        return progress.read().orderBy("batch_id")
    finally:
        query.stop()


def lake_write_audit_publish(
    spark: SparkSession, data_dir: str, split_time: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Run write-audit-publish on the records before ``split_time``, then on the rest, and report both branches' sizes.

    Steps 1 and 3 are the audits after staging; steps 2 and 4 are the audits after publishing.
    """
    records = Dataset(spark, data_dir).messages.read()
    table = BranchedTable(
        spark, new_folder(spark, "audited-table"), MESSAGE_SCHEMA
    ).create()
    is_first_load = col("record_time") < lit(split_time)
    audits = [
        *lake_upkeep.write_audit_publish(
            table, decode_json(records.where(is_first_load), MESSAGE_SCHEMA), "first"
        ),
        *lake_upkeep.write_audit_publish(
            table, decode_json(records.where(~is_first_load), MESSAGE_SCHEMA), "second"
        ),
    ]
    branch_sizes = [
        {
            "step": step,
            "branch": branch,
            "row_count": size.rows,
            "event_ids": size.event_ids,
        }
        for step, audit in enumerate(audits, start=1)
        for branch, size in audit.items()
    ]
    schema = "step int, branch string, row_count bigint, event_ids bigint"
    return spark.createDataFrame(pa.Table.from_pylist(branch_sizes), schema)


def lake_branch_read(
    spark: SparkSession, data_dir: str, branch: str = lake.MAIN
) -> DataFrame:
    """Read the lake rows visible on a branch.

    Only commits in the branch's history are included, so main excludes staged and abandoned loads.
    """
    return lake.read_branch(Dataset(spark, data_dir).lake(), branch)


def lake_incremental_read(
    spark: SparkSession,
    data_dir: str,
    branch: str = lake.MAIN,
    since: datetime = INCREMENT_START,
    until: datetime = INCREMENT_END,
) -> DataFrame:
    """Read the rows published to a branch between ``since`` and ``until``.

    Lets a downstream job process the rows added since its last run, regardless of their event time.
    """
    return lake.read_increment(Dataset(spark, data_dir).lake(), branch, since, until)


def lake_list_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's branches with their head commits and sizes.

    Gives an overview of each branch's state and the table's total snapshot count.
    """
    return lake.list_branches(Dataset(spark, data_dir).lake())


def lake_commit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's lineage depth and cumulative row count.

    Useful for choosing a rollback target. Divergent histories are counted independently.
    """
    return lake.commit_lineage(Dataset(spark, data_dir).lake())


def lake_audit_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each unpublished commit on the staging branch.

    Counts rows with missing fields, duplicates, and events already published to main.
    """
    return materialize_result(
        lambda: lake.audit_staged(Dataset(spark, data_dir).lake())
    )


def lake_abandoned_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits unreachable from any branch and count the events that deleting them would lose.

    This is a cleanup dry run; nothing is deleted.
    """
    return materialize_result(
        lambda: lake.find_abandoned_commits(Dataset(spark, data_dir).lake())
    )


def lake_fast_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast-forward every branch to staging in a working copy of the lake and report each outcome.

    Diverged branches are rejected, since moving them would drop rows.
    """
    dataset = Dataset(spark, data_dir)
    snapshot_before = dataset.lake()
    return lake.fast_forward_report(
        snapshot_before,
        _create_working_copy(dataset).fast_forward(audited=snapshot_before),
    )


def lake_gated_publish(
    spark: SparkSession,
    data_dir: str,
    allowed_share: float = lake_upkeep.ALLOWED_BAD_SHARE,
) -> DataFrame:
    """Audit and publish staged commits in a working copy of the lake; return the results and main's final state.

    Publishing stops before the first commit with too many incomplete or already published rows.
    """
    table = _create_working_copy(Dataset(spark, data_dir))
    audit_results = lake_upkeep.publish_passing(table, allowed_share)
    snapshot_after = table.snapshot()
    main_stats = {
        "main_head": snapshot_after.head(lake.MAIN),
        "main_rows": lake.read_branch(snapshot_after).count(),
    }
    return audit_results.withColumns(
        {name: lit(value).cast("bigint") for name, value in main_stats.items()}
    )


def lake_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, rows and events per branch and commit hour, using SQL in an isolated session.

    The session is given only the table's location and name.
    """
    table_path = _create_working_copy(Dataset(spark, data_dir)).path
    reader_session = create_isolated_session(spark)
    snapshot = register_lake(reader_session, table_path, "message")
    branch_hours = checkpoint(
        reader_session.sql(_BRANCH_HOURS, histories=snapshot.branch_commits)
    )
    counted_commits = broadcast_if_small(
        reader_session.sql(_COUNTED_COMMITS, branch_hours=branch_hours)
    )
    return reader_session.sql(
        _BRANCHES_BY_HOUR, branch_hours=branch_hours, counted_commits=counted_commits
    )


def lake_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a replay of the message topic into a working copy of the lake and return the inserted events.

    The merge is idempotent: events that already exist on any branch are skipped.
    """
    dataset = Dataset(spark, data_dir)
    return lake_upkeep.merge_new_events(dataset.messages, _create_working_copy(dataset))


def lake_compact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a copy that is deduplicated by event and partitioned by day.

    Prefer this copy for queries, since the raw table has many small commits and duplicates.
    """
    dataset = Dataset(spark, data_dir)
    messages = dataset.table("lake_messages")
    commits = dataset.table("lake_commits")
    return lake_upkeep.compact_by_day(messages, commits, new_folder(spark, "by-day"))


def relational_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``db_messages`` table to the lake and read back the copy.

    Offloads analytical queries from the database. Values, nulls and timestamps are copied unchanged.
    """
    return lake_upkeep.extract_table(
        ExportedDatabase(spark, data_dir), "db_messages", new_folder(spark, "extract")
    )


def _create_working_copy(data: Dataset) -> BranchedTable:
    return BranchedTable(
        data.spark,
        new_folder(data.spark, "working-copy"),
        MESSAGE_SCHEMA,
        base=data.lake_files,
    ).create()
