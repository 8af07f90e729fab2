"""DuckDB reference queries for the lake plans."""

from tidewire.plans.shared_sql import (
    COMMITTED_MESSAGES,
    decoded,
    first_per_event,
    from_epoch_ms,
    to_naive_timestamp,
)

_BRANCH_HEADS = f"""
    SELECT ref_name AS name, commit_id, {to_naive_timestamp("moved_at")} AS moved_at
    FROM lake_refs QUALIFY move_id = max(move_id) OVER (PARTITION BY ref_name)
"""


def _with_histories(heads_sql: str = _BRANCH_HEADS) -> str:
    """Build CTEs for the branch ``heads``, each head's commit ``history``, and the ``sizes`` of those histories."""
    return f"""
    WITH RECURSIVE heads AS ({heads_sql}),
    history AS (
        SELECT name, commit_id FROM heads WHERE commit_id IS NOT NULL
        UNION
        SELECT name, parent_id FROM history JOIN lake_commits USING (commit_id) WHERE parent_id IS NOT NULL
    ),
    added AS (SELECT commit_id, count(*) AS added_rows FROM lake_messages GROUP BY commit_id),
    sizes AS (
        SELECT name, count(history.commit_id) AS snapshots, coalesce(sum(added_rows), 0)::BIGINT AS row_count
        FROM (SELECT name FROM heads) LEFT JOIN history USING (name) LEFT JOIN added USING (commit_id)
        GROUP BY name
    )"""


def _main_head_at(day: str) -> str:
    return f"""(
        SELECT '{day}' AS name, commit_id FROM lake_refs
        WHERE ref_name = 'main' AND {to_naive_timestamp("moved_at")} <= TIMESTAMP '{day}' ORDER BY move_id DESC LIMIT 1
    )"""


LAKE_INGEST_STAGED = (
    f"SELECT message, created_at, event_id, origin_id FROM {decoded('message_topic')}"
)

LAKE_INGEST_FIELD_LIST = (
    f"SELECT message, created_at, id FROM {decoded('message_topic')}"
)

LAKE_WRITE_AUDIT_PUBLISH = f"""
SELECT step, branch, count(load_no) AS row_count, count(DISTINCT event_id) AS event_ids
FROM (
    VALUES (1, 'main', 0), (1, 'staging', 1), (2, 'main', 1), (2, 'staging', 1),
           (3, 'main', 1), (3, 'staging', 2), (4, 'main', 2), (4, 'staging', 2)
) AS states (step, branch, loads)
LEFT JOIN (
    SELECT event_id, if(record_time < TIMESTAMP '2024-01-31 12:00:00', 1, 2) AS load_no FROM {decoded("message_topic")}
) ON load_no <= loads
GROUP BY step, branch
"""

LAKE_BRANCH_READ = f"""{_with_histories()}
SELECT * FROM lake_messages WHERE commit_id IN (SELECT commit_id FROM history WHERE name = 'main')
"""

LAKE_INCREMENTAL_READ = f"""{_with_histories(f"{_main_head_at('2024-01-30')} UNION ALL {_main_head_at('2024-01-31')}")}
SELECT * FROM lake_messages WHERE commit_id IN (
    SELECT commit_id FROM history WHERE name = '2024-01-31'
    EXCEPT
    SELECT commit_id FROM history WHERE name = '2024-01-30'
)
"""

LAKE_LIST_REFS = f"""{_with_histories()}
SELECT name AS ref_name, commit_id AS head_id, moved_at, snapshots, row_count,
       (SELECT count(*) FROM lake_commits) AS table_snapshots
FROM heads JOIN sizes USING (name)
"""

# Traverses from the root commits to their descendants, so the commit graph must be acyclic.
LAKE_COMMIT_LINEAGE = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT commit_id, parent_id, committed_at, coalesce(size, 0) AS added_rows
    FROM (SELECT commit_id FROM lake_commits UNION SELECT parent_id FROM lake_commits WHERE parent_id IS NOT NULL)
    LEFT JOIN lake_commits USING (commit_id)
    LEFT JOIN (SELECT commit_id, count(*) AS size FROM lake_messages GROUP BY commit_id) USING (commit_id)
),
lineage AS (
    SELECT commit_id, 1::BIGINT AS depth, added_rows AS total_rows FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.commit_id, depth + 1, total_rows + added_rows FROM lineage JOIN links ON parent_id = lineage.commit_id
)
SELECT commit_id, parent_id, {to_naive_timestamp("committed_at")} AS committed_at, depth, added_rows, total_rows
FROM lineage JOIN links USING (commit_id) WHERE committed_at IS NOT NULL
"""

LAKE_AUDIT_STAGED = f"""{_with_histories()},
published AS (
    SELECT DISTINCT event_id, true AS is_published FROM lake_messages JOIN history USING (commit_id) WHERE name = 'main'
)
SELECT waiting.commit_id, count(m.commit_id) AS row_count,
       count(m.commit_id) - count(event_id || origin_id || message || created_at) AS incomplete_rows,
       count(event_id) - count(DISTINCT event_id) AS repeated_rows, count(is_published) AS published_rows
FROM (
    SELECT commit_id FROM history WHERE name = 'staging' EXCEPT SELECT commit_id FROM history WHERE name = 'main'
) AS waiting
LEFT JOIN lake_messages AS m ON m.commit_id = waiting.commit_id LEFT JOIN published USING (event_id)
GROUP BY waiting.commit_id
"""

LAKE_ABANDONED_COMMITS = f"""{_with_histories()},
kept AS (SELECT DISTINCT event_id, true AS is_kept FROM lake_messages SEMI JOIN history USING (commit_id))
SELECT c.commit_id, {to_naive_timestamp("committed_at")} AS committed_at, count(m.commit_id) AS row_count,
       count(DISTINCT event_id) FILTER (is_kept IS NULL) AS lost_events
FROM (FROM lake_commits ANTI JOIN history USING (commit_id)) AS c
LEFT JOIN lake_messages AS m ON m.commit_id = c.commit_id LEFT JOIN kept USING (event_id)
GROUP BY ALL
"""

LAKE_FAST_FORWARD = f"""{_with_histories()}
SELECT ref_name, outcome, old_head, if(outcome = 'moved', staging_head, old_head) AS new_head, rows_before,
       if(outcome = 'moved', (SELECT row_count FROM sizes WHERE name = 'staging'), rows_before) AS rows_after
FROM (
    SELECT *, CASE WHEN old_head IS NOT DISTINCT FROM staging_head THEN 'unchanged'
                   WHEN old_head IS NULL THEN 'moved'
                   WHEN old_head IN (SELECT commit_id FROM history WHERE name = 'staging') THEN 'moved'
                   ELSE 'refused' END AS outcome
    FROM (
        SELECT name AS ref_name, commit_id AS old_head, row_count AS rows_before,
               (SELECT commit_id FROM heads WHERE name = 'staging') AS staging_head
        FROM heads JOIN sizes USING (name) WHERE name <> 'staging'
    )
)
"""

LAKE_MERGE_NEW_EVENTS = f"""
SELECT message, created_at, event_id, origin_id
FROM {first_per_event(COMMITTED_MESSAGES)} ANTI JOIN lake_messages USING (event_id)
"""

LAKE_COMPACT_BY_DAY = f"""
SELECT commit_id, event_id, origin_id, message, created_at, {from_epoch_ms("created_at")}::DATE AS event_day
FROM lake_messages LEFT JOIN lake_commits USING (commit_id)
QUALIFY event_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY committed_at DESC NULLS LAST, commit_id, created_at NULLS LAST, origin_id NULLS LAST, message NULLS LAST
)
"""

RELATIONAL_TABLE_EXTRACT = "SELECT * FROM db_messages"

LAKE_GATED_PUBLISH = f"""{_with_histories()},
main_head AS (SELECT max(commit_id) AS id FROM heads WHERE name = 'main'),
published AS (
    SELECT DISTINCT event_id, true AS is_published FROM lake_messages JOIN history USING (commit_id) WHERE name = 'main'
),
counted AS MATERIALIZED (
    SELECT waiting.commit_id, count(m.commit_id) AS row_count,
           row_count - count(event_id || origin_id || message || created_at) FILTER (is_published IS NULL) AS bad_rows
    FROM (
        SELECT commit_id FROM history WHERE name = 'staging' EXCEPT SELECT commit_id FROM history WHERE name = 'main'
    ) AS waiting
    LEFT JOIN lake_messages AS m ON m.commit_id = waiting.commit_id LEFT JOIN published USING (event_id)
    GROUP BY waiting.commit_id
),
stopped AS (
    SELECT commit_id FROM counted WHERE 10 * bad_rows > row_count
    UNION
    SELECT c.commit_id FROM stopped JOIN lake_commits AS c ON parent_id = stopped.commit_id
),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN (FROM main_head) NOT IN (SELECT commit_id FROM history WHERE name = 'staging') THEN 'diverged'
                   WHEN 10 * bad_rows > row_count THEN 'failed'
                   WHEN commit_id IN (FROM stopped) THEN 'held' ELSE 'published' END AS outcome
    FROM counted
),
passed AS (FROM judged LEFT JOIN lake_commits USING (commit_id) WHERE outcome = 'published')
SELECT *, coalesce((SELECT commit_id FROM passed EXCEPT SELECT parent_id FROM passed), (FROM main_head)) AS main_head,
       (SELECT coalesce(sum(row_count), 0)::BIGINT
        FROM (SELECT row_count FROM passed UNION ALL SELECT row_count FROM sizes WHERE name = 'main')) AS main_rows
FROM judged
"""

LAKE_SQL_BY_NAME = f"""{_with_histories()}
SELECT name AS ref_name, date_trunc('hour', {to_naive_timestamp("committed_at")}) AS commit_hour, heads.commit_id AS head_id,
       count(DISTINCT shown.commit_id) AS commits, count(shown.commit_id) AS row_count,
       count(DISTINCT event_id) AS event_ids
FROM heads LEFT JOIN (
    FROM history JOIN lake_messages USING (commit_id) LEFT JOIN lake_commits USING (commit_id)
) AS shown USING (name)
GROUP BY ALL
"""
