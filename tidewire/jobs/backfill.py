"""Backfill a keyed table's change topic with the table's existing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, struct

from tidewire.functions.headers import header_value, make_headers
from tidewire.operators.changes import KEY, READ, encode_changes, decode_changes
from tidewire.operators.sequences import number_rows
from tidewire.sources.topics import Topic
from tidewire.tables.loads import LoadFolder
from tidewire.workspace import materialize, temporary_tables

# Batch size that consumers of the change topic use to number batches.
BATCH_ROWS = 10
STEP_ROWS = 1_000_000


@temporary_tables()
def backfill(
    table: DataFrame,
    topic: Topic,
    cursor_path: str,
    rows_per_step: int = STEP_ROWS,
    max_steps: int | None = None,
) -> int:
    """Publish the rows after the saved cursor as ``read`` events and return the number sent.

    Rows are ordered by ``updated_at`` (nulls last), then by key. Each event carries its row number in a header,
    and ``seq`` is 0 so that any real change to the row takes precedence. Each step persists the keys of its
    ``rows_per_step`` rows, publishes the rows and then saves the cursor. If a run is interrupted mid-step, the next
    run first resends the same keys under the same label, even if the table or step size has changed.
    ``max_steps`` limits the number of steps per run.
    """
    if rows_per_step < 1:
        raise ValueError("A step needs at least one row")
    rows = table.select(struct("*").alias("after"), _cursor_key().alias("cursor"), KEY)
    cursor_schema = rows.select(lit(0).cast("bigint").alias("row_no"), "cursor").schema
    cursors, steps = (
        LoadFolder(table.sparkSession, path, cursor_schema)
        for path in (cursor_path, f"{cursor_path}/steps")
    )
    sent_count = row_offset = 0

    if last_step := next(steps.newest_first(), None):
        saved_cursor = cursors.read_latest()
        recorded_keys = steps.read().select("*", f"cursor.{KEY}")
        if not cursors.has(last_step.label):
            retry_rows = (
                steps.read([last_step])
                .select("row_no", f"cursor.{KEY}")
                .join(rows, KEY)
            )
            sent_count += _send(retry_rows, topic, last_step.label)
            # Don't advance the cursor, since new rows may have arrived within the step's range.
            cursors.append(saved_cursor, last_step.label)
            max_steps = max_steps and max_steps - 1
        row_offset = steps.read([last_step]).agg(F.max("row_no")).first()[0]
        is_after_cursor = coalesce(
            col("cursor") > saved_cursor.select("cursor").scalar(), lit(True)
        )
        rows = rows.where(is_after_cursor).join(
            recorded_keys.where(is_after_cursor), KEY, "left_anti"
        )

    numbered = number_rows(
        rows,
        [col(f"cursor.{name}") for name in cursor_schema["cursor"].dataType.names],
        "row_no",
    )
    numbered = numbered.withColumn("row_no", col("row_no") + row_offset)
    end = row_offset + numbered.count()
    starts = range(row_offset, end, rows_per_step)[:max_steps]
    if len(starts) > 1:
        # Materialize in row_no order so that each step reads only its own row groups.
        numbered = materialize(numbered)

    for start in starts:
        last_row_no = min(start + rows_per_step, end)
        step_rows = numbered.where(col("row_no").between(start + 1, last_row_no))
        label = f"backfill-{start + 1}-{last_row_no}"
        steps.append(step_rows.select(cursor_schema.names), label)
        sent_count += _send(step_rows, topic, label)
        cursors.append(
            step_rows.where(col("row_no") == last_row_no).select(cursor_schema.names),
            label,
        )
    return sent_count


def backfilled_rows(records: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Return the rows published by a backfill, with their ``row_no`` and ``batch_no``."""
    batch_no = call_function("div", col("row_no") - 1, lit(batch_rows)) + 1
    events = decode_changes(records, keep=[header_value("row_no", "bigint")]).where(
        col("action") == READ
    )
    return events.select("row_no", batch_no.alias("batch_no"), "action", "after.*")


def _send(rows: DataFrame, topic: Topic, label: str) -> int:
    events = rows.drop(KEY).withColumns(
        {
            "action": lit(READ),
            "seq": lit(0),
            "committed_at": col("after.updated_at"),
            "before": lit(None).cast(rows.schema["after"].dataType),
        }
    )
    return topic.publish(
        encode_changes(events, [KEY], keep=[make_headers("row_no")]), label
    )


def _cursor_key() -> Column:
    return struct(col("updated_at").isNull().alias("never_updated"), "updated_at", KEY)
