"""Apply a write log to a persisted keyed table, optionally publishing change events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidewire.operators.changes import encode_changes
from tidewire.operators.upsert import (
    changes_from_writes,
    get_final_rows,
    apply_writes,
    derive_table_schema,
)
from tidewire.sources.topics import Topic
from tidewire.tables.keyed import KeyedTable
from tidewire.workspace import empty, materialize, temporary_tables

_HIGH_WATERMARK = "through"


@temporary_tables()
def upsert(
    path: str,
    writes: DataFrame,
    keys: Sequence[str],
    initial: DataFrame | None = None,
    change_topic: Topic | None = None,
) -> KeyedTable:
    """Apply pending writes to the table at ``path`` and return the table.

    The table is created if it does not exist, seeded from ``initial`` if given. The changed rows and the last
    ``write_id`` are committed atomically, so a failed run changes nothing and a restart resumes from the last
    commit. If ``change_topic`` is set, changes are published before the commit. Delivery is at-least-once: a
    failure in between can duplicate events but never lose them.
    """
    spark = writes.sparkSession
    table = KeyedTable(spark, path, keys)
    table.create(
        empty(spark, derive_table_schema(writes)) if initial is None else initial
    )

    watermark_label = table.last_label(f"{_HIGH_WATERMARK}*")
    pending = (
        writes.where(
            col("write_id") > int(watermark_label.removeprefix(_HIGH_WATERMARK))
        )
        if watermark_label
        else writes
    )
    max_write_id = pending.agg(F.max("write_id")).first()[0]
    if max_write_id is None:
        return table

    label = f"{_HIGH_WATERMARK}{max_write_id}"
    pending = pending.where(col("write_id") <= max_write_id)
    if change_topic:
        changes = materialize(changes_from_writes(table.read(), pending, keys))
        change_topic.publish(encode_changes(changes, keys), label)
        table.upsert(get_final_rows(changes, keys), label)
    else:
        table.upsert(apply_writes(table.read(), pending, keys), label)
    return table
