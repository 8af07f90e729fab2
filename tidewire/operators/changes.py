"""Decode, apply and validate change data capture (CDC) events for a keyed table.

An event is ``{action, seq, committed_at, before, after}``, where ``seq`` is the commit order and ``before``
and ``after`` are full row images. Events may be late, duplicated or missing.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    lit,
    sha2,
    struct,
    timestamp_diff,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidewire.functions.json_values import encode_json
from tidewire.functions.times import (
    floor_to,
    parse_wall_clock,
    to_utc_ntz,
    micros_to_millis,
)
from tidewire.operators.decode import PassthroughColumns, decode_strict
from tidewire.operators.keys import first_per_key
from tidewire.operators.sequences import KeyOrder, latest
from tidewire.sources.schemas import OFFSET_COLUMNS, STORED_MESSAGE_SCHEMA
from tidewire.workspace import materialize

KEY = "event_id"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
READ = "read"
ENVELOPE = ("action", "seq", "committed_at", "before", "after")

_ACTION_SCHEMA = StructType().add("action", StringType())


def encode_changes(
    changes: DataFrame, keys: Sequence[str], keep: PassthroughColumns = ()
) -> DataFrame:
    """Encode each change as a JSON record, keyed by its row's key so that a row's changes share a partition."""
    image = coalesce("after", "before")
    record_key = concat_ws(":", *(image[name].cast("string") for name in keys))
    return changes.select(
        record_key.alias("record_key"), encode_json(*ENVELOPE).alias("payload"), *keep
    )


def decode_changes(
    records: DataFrame,
    row: StructType = STORED_MESSAGE_SCHEMA,
    keep: PassthroughColumns = OFFSET_COLUMNS,
) -> DataFrame:
    """Decode each record into the envelope fields. Unparseable fields become null without affecting the others.

    Also adds the key of the changed row, which is null unless the event has a known action and a ``seq``.
    """
    timestamp_fields = [
        field.name for field in row if isinstance(field.dataType, TimestampNTZType)
    ]
    wire_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in timestamp_fields else f
            for f in row
        ]
    )
    envelope_types = (StringType(), LongType(), StringType(), wire_schema, wire_schema)
    decoded = decode_strict(
        records, StructType(list(map(StructField, ENVELOPE, envelope_types))), keep
    )

    def parse_timestamps(image: Column) -> Column:
        fields = (
            (parse_wall_clock(image[n]) if n in timestamp_fields else image[n]).alias(n)
            for n in row.names
        )
        return when(image.isNotNull(), struct(*fields))

    action = col("action")
    key_image = when(action == DELETE, col("before")).when(
        action.isin(INSERT, UPDATE, READ), col("after")
    )
    return decoded.withColumns(
        {
            KEY: when(col("seq").isNotNull(), key_image[KEY]),
            "committed_at": parse_wall_clock(col("committed_at")),
            "before": parse_timestamps(col("before")),
            "after": parse_timestamps(col("after")),
        }
    )


def usable_changes(
    records: DataFrame, row: StructType = STORED_MESSAGE_SCHEMA
) -> DataFrame:
    """Return the decoded changes that have a known action, a ``seq`` and a key. Duplicates are retained."""
    return decode_changes(records, row).dropna(subset=[KEY])


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by key and ``seq``, keeping the one with the lowest partition and offset."""
    return first_per_key(changes, [KEY, "seq"], OFFSET_COLUMNS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``seq`` for each key. Snapshot rows have a null ``seq`` and rank last."""
    return first_per_key(changes, [KEY], [desc_nulls_last("seq"), *OFFSET_COLUMNS])


def snapshot_to_changes(table: DataFrame) -> DataFrame:
    """Convert snapshot rows to ``read`` events that precede all other changes."""
    return table.select(
        KEY,
        lit(READ).alias("action"),
        struct(*STORED_MESSAGE_SCHEMA.names).alias("after"),
    )


def after_image() -> Column:
    """Return the row image after a change, or null for a delete."""
    return when(col("action") != DELETE, col("after"))


def image_columns(field_names: Sequence[str]) -> list[Column]:
    """Flatten the given fields of both row images into ``before_...`` and ``after_...`` columns."""
    return [
        col(image)[name].alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in field_names
    ]


def route_changes(records: DataFrame) -> DataFrame:
    """Tag each record with its action and a route: inserts, deletions or other."""
    action = col("action")
    route = (
        when(action == INSERT, "inserts")
        .when(action == DELETE, "deletions")
        .otherwise("other")
    )
    decoded = decode_strict(
        records, _ACTION_SCHEMA, keep=[*OFFSET_COLUMNS, "payload_text"]
    )
    return decoded.select(
        *OFFSET_COLUMNS, route.alias("route"), "action", "payload_text"
    )


def change_counts(records: DataFrame, table: DataFrame) -> DataFrame:
    """Return one row with the topic's record, insert and delete counts, its depth, and the table's row count."""
    partition_counts = (
        decode_strict(records, _ACTION_SCHEMA, keep=OFFSET_COLUMNS)
        .groupBy("partition_id")
        .agg(
            count("*").alias("records"),
            count_if(col("action") == INSERT).alias("insertions"),
            count_if(col("action") == DELETE).alias("deletions"),
            (F.max("record_offset") - F.min("record_offset") + 1).alias("topic_depth"),
        )
    )
    totals = partition_counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in partition_counts.columns[1:])
    )
    return totals.withColumn("table_rows", table.agg(count("*")).scalar())


def delivery_report(events: DataFrame) -> DataFrame:
    """Report decoded event counts by action and commit-to-arrival lag for each hour of ``record_time``."""
    is_usable = col(KEY).isNotNull()
    arrived_at = to_utc_ntz(col("record_time"))
    lag_ms = when(
        is_usable,
        micros_to_millis(timestamp_diff("microsecond", "committed_at", arrived_at)),
    )
    actions = (INSERT, UPDATE, DELETE, READ)
    return events.groupBy(floor_to(col("record_time"), "hour").alias("hour_start")).agg(
        *(
            count_if(is_usable & (col("action") == action)).alias(f"{action}s")
            for action in actions
        ),
        count_if(~is_usable).alias("unusable"),
        avg(lag_ms).alias("mean_lag_ms"),
        F.max(lag_ms).alias("max_lag_ms"),
    )


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``table`` with all ``changes`` applied, regardless of their arrival order."""
    return (
        get_latest_changes(_build_change_log(table, changes))
        .where(col("action") != DELETE)
        .select("after.*")
    )


def table_as_of(table: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the ``changes`` committed at or before ``as_of``, a naive datetime in the database's local time."""
    if as_of.tzinfo is not None:
        raise ValueError(
            "Commit times have no zone, so the time to compare them with must have none"
        )
    is_committed = col("committed_at") <= lit(str(as_of)).cast("timestamp_ntz")
    return apply_changes(table, deduplicate_changes(changes).where(is_committed))


def compute_net_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Collapse ``changes`` into at most one insert, update or delete per key. Only changed keys are compared."""
    after = get_latest_changes(changes).select(KEY, after_image().alias("after"))
    before = table.select(KEY, struct(*STORED_MESSAGE_SCHEMA.names).alias("before"))
    return _diff_images(after.join(before, KEY, "left"), [KEY])


def diff_tables(
    old_snapshot: DataFrame, new_snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of a keyed table."""
    before = old_snapshot.select(*keys, struct(*old_snapshot.columns).alias("before"))
    after = new_snapshot.select(*keys, struct(*old_snapshot.columns).alias("after"))
    return _diff_images(before.join(after, list(keys), "full"), keys)


def version_history(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every row version with its validity range by ``seq`` and commit time."""
    newest_first = KeyOrder([KEY], ["from_snapshot", "age"])
    change_log = _build_change_log(table, deduplicate_changes(changes)).select(
        KEY,
        "seq",
        "committed_at",
        after_image().alias("row"),
        col("seq").isNull().alias("from_snapshot"),
        bitwise_not("seq").alias("age"),
    )
    change_log = newest_first.split(materialize(change_log))
    versions = newest_first.look_back(
        change_log, following=latest(struct("seq", "committed_at"))
    )
    return versions.dropna(subset=["row"]).select(
        KEY,
        col("seq").alias("from_seq"),
        col("following.seq").alias("to_seq"),
        col("committed_at").alias("valid_from"),
        col("following.committed_at").alias("valid_to"),
        col("following").isNull().alias("is_current"),
        *(f"row.{name}" for name in STORED_MESSAGE_SCHEMA.names if name != KEY),
    )


def find_inconsistent_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the changes that conflict with the row's previous state, indicating that an earlier event was lost."""
    action = col("action")
    by_seq = KeyOrder([KEY], ["seq"])
    # Row images are only compared for equality, so shuffle their hashes instead of the full rows.
    change_log = _build_change_log(table, changes).select(
        KEY,
        "seq",
        "action",
        *OFFSET_COLUMNS,
        _hash_image(when(action == READ, col("after")).otherwise(col("before"))).alias(
            "expects"
        ),
        when(action != DELETE, _hash_image(col("after"))).alias("leaves"),
    )
    change_log = by_seq.split(
        materialize(deduplicate_changes(change_log).drop(*OFFSET_COLUMNS))
    )
    previous_hash = col("previous.leaves")
    problem = (
        when(action == INSERT, when(previous_hash.isNotNull(), "already_present"))
        .when(previous_hash.isNull(), "missing_row")
        .when(previous_hash != col("expects"), "image_mismatch")
    )
    with_previous = by_seq.look_back(change_log, previous=latest(struct("leaves")))
    return with_previous.select(KEY, "seq", "action", problem.alias("problem")).dropna()


def _build_change_log(table: DataFrame, changes: DataFrame) -> DataFrame:
    return changes.unionByName(snapshot_to_changes(table), allowMissingColumns=True)


def _hash_image(image: Column) -> Column:
    """Return the SHA-256 of a row image's values. A null image hashes the same as one with all-null fields."""
    values = array(
        *(image[name].cast("string") for name in STORED_MESSAGE_SCHEMA.names)
    )
    return unhex(sha2(to_json(values), 256))


def _diff_images(image_pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return image_pairs.where(~before.eqNullSafe(after)).select(
        *keys, action.alias("action"), "before", "after"
    )
