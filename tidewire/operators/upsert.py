"""Apply a log of upserts to a keyed table, with the same result as running them sequentially.

Each write has a ``write_id`` (its sequence number), ``written_at``, ``rolled_back``, the key columns, a value for
each updatable column, and ``supplied``, which lists the columns it actually sets. The table has two audit columns.
``inserted_at`` is the insert time. ``updated_at`` is set to the write time whenever an update would otherwise leave
it unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tidewire.functions.times import whole_seconds
from tidewire.operators.changes import INSERT, UPDATE
from tidewire.operators.keys import first_per_key
from tidewire.operators.sequences import KeyOrder, earliest, latest
from tidewire.workspace import materialize

AUDIT_COLUMNS = ("inserted_at", "updated_at")
_WRITE_COLUMNS = ("write_id", "written_at", "rolled_back", "supplied")


def derive_table_schema(
    writes: DataFrame, epoch_ms_columns: Sequence[str] = ("created_at",)
) -> StructType:
    """Derive a new table's schema from ``writes``. Numeric ``epoch_ms_columns`` are stored as timestamps."""
    fields = [
        StructField(
            field.name,
            TimestampNTZType() if field.name in epoch_ms_columns else field.dataType,
        )
        for field in writes.schema
        if field.name not in _WRITE_COLUMNS + AUDIT_COLUMNS
    ]
    return StructType(
        fields + [StructField(name, TimestampNTZType()) for name in AUDIT_COLUMNS]
    )


def changes_from_writes(
    table: DataFrame, writes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one change event per applied write, with the row's before and after images.

    Writes that were rolled back or have a null key are ignored. A supplied value, even a null, overwrites the
    existing one.
    """
    return _build_change_events(
        materialize(_build_write_steps(table, writes, keys)), table.columns, keys
    )


def apply_writes(table: DataFrame, writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the final row for each written key, like ``get_final_rows`` but without building full change events.

    Data columns take the last supplied value, which allows map-side partial aggregation. Only the audit timestamps
    require processing a key's writes in order.
    """
    steps = materialize(_build_write_steps(table, writes, keys))
    data_columns = [
        name for name in table.columns if name not in (*keys, *AUDIT_COLUMNS)
    ]
    changes = _build_change_events(
        steps.drop(*data_columns), [*keys, *AUDIT_COLUMNS], keys
    )
    audit_times = changes.select("after.*", col("seq").alias("write_id"))
    audit_times = audit_times.withColumns(
        {name: struct(col(name).alias("value")) for name in AUDIT_COLUMNS}
    )
    supplied_values = steps.select(*keys, "write_id", *data_columns).unionByName(
        audit_times, allowMissingColumns=True
    )
    latest_values = (
        max_by(name, when(col(name).isNotNull(), struct("write_id")))["value"].alias(
            name
        )
        for name in (*data_columns, *AUDIT_COLUMNS)
    )
    return supplied_values.groupBy(*keys).agg(*latest_values).select(table.columns)


def get_final_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest after image for each key in ``changes``."""
    after_images = changes.select("after.*", col("seq").alias("_seq"))
    return first_per_key(after_images, keys, [desc("_seq")]).drop("_seq")


def _build_change_events(
    steps: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    updatable = _updatable_columns(columns, keys)
    write_order = KeyOrder(keys, ["write_id"])
    steps = write_order.look_back(
        write_order.split(steps),
        _first=earliest(struct("inserted_at")),
        _previous=latest(struct("written_at", "updated_at")),
        **{f"_last_{name}": latest(col(name)) for name in updatable},
    )
    steps = _with_audit_times(steps, write_order)

    before = {name: col(f"_last_{name}.value") for name in updatable} | {
        "updated_at": col("_updated_before")
    }
    after = {name: coalesce(name, f"_last_{name}")["value"] for name in updatable} | {
        "updated_at": col("_updated")
    }

    def build_row_image(values: dict[str, Column]) -> Column:
        return struct(*(values.get(name, col(name)).alias(name) for name in columns))

    is_update = col("_previous").isNotNull()
    return steps.dropna(subset=["write_id"]).select(
        when(is_update, UPDATE).otherwise(INSERT).alias("action"),
        col("write_id").alias("seq"),
        col("written_at").alias("committed_at"),
        when(is_update, build_row_image(before)).alias("before"),
        build_row_image(after).alias("after"),
    )


def _updatable_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in (*keys, "inserted_at")]


def _build_write_steps(
    table: DataFrame, writes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the valid writes with the existing table rows for their keys.

    Each existing row acts as an initial write that has a null ``write_id`` and supplies every column. Supplied
    values are wrapped in a struct to distinguish an explicit null from an omitted value.
    """

    def wrap_supplied_value(name: str) -> Column:
        target_type = table.schema[name].dataType
        value = col(name) if name in writes.columns else lit(None)
        if name in writes.columns and (writes.schema[name].dataType, target_type) == (
            LongType(),
            TimestampNTZType(),
        ):
            value = whole_seconds(value)
        return when(
            array_contains("supplied", name),
            struct(value.cast(target_type).alias("value")),
        )

    updatable = _updatable_columns(table.columns, keys)
    valid_writes = writes.where(~col("rolled_back")).dropna(subset=list(keys))
    write_steps = valid_writes.select(
        *keys,
        "write_id",
        "written_at",
        col("written_at").alias("inserted_at"),
        *(wrap_supplied_value(name).alias(name) for name in updatable),
    )
    existing_rows = table.join(
        valid_writes.select(*keys).distinct(), list(keys), "left_semi"
    ).select(
        *keys,
        "inserted_at",
        *(struct(col(name).alias("value")).alias(name) for name in updatable),
    )
    return write_steps.unionByName(existing_rows, allowMissingColumns=True)


def _with_audit_times(steps: DataFrame, write_order: KeyOrder) -> DataFrame:
    """Resolve ``inserted_at`` and add the value of ``updated_at`` before and after each step.

    Each step has a candidate ``updated_at``, which is replaced by its ``written_at`` if it equals the row's current
    value. That current value in turn depends on whether the previous step's candidate was replaced.
    """

    def get_candidate_time(supplied: Column, written_at: Column) -> Column:
        stays_null = (
            col("_last_updated_at").isNotNull() & col("_last_updated_at.value").isNull()
        )
        return when(supplied.isNotNull(), supplied["value"]).when(
            ~stays_null, written_at
        )

    prev_written_at = col("_previous.written_at")
    prev_candidate = get_candidate_time(col("_previous.updated_at"), prev_written_at)
    candidate = get_candidate_time(col("updated_at"), col("written_at"))
    steps = write_order.look_back_switch(
        steps,
        "_refreshed",
        if_off=candidate == prev_candidate,
        if_on=candidate == prev_written_at,
    )
    updated_before = when(col("_refreshed"), prev_written_at).otherwise(prev_candidate)
    return steps.withColumns(
        {
            "inserted_at": coalesce("_first", struct("inserted_at"))["inserted_at"],
            "_updated_before": updated_before,
            "_updated": when(candidate == updated_before, col("written_at")).otherwise(
                candidate
            ),
        }
    )
