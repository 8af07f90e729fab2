"""Parsers for topic schema declarations, and the platform's built-in record schemas."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

RECORD_COLUMN_TYPES = {
    "partition_id": "bigint",
    "record_offset": "bigint",
    "topic": "string",
    "record_time": "timestamp",
    "record_key": "binary",
    "payload": "binary",
    "headers": "array<struct<header_key:string,header_value:binary>>",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in RECORD_COLUMN_TYPES.items()
)

# Key columns that uniquely identify a record, and sort columns that order records across a topic's partitions.
OFFSET_COLUMNS = ("partition_id", "record_offset")
ARRIVAL_ORDER_COLUMNS = ("record_time", *OFFSET_COLUMNS)

MESSAGE_SCHEMA = (
    StructType()
    .add("message", StringType())
    .add("created_at", LongType())
    .add("event_id", StringType())
    .add("origin_id", StringType())
)
EMOTION_RESULT_SCHEMA = (
    StructType()
    .add("origin_id", StringType())
    .add("event_id", StringType())
    .add("created_at", LongType())
    .add("message", StringType())
    .add("emotion", StringType())
)
SENTIMENT_RESULT_SCHEMA = (
    StructType()
    .add("message", StringType())
    .add("sentiment", StringType())
    .add("timestamp", LongType())
    .add("processed_at", StringType())
)
NUMBERED_LINE_SCHEMA = StructType().add("line", IntegerType()).add("text", StringType())
STORED_MESSAGE_SCHEMA = (
    StructType()
    .add("event_id", StringType())
    .add("origin_id", StringType())
    .add("message", StringType())
    .add("created_at", TimestampNTZType())
    .add("inserted_at", TimestampNTZType())
    .add("updated_at", TimestampNTZType())
)
SAVED_OFFSET_SCHEMA = (
    StructType()
    .add("save_id", LongType())
    .add("consumer", StringType())
    .add("partition_id", LongType())
    .add("next_offset", LongType())
    .add("saved_at", TimestampType())
)

# Supported type names for each declaration format. A JSON "number" maps to a 64-bit integer.
_JSON_TYPES = {
    "string": StringType(),
    "number": LongType(),
    "timestamp": TimestampType(),
}
_FIELD_LIST_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "integer": IntegerType(),
    "int": IntegerType(),
}
_SQL_TYPES = {
    "VARCHAR": StringType(),
    "TEXT": StringType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "SMALLINT": ShortType(),
    "INT": IntegerType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "REAL": FloatType(),
    "FLOAT": DoubleType(),
    "DOUBLE": DoubleType(),
    "NUMERIC": DecimalType(38, 10),
    "DECIMAL": DecimalType(38, 10),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "TIMESTAMPTZ": TimestampType(),
    "BYTEA": BinaryType(),
    "JSONB": VariantType(),
}


def select_fields(schema: StructType, *names: str) -> StructType:
    """Prune ``schema`` to the named fields, so that decoders skip the rest."""
    return StructType([schema[name] for name in names])


def identifier(name: str) -> str:
    """Validate that ``name`` is a plain identifier, safe to interpolate into SQL and paths, and return it."""
    if not (isinstance(name, str) and re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name)):
        raise ValueError(f"Not a plain identifier: {name!r}")
    return name


def validate_qualified_name(name: str) -> str:
    """Validate that ``name`` consists of dot-separated plain identifiers, and return it."""
    return ".".join(map(identifier, name.split(".")))


def from_json_types(declared: Mapping[str, str]) -> StructType:
    """Build a schema from JSON type names, such as ``{"message": "string", "created_at": "number"}``."""
    if not isinstance(declared, Mapping):
        raise ValueError("A JSON schema must map field names to type names")
    return _build_struct_type(declared.items(), _JSON_TYPES)


def from_field_list(declared: list[Mapping[str, str]]) -> StructType:
    """Build a schema from a field list, such as ``[{"name": "created_at", "type": "long"}]``."""
    if not (
        isinstance(declared, list)
        and all(isinstance(field, Mapping) for field in declared)
    ):
        raise ValueError(
            "A field list must be a list of objects with a name and a type"
        )
    return _build_struct_type(
        ((field.get("name"), field.get("type")) for field in declared),
        _FIELD_LIST_TYPES,
    )


def from_sql_types(declared: Mapping[str, str]) -> StructType:
    """Build a schema from SQL type names, such as ``{"message": "VARCHAR", "created_at": "TIMESTAMP"}``."""
    if not isinstance(declared, Mapping):
        raise ValueError("A SQL schema must map column names to type names")
    return _build_struct_type(
        (
            (identifier(name), identifier(type_name).upper())
            for name, type_name in declared.items()
        ),
        _SQL_TYPES,
    )


def from_ddl_types(declared: Mapping[str, str]) -> StructType:
    """Build a schema from Spark DDL types, which may be nested, such as ``{"tags": "array<string>"}``."""
    if not (isinstance(declared, Mapping) and declared):
        raise ValueError("A DDL schema must map field names to types")
    return StructType(
        [
            StructField(identifier(name), DataType.fromDDL(ddl))
            for name, ddl in declared.items()
        ]
    )


def is_additive_change(old: DataType, new: DataType) -> bool:
    """Return whether ``new`` equals ``old`` or only adds fields to it, at any nesting level."""
    match old, new:
        case StructType(), StructType():
            return all(
                name in new.names
                and is_additive_change(old[name].dataType, new[name].dataType)
                for name in old.names
            )
        case ArrayType(), ArrayType():
            return is_additive_change(old.elementType, new.elementType)
    return old == new


def _build_struct_type(
    declared: Iterable[tuple[str, str]], supported_types: Mapping[str, DataType]
) -> StructType:
    schema = StructType()
    for name, type_name in declared:
        if not (isinstance(name, str) and name) or name in schema.names:
            raise ValueError(f"Missing or repeated field name: {name!r}")
        if not (isinstance(type_name, str) and type_name in supported_types):
            raise ValueError(
                f"Field {name!r} has type {type_name!r}; expected one of {', '.join(supported_types)}"
            )
        schema.add(name, supported_types[type_name])
    if not schema.names:
        raise ValueError("A schema needs at least one field")
    return schema
