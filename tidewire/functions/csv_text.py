"""Parse CSV stored in a string column.

Spark's CSV reader requires one schema for all files and reads empty fields as null. These expressions support a
different header per file and distinguish between empty, missing and extra fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    concat,
    create_map,
    get,
    length,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    to_json,
    transform,
    transform_values,
    when,
)

from tidewire.functions.binding import bind

EXTRA_FIELDS_KEY = "null"

# A quote opens a quoted field only when it is the field's first character.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}")?+[^,\n]*+'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, header first. Empty lines are skipped, and CRLF and CR are normalized to LF."""
    normalized = regexp_replace(text, r"\r\n?", "\n")
    return regexp_extract_all(
        normalized, lit(rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first ``line`` ends inside a quoted field and so continues on the next line."""
    return line.rlike(
        rf"\A(?:(?!{_OPEN_QUOTED_FIELD_PATTERN}\z){_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them without trimming whitespace."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_header(header: Column) -> Column:
    """Map each column name in a header to its zero-based position. Duplicate names use their last position."""

    def build_position_map(names: Column) -> Column:
        distinct_names = array_distinct(names)
        last_positions = transform(
            distinct_names,
            lambda name: size(names) - array_position(reverse(names), name),
        )
        return map_from_arrays(distinct_names, last_positions.cast("array<int>"))

    return bind(split_csv_fields(header), build_position_map)


def csv_record_to_map(column_positions: Column, record: Column) -> Column:
    """Parse a record into a map keyed by column name.

    Missing fields are null. Fields beyond the header's length are stored under ``EXTRA_FIELDS_KEY`` as a
    JSON array string.
    """

    def build_field_map(fields: Column) -> Column:
        num_columns = array_max(map_values(column_positions)) + 1
        field_map = transform_values(
            column_positions, lambda _, position: get(fields, position)
        )
        extra_fields = create_map(
            lit(EXTRA_FIELDS_KEY),
            to_json(F.slice(fields, num_columns + 1, size(fields))),
        )
        regular_fields = map_filter(field_map, lambda name, _: name != EXTRA_FIELDS_KEY)
        return when(
            size(fields) > num_columns, map_concat(regular_fields, extra_fields)
        ).otherwise(field_map)

    return bind(split_csv_fields(record), build_field_map)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
