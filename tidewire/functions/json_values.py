"""Strict JSON (RFC 8259) parsing on top of Spark's lenient parsers.

Both ``from_json`` and ``try_parse_json`` stop at the end of the first value, so ``true love`` would pass as
JSON. To detect trailing content, the text is parsed as the first element of an array whose second element
is a sentinel, the hash of the text. The parser reaches the sentinel only if the text is exactly one value.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidewire.functions.binding import bind
from tidewire.functions.times import EXACT_TIME_OPTIONS

_SENTINEL_FIELD = "_json_seal"
_CORRUPT_RECORD_COLUMN = "_json_flawed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches what ``from_json`` produces when it coerces a non-string value into a string field.
_AMBIGUOUS_STRING_PATTERN = r'\A(?:[\[{]|(?:true|false|[-+.0-9eE]++|"-?Infinity")\z)'

# Matches from the end of the previous match through the next number, skipping string literals and other content.
# Each number is then wrapped in the markers below.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'
_OPENS = "<number 5f0c9e7ab1d24683>"
_CLOSES = "</number 5f0c9e7ab1d24683>"

# Maps the first character of a value to its JSON type name.
_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# Maps the prefix of a Spark type name to its JSON type name. Any other type is a number.
_JSON_TYPES = {
    "STRI": "string",
    "OBJE": "object",
    "ARRA": "array",
    "BOOL": "boolean",
    "VOID": "null",
}


def encode_json(*fields: Column | str) -> Column:
    """Serialize ``fields`` as single-line JSON, preserving nulls and microsecond precision."""
    return to_json(struct(*fields), {"ignoreNullFields": "false", **EXACT_TIME_OPTIONS})


def parse_json_value(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    sentinel = xxhash64(text)
    return bind(
        try_parse_json(_concat_strings("[", text, ",", sentinel, "]")),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return _type_name(substring(schema_of_variant(value), 1, 4), _JSON_TYPES)


def type_of_json(text: Column) -> Column:
    """Return the JSON type of ``text``, which must be a single JSON value with no leading characters."""
    return _type_name(substring(text, 1, 1), _TYPES_BY_FIRST_CHAR)


def get_json_string(value: Column, path: str) -> Column:
    """Return the variant's value at ``path`` if it is a string, otherwise null."""
    extracted = try_variant_get(value, path, "variant")
    return when(schema_of_variant(extracted) == "STRING", extracted.cast("string"))


def leading_object(text: Column, schema: StructType) -> Column:
    """Parse the complete JSON object at the start of ``text``, or return null if there is none.

    This is the lenient parser used for ingestion. Type mismatches become null, except that string fields,
    including nested ones, accept the JSON text of any value. Number literals in that text are preserved verbatim.
    """

    def extract_fields(parsed: Column) -> Column:
        selected = struct(*(parsed[name].alias(name) for name in schema.names))
        # Spark rounds numbers when coercing them to strings, so reparse those rare rows with the numbers quoted.
        quoted = from_json(
            regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_OPENS}$2{_CLOSES}"'),
            schema,
            _STRICT_JSON_OPTIONS,
        )
        restored = bind(
            quoted, lambda marked: _restore_number_literals(parsed, marked, schema)
        )
        return when(
            _is_well_formed(parsed, text),
            when(_has_ambiguous_strings(parsed, schema), restored).otherwise(selected),
        )

    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    return bind(from_json(text, parse_schema, _STRICT_JSON_OPTIONS), extract_fields)


def exact_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a struct, returning null unless it is exactly one JSON object.

    A field is null unless its value has the declared type. ``schema`` may nest strings, integers and structs.
    """
    sentinel = xxhash64(text)
    element_schema = StructType([*schema, StructField(_SENTINEL_FIELD, LongType())])
    wrapper_schema = (
        StructType()
        .add("pair", ArrayType(element_schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        has_sentinel = get(parsed["pair"], 1)[_SENTINEL_FIELD] == sentinel
        return when(
            has_sentinel & _is_well_formed(parsed, text),
            _null_mistyped_strings(get(parsed["pair"], 0), schema, text, "$"),
        )

    wrapped_text = _concat_strings(
        '{"pair":[', text, f',{{"{_SENTINEL_FIELD}":', sentinel, "}]}"
    )
    return bind(from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap)


def _is_well_formed(parsed: Column, text: Column) -> Column:
    """Check that the JSON syntax is valid.

    ``from_json`` flags both type mismatches and some syntax errors as corrupt; a second parse distinguishes them.
    """
    return parsed[_CORRUPT_RECORD_COLUMN].isNull() | try_parse_json(text).isNotNull()


def _has_ambiguous_strings(value: Column, data_type: DataType) -> Column:
    """Check whether any string in ``value`` may have been coerced from another JSON type."""
    if isinstance(data_type, StructType):
        return reduce(
            operator.or_,
            (
                _has_ambiguous_strings(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _has_ambiguous_strings(element, data_type.elementType),
        )
    return (
        value.rlike(_AMBIGUOUS_STRING_PATTERN)
        if isinstance(data_type, StringType)
        else lit(False)
    )


def _restore_number_literals(
    value: Column, marked: Column, data_type: DataType
) -> Column:
    """Replace the strings in ``value`` with those from ``marked``, which was parsed with its numbers quoted."""
    if isinstance(data_type, StructType):
        fields = (
            _restore_number_literals(
                value[field.name], marked[field.name], field.dataType
            ).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element, index: _restore_number_literals(
                element, get(marked, index), data_type.elementType
            ),
        )
    return (
        regexp_replace(marked, f'"?{_OPENS}|{_CLOSES}"?', "")
        if isinstance(data_type, StringType)
        else value
    )


def _type_name(prefix: Column, names: dict[str, str]) -> Column:
    type_name = try_element_at(
        create_map(*(lit(name) for pair in names.items() for name in pair)), prefix
    )
    return when(prefix.isNotNull(), coalesce(type_name, lit("number")))


def _null_mistyped_strings(
    fields: Column, schema: StructType, text: Column, path: str
) -> Column:
    """Null out string fields coerced from another type. Only the rare ambiguous values need a second parse."""
    validated_fields = []
    for field in schema:
        value = fields[field.name]
        field_path = f'{path}["{field.name}"]'
        if isinstance(field.dataType, StructType):
            value = _null_mistyped_strings(value, field.dataType, text, field_path)
        elif isinstance(field.dataType, StringType):
            reparsed = get_json_string(try_parse_json(text), field_path)
            value = when(value.rlike(_AMBIGUOUS_STRING_PATTERN), reparsed).otherwise(
                value
            )
        validated_fields.append(value.alias(field.name))
    return when(fields.isNotNull(), struct(*validated_fields))


def _concat_strings(*parts: Column | str) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))
