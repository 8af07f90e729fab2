"""Bare Avro values, without container or prefix, for records of strings, ints and longs.

Such a record is a row of zigzag varints and UTF-8 bytes, so plain expressions do and the optional Avro package is
not needed. Unlike ``from_avro``, the decoder also notices bytes that are left over.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewire.functions.binding import bind
from tidewire.functions.text import utf8_text
from tidewire.sources.schemas import identifier

_AVRO_TYPES = {StringType(): "string", IntegerType(): "int", LongType(): "long"}

# In hex: up to nine bytes of seven bits each, or nine and then the 64th bit.
_VARINT_PATTERN = r"\A(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"
_MAX_VARINT_BYTES = 10


def record_name(topic: str) -> str:
    """A legal Avro name for a topic's records: ``my-topic`` gives ``my_topic`` and ``9x`` gives ``_9x``."""
    parts = re.sub(r"[^A-Za-z0-9_.]", "_", topic).strip("_").split(".")
    return ".".join(re.sub(r"\A(?=\d)", "_", part) for part in parts if part) or "_"


def avro_schema(topic: str, fields: Sequence[Mapping]) -> dict:
    """The Avro schema that readers of a topic of records with these fields need."""
    return {"type": "record", "name": record_name(topic), "fields": list(fields)}


def encode_fields(
    fields: Sequence[Mapping],
    strings: Mapping[str, Column],
    integers: Mapping[str, Column],
) -> Column:
    """Values that aren't null as Avro bytes, laid out by a field list. Its other fields are null.

    A type is int, long or string, alone or in a union with null. A list that can't hold the values is refused.
    """
    if not (
        isinstance(fields, Sequence)
        and all(isinstance(field, Mapping) for field in fields)
    ):
        raise ValueError(
            "A field list must be a list of objects with a name and a type"
        )
    names = [identifier(field.get("name")) for field in fields]
    if len(set(names)) < len(names) or not {*strings, *integers} <= set(names):
        raise ValueError(
            f"A field list needs {' and '.join([*integers, *strings])}, and no name twice"
        )

    parts = []
    for name, field in zip(names, fields):
        is_union = isinstance(field.get("type"), list)
        branches = (
            ["null" if kind is None else kind for kind in field["type"]]
            if is_union
            else [field.get("type")]
        )
        kind, *others = [kind for kind in branches if kind != "null"] or [None]
        fitting = (
            ["string"]
            if name in strings
            else ["int", "long"] if name in integers else list(_AVRO_TYPES.values())
        )
        chosen = kind if name in {*strings, *integers} else "null"
        if others or len(branches) > 2 or kind not in fitting or chosen not in branches:
            raise ValueError(
                f"Field {name!r} can't hold its values as {field.get('type')!r}"
            )
        if is_union:
            parts.append(lit(bytes([2 * branches.index(chosen)])))
        if name in strings:
            parts += [
                _encode_varint(octet_length(strings[name])),
                strings[name].cast("binary"),
            ]
        elif name in integers:
            parts.append(_encode_varint(integers[name].cast(kind)))
    return concat(*parts)


def decode_avro(payload: Column, schema: StructType) -> Column:
    """A struct of the fields if ``payload`` is exactly one such record, else null."""

    def read_on(position: Column, values: list[Column]) -> Column:
        if len(values) == len(schema):
            return when(position == length(payload), struct(*values).cast(schema))
        field = schema[len(values)]

        def with_varint(varint: Column) -> Column:
            number = varint["number"]
            end = position + varint["bytes"]
            if _avro_type(field) == "string":
                text = utf8_text(substr(payload, end + 1, number))
                return when(
                    number.between(0, length(payload) - end),
                    read_on(end + number, [*values, text]),
                )
            fitting = number.try_cast(field.dataType)
            return when(fitting.isNotNull(), read_on(end, [*values, fitting]))

        return bind(_decode_varint(payload, position), with_varint)

    return read_on(lit(0), [])


def _avro_type(field: StructField) -> str:
    if field.dataType not in _AVRO_TYPES:
        raise ValueError(
            f"Field {field.name!r} is {field.dataType.simpleString()}; expected string, int or bigint"
        )
    return _AVRO_TYPES[field.dataType]


def _encode_varint(number: Column) -> Column:
    def encode(zigzag: Column) -> Column:
        digits = lit("01")
        for index in reversed(range(_MAX_VARINT_BYTES - 1)):
            rest = shiftrightunsigned(zigzag, 7 * index)
            continued = concat(F.hex(rest.bitwiseAND(0x7F) + 0x80), digits)
            digits = when(rest.between(0, 0x7F), lpad(F.hex(rest), 2, "0")).otherwise(
                continued
            )
        return unhex(digits)

    wide = number.cast("bigint")
    return bind(shiftleft(wide, 1).bitwiseXOR(shiftright(wide, 63)), encode)


def _decode_varint(payload: Column, position: Column) -> Column:
    """The ``number`` that starts after ``position`` bytes and how many ``bytes`` it takes; null if it is cut off."""

    def decode(digits: Column) -> Column:
        def shift_in(bits: Column, index: Column) -> Column:
            byte = conv(substr(digits, 2 * index - 1, lit(2)), 16, 10).cast("bigint")
            return shiftleft(bits, 7).bitwiseOR(byte.bitwiseAND(0x7F))

        def unzigzag(bits: Column) -> Column:
            return shiftrightunsigned(bits, 1).bitwiseXOR(-bits.bitwiseAND(1))

        size = shiftright(length(digits), 1)
        number = aggregate(
            sequence(size, lit(1)), lit(0).cast("bigint"), shift_in, unzigzag
        )
        return when(size > 0, struct(number.alias("number"), size.alias("bytes")))

    return bind(
        regexp_extract(
            F.hex(substr(payload, position + 1, lit(_MAX_VARINT_BYTES))),
            _VARINT_PATTERN,
            0,
        ),
        decode,
    )
