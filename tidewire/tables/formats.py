"""File formats configured for lossless write/read round trips."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import base64, col, from_json, to_json, unbase64
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from tidewire.functions.json_values import encode_json
from tidewire.functions.times import EXACT_TIME_OPTIONS


@dataclass(frozen=True)
class FileFormat:
    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def storable(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to column types that the format supports."""
        return df

    def configure(self, writer):
        """Configure a batch or streaming writer for the output of ``storable``."""
        return writer.format(self.source).options(**self.write_options)

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | None,
        **options,
    ) -> DataFrame:
        """Read the files into their original ``schema``, reversing any conversion made by ``storable``."""
        return spark.read.load(
            path, self.source, schema, **self.read_options, **options
        )


class _CsvFormat(FileFormat):
    """CSV format that encodes binary columns as base64 and nested columns as JSON."""

    def storable(self, df):
        def encode_column(column: StructField) -> Column:
            if isinstance(column.dataType, BinaryType):
                return base64(column.name)
            return (
                col(column.name)
                if _is_csv_compatible(column)
                else to_json(column.name, EXACT_TIME_OPTIONS)
            )

        return df.select(
            [encode_column(column).alias(column.name) for column in df.schema]
        )

    def read(self, spark, path, schema, **options):
        def decode_column(column: StructField) -> Column:
            if isinstance(column.dataType, BinaryType):
                return unbase64(column.name)
            if _is_csv_compatible(column):
                return col(column.name)
            return from_json(column.name, column.dataType, EXACT_TIME_OPTIONS)

        csv_fields = [
            (
                column
                if _is_csv_compatible(column)
                else StructField(column.name, StringType())
            )
            for column in schema
        ]
        encoded_df = super().read(spark, path, StructType(csv_fields), **options)
        return encoded_df.select(
            [decode_column(column).alias(column.name) for column in schema]
        )


class _JsonLinesFormat(FileFormat):
    """Text format that stores each row as one line of JSON."""

    def storable(self, df):
        return df.select(encode_json("*").alias("value"))

    def read(self, spark, path, schema, **options):
        lines_df = super().read(spark, path, None, **options)
        return lines_df.select(
            from_json("value", schema, EXACT_TIME_OPTIONS).alias("row")
        ).select("row.*")


def _is_csv_compatible(column: StructField) -> bool:
    return isinstance(column.dataType, AtomicType) and not isinstance(
        column.dataType, BinaryType
    )


# RFC 4180: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    **EXACT_TIME_OPTIONS,
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Set nullValue to a sentinel that never occurs in the data; otherwise the reader also parses "" as null.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}

FORMATS = {
    "parquet": FileFormat("parquet", {"compression": "zstd"}),
    # Spark ships this class, but only the optional Avro package registers its short name.
    "avro": FileFormat("org.apache.spark.sql.avro.AvroFileFormat"),
    "json": FileFormat(
        "json", {**EXACT_TIME_OPTIONS, "ignoreNullFields": "false"}, EXACT_TIME_OPTIONS
    ),
    "csv": _CsvFormat("csv", _CSV_OPTIONS, _CSV_READ_OPTIONS),
    "text": _JsonLinesFormat("text"),
}


def file_format(name: str) -> FileFormat:
    """Look up a file format by case-insensitive name."""
    if name.lower() not in FORMATS:
        raise ValueError(
            f"Unknown format {name!r}; expected one of {', '.join(FORMATS)}"
        )
    return FORMATS[name.lower()]
