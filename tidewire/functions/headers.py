"""Build and read record headers, which carry a message's source metadata without changing its key or value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, try_element_at


def make_headers(*columns: str) -> Column:
    """Build a ``headers`` column with one header per input column, holding its name and its value as text."""
    return array(
        *(
            struct(
                lit(name).alias("header_key"),
                col(name).cast("string").cast("binary").alias("header_value"),
            )
            for name in columns
        )
    ).alias("headers")


def header_value(name: str, data_type: str = "string") -> Column:
    """Extract the value of the last header with key ``name`` from the ``headers`` column, aliased to ``name``."""
    matches = F.filter("headers", lambda header: header["header_key"] == name)
    return (
        try_element_at(matches, lit(-1))["header_value"]
        .cast("string")
        .try_cast(data_type)
        .alias(name)
    )
