"""Readers for relational database tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tidewire.sources.schemas import identifier, validate_qualified_name


class Database(ABC):
    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read all rows of the table ``name``."""


@dataclass(frozen=True)
class JdbcDatabase(Database):
    """A database read over JDBC.

    Each entry in ``predicates`` defines one partition, so every row must match exactly one predicate.
    """

    spark: SparkSession
    url: str
    predicates: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name):
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url,
            validate_qualified_name(name),
            predicates=list(self.predicates),
            properties=properties,
        )


@dataclass(frozen=True)
class ExportedDatabase(Database):
    """A database exported to a directory with one ``<table>.parquet`` per table."""

    spark: SparkSession
    path: str

    def table(self, name):
        return self.spark.read.parquet(
            f"{self.path}/{validate_qualified_name(name)}.parquet"
        )


def hex_key_ranges(key_col: str, num_ranges: int) -> list[str]:
    """Build ``num_ranges`` predicates that evenly partition random hex keys and can use an index on ``key_col``.

    The first and last ranges are unbounded, and the first includes nulls, so null and non-hex keys are also read.
    """
    if not 1 <= num_ranges <= 0x10000:
        raise ValueError("The number of ranges must be between 1 and 65536")
    key_col = identifier(key_col)
    bounds = [
        f"'{index * 0x10000 // num_ranges:04x}'" for index in range(1, num_ranges)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key_col} >= {lower} AND {key_col} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"{key_col} < {bounds[0]} OR {key_col} IS NULL",
        *inner_predicates,
        f"{key_col} >= {bounds[-1]}",
    ]
