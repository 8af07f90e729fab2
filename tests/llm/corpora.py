"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block component count copies digest draw fingerprint id key known label leads n node offset owner part place "
    "pool rank row rows shard shards size spans stretch target threshold variant weight"
).split()


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = TEXT_SCHEMA,
    num_partitions: int = 3,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMNS, *extra_cols)
            if name not in df.columns
        }
    )


def words(seed: int, num_words: int, alphabet: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(words(seed, num_words, alphabet))


def expected_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
