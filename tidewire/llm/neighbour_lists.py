"""Lossless vector encoding and top-k neighbour lists for graph construction and search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, lit, xxhash64
from pyspark.sql.types import FloatType

from tidewire.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    text_bytes,
)
from tidewire.llm.frames import Columns, add_columns, map_groups
from tidewire.llm.vectors import padded
from tidewire.operators.keys import top_per_key

# Lists are sorted by descending score. `fresh` flags the entries added by the latest update. Once a list is full,
# `floor` is the score that a candidate must exceed.
NEIGHBOUR_LIST_SCHEMA = "owner long, code binary, nodes array<long>, scores array<double>, fresh array<boolean>, floor double"
CANDIDATE_SCHEMA = "owner long, nodes array<long>, scores array<double>"


def infer_code_dtype(dimensions: int, *dfs: DataFrame) -> np.dtype:
    """Return a dtype that stores every input's ``embedding`` losslessly, as rounding would misrank near-duplicates."""
    all_float32 = all(
        df.schema["embedding"].dataType.elementType == FloatType() for df in dfs
    )
    return np.dtype(("<f4" if all_float32 else "<f8", (dimensions,)))


def init_neighbour_lists(vectors: DataFrame, code_dtype: np.dtype) -> DataFrame:
    """Create an empty neighbour list per ``owner``, with the bytes of its padded ``embedding`` in ``code``."""
    (dimensions,) = code_dtype.shape

    def encode(embeddings: pa.Array) -> Columns:
        matrix = padded(
            embeddings, max(dimensions, pc.max(embeddings.value_lengths()).as_py())
        )
        codes = matrix[:, :dimensions].astype(code_dtype.base)
        return [
            to_binary_array(
                codes.ravel().view(np.uint8),
                code_dtype.itemsize * np.arange(len(codes) + 1),
            )
        ]

    encoded_df = add_columns(vectors, encode, "code binary", col("embedding"))
    array_types = {
        "nodes": "array<long>",
        "scores": "array<double>",
        "fresh": "array<boolean>",
    }
    empty_arrays = (
        array().cast(data_type).alias(name) for name, data_type in array_types.items()
    )
    return encoded_df.select(
        "owner", "code", *empty_arrays, lit(float("-inf")).alias("floor")
    )


def decode(codes: pa.Array, code_dtype: np.dtype) -> np.ndarray:
    """Decode ``codes`` into float64 vectors. An owner's score for a node is the inner product of their vectors."""
    return (
        text_bytes(codes)[0]
        .view(code_dtype.base)
        .reshape(-1, *code_dtype.shape)
        .astype(np.float64)
    )


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, k: int, max_offers: int
) -> DataFrame:
    """Merge candidates into each neighbour list, keeping the top ``k`` distinct nodes by score.

    A hub node can receive candidates from every partition. To limit skew, its best ``max_offers`` candidate rows
    are selected before the shuffle.
    """
    combined_df = neighbour_lists.drop("fresh", "floor").unionByName(
        candidates, allowMissingColumns=True
    )
    order = [col("code").isNull(), array_max("scores").desc(), xxhash64("nodes")]

    def merge(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Iterator[Columns]:
        (nodes, offsets), (scores, _) = flatten_lists(batch["nodes"]), flatten_lists(
            batch["scores"]
        )
        top_k = []
        for start, end in zip(offsets[group_offsets[:-1]], offsets[group_offsets[1:]]):
            unique_indices = start + np.unique(nodes[start:end], return_index=True)[1]
            top_k.append(
                unique_indices[np.argsort(-scores[unique_indices], kind="stable")[:k]]
            )
        thresholds = np.array(
            [scores[indices[-1]] if len(indices) == k else -np.inf for indices in top_k]
        )
        lengths, top_k = np.array([len(indices) for indices in top_k]), np.concatenate(
            top_k
        )
        is_new = top_k >= np.repeat(offsets[group_offsets[:-1] + 1], lengths)
        arrays = (
            to_list_array(values, lengths_to_offsets(lengths))
            for values in (nodes[top_k], scores[top_k], is_new)
        )
        yield batch["owner"].take(group_offsets[:-1]), batch["code"].take(
            group_offsets[:-1]
        ), *arrays, thresholds

    return map_groups(
        top_per_key(combined_df, ["owner"], order, 1 + max_offers),
        ["owner"],
        merge,
        NEIGHBOUR_LIST_SCHEMA,
        order,
    )
