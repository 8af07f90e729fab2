"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour too. Each pass uses a join to collect every node's neighbourhood:
its neighbours plus a sample of its reverse neighbours. The members are then compared pairwise to generate candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tidewire.llm.arrays import to_binary_array, to_list_array, run_offsets, text_bytes
from tidewire.llm.frames import Columns, map_groups, stored
from tidewire.llm.neighbour_lists import (
    CANDIDATE_SCHEMA,
    merge_candidates,
    decode,
    init_neighbour_lists,
)
from tidewire.operators.keys import top_per_key
from tidewire.workspace import materialize

_RANDOM_NEIGHBOURHOODS = 2
_RANDOM_NEIGHBOURHOOD_SIZE = 256


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. A node keeps ``degree`` neighbours and gets its top ``offer_size`` per neighbourhood.

    Iteration stops when the fraction of edges replaced in a pass falls below ``settled``, or after ``max_passes``.
    """

    degree: int = 40
    offer_size: int = 6
    settled: float = 0.3
    max_passes: int = 20
    seed: int = 0


@stored
def build_graph(
    vectors: DataFrame,
    code_dtype: np.dtype,
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Build an inner-product graph with each node's neighbourhood in ``nodes`` and their vectors in ``codes``.

    Expects a unique ``node`` and a valid ``embedding`` in each row. A neighbourhood includes the node itself.
    Storing the codes inline means that a search needs only one join per step.
    """
    lists_df = materialize(
        init_neighbour_lists(vectors.withColumnRenamed("node", "owner"), code_dtype)
    )
    num_nodes = lists_df.count()
    replicated_df = lists_df.withColumn(
        "deal", explode(sequence(lit(1), lit(_RANDOM_NEIGHBOURHOODS)))
    )
    bucket = pmod(
        xxhash64(lit(config.seed), "deal", "owner"),
        lit(num_nodes // _RANDOM_NEIGHBOURHOOD_SIZE + 1),
    )
    neighbourhoods = replicated_df.select(
        xxhash64("deal", bucket).alias("hub"),
        "owner",
        lit(True).alias("fresh"),
        "code",
        "floor",
    )
    lists_df = materialize(
        _refine_neighbour_lists(
            lists_df, neighbourhoods, code_dtype, config.degree, config.degree
        )
    )

    for _ in range(config.max_passes if num_nodes >= _RANDOM_NEIGHBOURHOOD_SIZE else 0):
        lists_df = materialize(
            _refine_neighbour_lists(
                lists_df,
                _build_neighbourhoods(lists_df, config),
                code_dtype,
                config.degree,
                config.offer_size,
            )
        )
        num_replaced = lists_df.agg(F.sum(size(array_remove("fresh", False)))).first()[
            0
        ]
        if num_replaced < config.settled * num_nodes * config.degree:
            break

    def collect_members(
        batch: pa.RecordBatch, hub_offsets: np.ndarray
    ) -> Iterator[Columns]:
        codes, offsets = text_bytes(batch["code"])
        yield batch["hub"].take(hub_offsets[:-1]), to_list_array(
            batch["owner"], hub_offsets
        ), to_binary_array(codes, offsets[hub_offsets])

    self_edges = lists_df.select(
        col("owner").alias("hub"), "owner", lit(False).alias("fresh"), "code", "floor"
    )
    neighbourhoods = _build_neighbourhoods(lists_df, config).unionByName(self_edges)
    return _map_neighbourhoods(
        neighbourhoods, collect_members, "node long, nodes array<long>, codes binary"
    )


def _build_neighbourhoods(lists_df: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return a row per member (``owner``) of each ``hub``'s neighbourhood, capped at twice the degree per hub."""
    edges = lists_df.select("owner", inline(arrays_zip("nodes", "fresh"))).toDF(
        "hub", "owner", "fresh"
    )
    sample_order = [desc("fresh"), xxhash64(lit(config.seed), "hub", "owner")]
    reverse_edges = top_per_key(
        edges.toDF("owner", "hub", "fresh"), ["hub"], sample_order, config.degree
    ).drop("place")
    return edges.unionByName(reverse_edges).join(
        lists_df.select("owner", "code", "floor"), "owner"
    )


def _map_neighbourhoods(neighbourhoods: DataFrame, func, schema: str) -> DataFrame:
    def deduplicate_and_apply(
        batch: pa.RecordBatch, _: np.ndarray
    ) -> Iterator[Columns]:
        batch = batch.take(
            run_offsets(batch["hub"].to_numpy(), batch["owner"].to_numpy())[:-1]
        )
        return func(batch, run_offsets(batch["hub"].to_numpy()))

    return map_groups(
        neighbourhoods.repartition("hub"),
        ["hub"],
        deduplicate_and_apply,
        schema,
        ["owner", desc("fresh")],
    )


def _refine_neighbour_lists(
    lists_df: DataFrame,
    neighbourhoods: DataFrame,
    code_dtype: np.dtype,
    degree: int,
    num_candidates: int,
) -> DataFrame:
    def generate_candidates(
        batch: pa.RecordBatch, hub_offsets: np.ndarray
    ) -> Iterator[Columns]:
        vectors = decode(batch["code"], code_dtype)
        members = batch["owner"].to_numpy()
        thresholds = batch["floor"].to_numpy()
        is_old = ~batch["fresh"].to_numpy(zero_copy_only=False)
        scored_pairs = []
        for start, end in pairwise(hub_offsets):
            group = slice(start, end)
            scores = vectors[group] @ vectors[group].T
            # Skip pairs where both members were present in the previous pass, as they were already compared.
            scores[np.outer(is_old[group], is_old[group])] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            is_top_k = scores >= np.sort(scores)[:, [-min(num_candidates, end - start)]]
            owner_idx, candidate_idx = np.nonzero(
                is_top_k & (scores > thresholds[group, None])
            )
            scored_pairs.append(
                (
                    start + owner_idx,
                    start + candidate_idx,
                    scores[owner_idx, candidate_idx],
                )
            )
        owner_idx, candidate_idx, scores = map(np.concatenate, zip(*scored_pairs))
        offsets = run_offsets(owner_idx)
        yield members[owner_idx[offsets[:-1]]], to_list_array(
            members[candidate_idx], offsets
        ), to_list_array(scores, offsets)

    return merge_candidates(
        lists_df,
        _map_neighbourhoods(neighbourhoods, generate_candidates, CANDIDATE_SCHEMA),
        degree,
        max_offers=8 * degree,
    )
