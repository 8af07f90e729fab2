"""All edges of the Jaccard join, as pairs of distinct texts or as a count per document.

Blocking is the same as in ``jaccard_join``. A block too large for one index is sharded, and each pair of shards (a
tile) is searched separately. Texts that share several blocks are compared only in the first, to avoid duplicate edges.
Identical texts add no cost, but a cluster of n distinct near-duplicates has O(n^2) edges, and each must be verified.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tidewire.llm.arrays import flatten_lists, segment_ids
from tidewire.llm.divide_skip import InvertedIndex
from tidewire.llm.frames import Columns, map_groups, temp_column_name, stored
from tidewire.llm.jaccard_join import (
    JaccardJoin,
    NodeTables,
    assign_blocks,
    required_index_count,
    prepare_nodes,
    text_digest,
)
from tidewire.workspace import materialize

_TILE_KEYS = ["block", "low", "high"]


@stored
def similar_pairs(documents: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return ``doc_id``, ``other_id``, ``overlap`` and ``similarity`` for each matching pair of distinct texts.

    A text is identified by the smallest id among its rows, or null if they have none. The smaller id of a pair comes
    first. Null texts and texts without words are excluded. Other columns are ignored.
    """

    def build_pairs(
        tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, overlaps: np.ndarray
    ) -> Columns:
        ids = tile["doc_id"]
        sizes = tile["size"].to_numpy()
        return (
            ids.take(a),
            ids.take(b),
            overlaps,
            overlaps / (sizes[a] + sizes[b] - overlaps),
        )

    schema = "doc_id long, other_id long, overlap long, similarity double"
    return _search_tiles(prepare_nodes(documents, join), join, build_pairs, schema)


def count_links(documents: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Add or replace ``n_links``, the number of other rows that each row matches, without shuffling any pairs.

    Rows with identical text, including duplicate rows, match each other unless the text is null or has no words.
    Ids are ignored, and other columns pass through.
    """
    key_col = temp_column_name()
    digest_col = temp_column_name()
    count_col = temp_column_name()
    counts = _count_edges_by_digest(documents, join).toDF(digest_col, count_col)
    joined = documents.withColumn(key_col, text_digest()).join(
        counts, col(key_col) == col(digest_col), "left"
    )
    return joined.withColumn("n_links", zeroifnull(count_col)).drop(
        key_col, digest_col, count_col
    )


@stored
def _count_edges_by_digest(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    def count_edges(
        tile: pa.RecordBatch, a: np.ndarray, b: np.ndarray, _: np.ndarray
    ) -> Columns:
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        return tile["node"].to_numpy()[degrees > 0], degrees[degrees > 0]

    nodes = prepare_nodes(documents, join)
    partial_counts = _search_tiles(nodes, join, count_edges, "node long, links long")
    with_counts = nodes.texts.join(
        partial_counts.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    with_words = with_counts.join(
        nodes.screened.where(col("size") > 0), "node", "left_semi"
    )
    return with_words.select(
        "digest", (zeroifnull("links") + col("copies") - 1).alias("n_links")
    )


def _search_tiles(
    nodes: NodeTables, join: JaccardJoin, output_fn: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``output_fn`` to each tile and its edges, given as the row indices of both endpoints and the overlaps."""

    def search(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        tiles = (batch[start:end] for start, end in pairwise(offsets))
        return (
            output_fn(tile, *_find_tile_edges(tile, join.percent)) for tile in tiles
        )

    sets = materialize(
        nodes.sets.join(nodes.texts.select("node", "doc_id", "copies"), "node")
    )
    partitioned = (
        _assign_tiles(nodes.sets, join).join(sets, "node").repartition(*_TILE_KEYS)
    )
    return map_groups(
        partitioned,
        _TILE_KEYS,
        search,
        schema,
        order=[asc_nulls_last("doc_id"), "node"],
    )


def _assign_tiles(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Replicate each ``node``, with its ``earlier`` blocks, to all tiles whose ``low`` or ``high`` is its ``shard``."""
    members = materialize(assign_blocks(sets, join))
    blocks = members.groupBy("block").agg(
        count("*").alias("n"), required_index_count(join).alias("shards")
    )
    members = members.join(materialize(blocks.where(col("n") > 1)), "block")
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shard = pmod(xxhash64("node"), "shards")
    prior_blocks = collect_list("block").over(preceding_window)
    assignments = members.withColumns({"shard": shard, "earlier": prior_blocks})
    assignments = assignments.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    assignments = assignments.withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    return assignments.select(*_TILE_KEYS, "shard", "node", "earlier")


def _find_tile_edges(tile: pa.RecordBatch, percent: int) -> Iterator[np.ndarray]:
    """Find a tile's edges, skipping pairs that share an earlier block and, in a two-shard tile, same-shard pairs."""
    index = InvertedIndex(flatten_lists(tile["shingles"])[0], tile["size"].to_numpy())
    shards = tile["shard"].to_numpy()
    is_single_shard = tile["low"][0] == tile["high"][0]
    prior_blocks, offsets = flatten_lists(tile["earlier"])
    row_indices = segment_ids(np.diff(offsets))
    edges = []
    for row in range(len(tile)):
        candidate_mask = (shards != shards[row]) | is_single_shard
        candidate_mask[
            row_indices[
                np.isin(prior_blocks, prior_blocks[offsets[row] : offsets[row + 1]])
            ]
        ] = False
        matches, overlaps = index.similar(row, percent, candidate_mask)
        edges.append((np.full(len(matches), row), matches, overlaps))
    return map(np.concatenate, zip(*edges))
