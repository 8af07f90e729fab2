"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is indexed in one cell and probes its nearest cells. Consecutive cell ids are grouped into a
range (the ``slab`` column), so probes within that range share one shuffled copy of the vector. Large slabs are
split into tiles of bounded size. Each tile verifies cosine similarities and returns link counts and a spanning
forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidewire.llm.arrays import (
    find_roots,
    to_list_array,
    flatten_lists,
    segment_ids,
    run_offsets,
)
from tidewire.llm.components import connected_components
from tidewire.llm.frames import Columns, add_columns, ceil_div, map_groups, stored
from tidewire.llm.multi_index import MultiIndex
from tidewire.llm.vectors import normalize_vectors, is_valid_vector
from tidewire.workspace import broadcast_if_small, empty, materialize

_TILE_RESULT_SCHEMA = "node long, root long, links long"
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class CosineSearch:
    """Configuration for the cosine similarity search.

    Vectors are linked if their cosine similarity is at least ``threshold``. ``recall`` is the target recall for
    pairs exactly at the threshold; recall is higher for more similar pairs.

    Codebooks are fitted on at most ``sample_rows`` vectors and sized so that the largest label has about
    ``cell_rows`` vectors per cell, up to ``max_codewords`` each. A tile holds about ``tile_rows`` indexed vectors.
    """

    threshold: float = 0.93
    recall: float = 0.995
    sample_rows: int = 20_000
    cell_rows: int = 8
    max_codewords: int = 1024
    tile_rows: int = 1024
    seed: int = 0


@stored
def link_near_duplicates(
    embeddings: DataFrame, config: CosineSearch = CosineSearch()
) -> DataFrame:
    """Link rows that have the same ``label`` and whose ``embedding`` vectors meet the cosine similarity threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of linked rows), ``component_id`` (smallest
    id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). Similarities are
    verified in double precision. A row has no links if its label is null or its vector is null, empty, zero, or has
    a null or non-finite element. Shorter vectors are zero-padded. Duplicate rows link to each other, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    is_valid = col("label").isNotNull() & is_valid_vector(col("embedding"))
    content_hash = when(
        is_valid, unhex(md5(to_json(struct("label", "embedding"))))
    ).alias("content")
    hashed = materialize(
        embeddings.select(
            "vec_id", content_hash, xxhash64("label").alias("label"), "embedding"
        )
    )
    nodes = hashed.dropna(subset="content").groupBy("content", "label", "embedding")
    nodes = nodes.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    tile_results = materialize(_search_tiles(nodes, config))
    components = connected_components(
        tile_results.select("node", "root").toDF("a", "b")
    )
    nodes = nodes.join(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    component = coalesce("component", "node").alias("component")
    nodes = materialize(
        nodes.join(components, "node", "left").select(
            "content", "first_id", n_links, component
        )
    )
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )

    valid_rows = hashed.join(nodes.join(component_ids, "component"), "content").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = hashed.where(col("content").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _search_tiles(nodes: DataFrame, config: CosineSearch) -> DataFrame:
    """Return one row per tile and linked ``node``, with its linked row count (``links``) and tile-local ``root``."""
    label_stats = nodes.groupBy("label").agg(
        count("*").alias("n"), F.max(size("embedding")).alias("dimensions")
    )
    max_label_count, dimensions = label_stats.agg(
        F.max("n"), greatest(F.max("dimensions"), lit(2))
    ).first()
    if max_label_count is None:
        return empty(nodes.sparkSession, _TILE_RESULT_SCHEMA)

    sample = (
        nodes.orderBy("content")
        .limit(config.sample_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample, _ = normalize_vectors(sample.combine_chunks(), dimensions)
    rng = np.random.default_rng(config.seed)
    num_codewords = min(
        math.ceil(math.sqrt(max_label_count / config.cell_rows)), config.max_codewords
    )
    index = MultiIndex.fit(sample, num_codewords, rng)
    num_probes = index.cells_for_recall(sample, config.threshold, config.recall, rng)

    def assign_cells(vectors: pa.Array) -> Columns:
        unit_vectors, _ = normalize_vectors(vectors, dimensions)
        chunks = np.array_split(
            unit_vectors, len(unit_vectors) * num_codewords // _COSINE_BATCH_SIZE + 1
        )
        cells = np.concatenate(
            [index.nearest_cells(chunk, num_probes) for chunk in chunks], dtype=np.int32
        )
        return [to_list_array(cells.ravel(), num_probes * np.arange(len(cells) + 1))]

    def verify_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        return (
            _verify_tile(batch[start:end], dimensions, config.threshold)
            for start, end in pairwise(offsets)
        )

    projected = nodes.select(
        "node", "label", "copies", xxhash64("content").alias("turn"), "embedding"
    )
    node_cells = materialize(
        add_columns(projected, assign_cells, "cells array<int>", col("embedding"))
    )
    cells_per_slab = max(config.tile_rows * num_codewords**2 // max_label_count, 1)
    keys = ["label", "slab", "tile"]
    return map_groups(
        _assign_tiles(node_cells, cells_per_slab, config.tile_rows).repartition(*keys),
        keys,
        verify_tiles,
        _TILE_RESULT_SCHEMA,
    )


def _assign_tiles(
    node_cells: DataFrame, cells_per_slab: int, tile_rows: int
) -> DataFrame:
    """Replicate nodes across tiles so that each query row shares exactly one tile with each indexed row in its slab.

    Each node is an indexed row (``resident``) in its nearest cell and a query row in all of its ``cells``.
    """

    def cell_to_slab(cell: Column) -> Column:
        return floor(cell / cells_per_slab)

    def assignment_struct(slab: Column, is_indexed: bool, cells: Column) -> Column:
        return struct(
            slab.alias("slab"), lit(is_indexed).alias("resident"), cells.alias("cells")
        )

    cells = col("cells")
    slabs = array_distinct(transform(cells, cell_to_slab))
    probes = transform(
        slabs,
        lambda slab: assignment_struct(
            slab, False, F.filter(cells, lambda cell: cell_to_slab(cell) == slab)
        ),
    )
    index_entry = assignment_struct(cell_to_slab(cells[0]), True, F.slice(cells, 1, 1))
    assignments = node_cells.select(
        "node",
        "label",
        "copies",
        "turn",
        "embedding",
        inline(array_append(probes, index_entry)),
    )

    is_indexed = col("resident")
    grid_shapes = assignments.groupBy("label", "slab").agg(
        ceil_div(count_if(is_indexed), tile_rows).alias("across"),
        ceil_div(count_if(~is_indexed), 4 * tile_rows).alias("down"),
    )
    grid_cols = col("across")
    grid_rows = col("down")
    salt = xxhash64("node")
    column_tiles = sequence(pmod(salt, grid_cols), grid_cols * grid_rows - 1, grid_cols)
    row_tiles = sequence(
        pmod(salt, grid_rows) * grid_cols, (pmod(salt, grid_rows) + 1) * grid_cols - 1
    )
    joined = assignments.join(
        broadcast_if_small(grid_shapes.where(grid_cols > 0)), ["label", "slab"]
    )
    return joined.withColumn(
        "tile", explode(when(is_indexed, column_tiles).otherwise(row_tiles))
    ).drop("across", "down")


def _verify_tile(tile: pa.RecordBatch, dimensions: int, threshold: float) -> Columns:
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for query_rows, indexed_rows in _find_similar_pairs(tile, dimensions, threshold):
        a = node_indices[query_rows]
        b = node_indices[indexed_rows]
        np.add.at(link_counts, a, copies[indexed_rows])
        np.add.at(link_counts, b, copies[query_rows])
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            roots = find_roots(roots)
    return (
        nodes[link_counts > 0],
        nodes[roots][link_counts > 0],
        link_counts[link_counts > 0],
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, dimensions: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, indexed) row indices with a cosine similarity of at least ``threshold``.

    To avoid double counting, a pair is emitted only if the query row sorts first by (``turn``, ``node``).
    """
    unit_vectors, _ = normalize_vectors(tile["embedding"], dimensions)
    sort_keys = tile["turn"].to_numpy()
    node_ids = tile["node"].to_numpy()
    cells, offsets = flatten_lists(tile["cells"])
    order = np.argsort(cells)
    rows = segment_ids(np.diff(offsets))[order]
    is_indexed = tile["resident"].to_numpy(zero_copy_only=False)[rows]
    for start, end in pairwise(run_offsets(cells[order])):
        indexed_rows, query_rows = (
            rows[start:end][is_indexed[start:end]],
            rows[start:end][~is_indexed[start:end]],
        )
        if not len(indexed_rows):
            continue
        batch_size = max(_COSINE_BATCH_SIZE // len(indexed_rows), 1)
        for query_batch in (
            query_rows[i : i + batch_size]
            for i in range(0, len(query_rows), batch_size)
        ):
            a, b = np.nonzero(
                unit_vectors[query_batch] @ unit_vectors[indexed_rows].T >= threshold
            )
            a, b = query_batch[a], indexed_rows[b]
            is_ordered = np.where(
                sort_keys[a] == sort_keys[b],
                node_ids[a] < node_ids[b],
                sort_keys[a] < sort_keys[b],
            )
            if is_ordered.any():
                yield a[is_ordered], b[is_ordered]
