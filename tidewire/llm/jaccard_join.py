"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into a single node.
2. Prune nodes that share too few shingles with the rest of the corpus to have a match.
3. Block the remaining nodes on their rarest shingles, so that every similar pair shares at least one block.
4. Build an inverted index per block and find the edges by T-occurrence search.
5. Compute the connected components of those edges.

Connected components need only a spanning subset of the edges. Use ``jaccard_links`` to list or count all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidewire.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
)
from tidewire.llm.components import connected_components
from tidewire.llm.divide_skip import find_spanning_edges
from tidewire.llm.frames import (
    Columns,
    add_columns,
    ceil_div,
    map_groups,
    temp_column_name,
    stored,
)
from tidewire.llm.shingles import shingle_sets
from tidewire.workspace import broadcast_if_small, materialize, materialize_result

# The prefix filter uses enough of a node's lowest hashes to cover a tenth of the overlap required for a match.
_PREFILTER_DIVISOR = 10


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings: texts match if their sets of ``words``-word shingles are at least ``percent`` per cent similar.

    Each index holds about ``index_texts`` texts or ``index_shingles`` shingles. Neither limit affects the result.
    """

    words: int = 5
    percent: int = 80
    index_texts: int = 1000
    index_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be 1 to 100 per cent"
            )


def label_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component, to every row.

    The full ``text`` is tokenized on ASCII whitespace, with only A to Z lowercased. Shingles are compared by 64-bit
    hash. A text that is null or has no words matches nothing, and its ``component_id`` is its own id. Duplicate
    rows and rows that share an id are each labelled by their own text. A null id is used only if the component has
    no other. Other columns pass through unless their names collide with the new columns.
    """
    key_col, digest_col, size_col, component_col = (
        temp_column_name() for _ in range(4)
    )
    clusters = (
        _cluster_texts(documents, join)
        .select("digest", "size", "component_id")
        .toDF(digest_col, size_col, component_col)
    )
    labelled = documents.withColumn(key_col, text_digest()).join(
        clusters, col(key_col) == col(digest_col), "left"
    )
    component_id = when(col(size_col) > 0, col(component_col)).otherwise(col("doc_id"))
    new_columns = {
        "n_shingles": coalesce(size_col, lit(0)),
        "component_id": component_id,
    }
    return labelled.withColumns(new_columns).drop(key_col, *clusters.columns)


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``label_near_duplicates``.

    Rows without words are all kept, apart from being deduplicated on id and text like any other row.
    """
    key_col = temp_column_name()
    canonical_col = temp_column_name()
    canonical = (
        _cluster_texts(documents, join)
        .where("leads")
        .select(struct("component_id", "digest").alias(canonical_col))
    )
    keyed = documents.withColumn(
        key_col,
        struct(col("doc_id").alias("component_id"), text_digest().alias("digest")),
    )
    matched = keyed.dropDuplicates([key_col]).join(
        canonical, col(key_col) == col(canonical_col), "left"
    )
    has_words = col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    return matched.where(col(canonical_col).isNotNull() | ~has_words).drop(
        key_col, canonical_col
    )


def text_digest() -> Column:
    return unhex(sha2("text", 256))


class NodeTables(NamedTuple):
    """Three materialized tables keyed by ``node``, which identifies one distinct text.

    ``texts`` has its ``digest``, its smallest ``doc_id`` and its number of ``copies``. ``screened`` has its ``size``
    in shingles. ``sets`` has the ``size`` and ``shingles`` of the nodes that pass the prefix filter.
    """

    texts: DataFrame
    screened: DataFrame
    sets: DataFrame


def prepare_nodes(documents: DataFrame, join: JaccardJoin) -> NodeTables:
    by_text = documents.where(col("text").isNotNull()).groupBy("text")
    distinct = by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    texts = materialize(
        distinct.withColumns(
            {"node": monotonically_increasing_id(), "digest": text_digest()}
        )
    )
    flagged = materialize_result(lambda: _flag_candidates(texts, join))

    def build_shingles(batch: pa.Array) -> Columns:
        return [to_list_array(*shingle_sets(batch, join.words))]

    candidates = texts.select("node", "text").join(
        broadcast_if_small(flagged.where("suspect").drop("suspect")), "node"
    )
    sets = materialize(
        add_columns(
            candidates, build_shingles, "shingles array<long>", col("text")
        ).drop("text")
    )
    return NodeTables(texts.drop("text"), flagged, sets)


@stored
def _cluster_texts(documents: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each distinct text's ``digest``, set ``size``, ``component_id`` and canonical flag (``leads``)."""
    texts, flagged, sets = prepare_nodes(documents, join)
    nodes = (
        texts.drop("copies")
        .join(flagged, "node")
        .join(_find_components(sets, join), "node", "left")
    )
    nodes = materialize(nodes.withColumn("component", coalesce("component", "node")))
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    with_canonical = nodes.join(
        materialize(nodes.groupBy("component").agg(canonical)), "component"
    )
    is_canonical = (col("digest") == col("first.digest")).alias("leads")
    return with_canonical.select(
        "digest", "size", col("first.doc_id").alias("component_id"), is_canonical
    )


def _flag_candidates(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each ``node`` with its ``size`` and candidate flag (``suspect``), shuffling only a prefix of its shingles.

    At most ``size - overlap`` of a set's shingles are missing from a matching set. The first k shingles they share
    therefore lie within the first ``size - overlap + k`` of both, so each prefix shares k shingles with another node.
    """

    def extract_prefixes(batch: pa.Array) -> Columns:
        hashes, offsets = shingle_sets(batch, join.words)
        sizes = np.diff(offsets)
        min_overlaps = -(-sizes * join.percent // 100)
        lengths = sizes - min_overlaps + -(-min_overlaps // _PREFILTER_DIVISOR)
        # The smallest possible match has `min_overlaps` shingles and guarantees the fewest shared prefix shingles.
        required = -(min_overlaps * -join.percent // 100 // _PREFILTER_DIVISOR)
        return (
            sizes,
            lengths - required,
            to_list_array(
                hashes[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            ),
        )

    schema = "size long, may_lack long, lowest array<long>"
    prefixes = materialize(
        add_columns(
            texts.select("node", "text"), extract_prefixes, schema, col("text")
        ).drop("text")
    )
    by_shingle = prefixes.select("node", explode("lowest").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).where(col("n") == 1)
    with_counts = prefixes.join(singletons.groupBy("node").count(), "node", "left")
    is_candidate = (col("size") > 0) & (zeroifnull("count") <= col("may_lack"))
    return with_counts.select("node", "size", is_candidate.alias("suspect"))


def assign_blocks(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``node``, ``size`` and ``block`` rows such that any two similar nodes share a block.

    With shingles ordered from rare to common, two similar sets share a shingle whose suffix in both sets is at least
    the required overlap. A node is assigned to one block per such shingle. The block id is the smallest node with
    that shingle, so near-duplicates, which share hundreds of shingles, need only one or two blocks.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("node").alias("block")
    )
    shared = postings.join(
        materialize(shingle_stats.where(col("length") > 1)), "shingle"
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("length"), desc("block"))
    )
    ranked = (
        shared.groupBy("node", "size", "length", "block")
        .count()
        .withColumn("ahead", suffix_size)
    )
    return (
        ranked.where(100 * col("ahead") >= join.percent * col("size"))
        .select("node", "size", "block")
        .distinct()
    )


def _find_components(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge.

    A block too large for one index is randomly sharded twice, which connects a large cluster of near-duplicates
    in linear time. Any edge still missing has an endpoint outside the block's largest component. A second pass
    searches for those few nodes in every shard of the block, so the result is exact.
    """
    members = materialize(assign_blocks(sets, join))
    blocks = members.groupBy("block").agg(
        count("*").alias("n"), required_index_count(join).alias("shards")
    )
    members = materialize(
        members.join(materialize(blocks.where(col("n") > 1).drop("n")), "block")
    )
    replicated = members.withColumn(
        "tile", explode(sequence(lit(0), (col("shards") > 1).cast("long")))
    )
    shard = pmod(xxhash64("tile", "node"), "shards").alias("shard")
    assignments = replicated.select(
        "block", "tile", shard, "node", col("node").alias("component")
    )
    edges = materialize(_find_connecting_edges(assignments, sets, join))
    components = connected_components(edges)

    sharded = members.where(col("shards") > 1)
    if sharded.isEmpty():
        return components
    sharded = sharded.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    residual_edges = materialize(
        _find_connecting_edges(
            _build_residual_tiles(materialize(sharded), join), sets, join
        )
    )
    return (
        components
        if residual_edges.isEmpty()
        else connected_components(edges.union(residual_edges))
    )


def required_index_count(join: JaccardJoin) -> Column:
    """Return the number of indexes a group needs. Very long texts still share one so that pairs can be compared."""
    by_shingles = least(
        ceil_div(F.sum("size"), join.index_shingles), ceil_div(count("*"), 4)
    )
    return greatest(ceil_div(count("*"), join.index_texts), by_shingles)


def _build_residual_tiles(sharded: DataFrame, join: JaccardJoin) -> DataFrame:
    """Pair every shard of a block with every bucket of the nodes outside the block's largest component."""
    sizes = sharded.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    residual_nodes = materialize(
        sharded.join(broadcast_if_small(largest), ["block", "component"], "left_anti")
    )
    tile_counts = broadcast_if_small(
        residual_nodes.groupBy("block").agg(required_index_count(join).alias("tiles"))
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.join(tile_counts, "block").withColumn(
            salt_col, pmod(xxhash64("node"), f"{salt_col}s")
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )

    tiles = salt_and_replicate(sharded, "shard", "tile").unionByName(
        salt_and_replicate(residual_nodes, "tile", "shard")
    )
    return tiles.select("block", "tile", "shard", "node", "component").distinct()


def _find_connecting_edges(
    assignments: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect different components within each block, tile and shard."""

    def search(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Iterator[Columns]:
        shingles, offsets = flatten_lists(batch["shingles"])
        nodes = batch["node"].to_numpy()
        components = batch["component"].to_numpy()
        sizes = np.diff(offsets)
        edges = []
        for start, end in pairwise(group_offsets):
            group = (
                shingles[offsets[start] : offsets[end]],
                sizes[start:end],
                components[start:end],
            )
            edges += [
                (nodes[start + a], nodes[start + b])
                for a, b in find_spanning_edges(*group, join.percent)
            ]
        yield list(zip(*edges))

    keys = ["block", "tile", "shard"]
    partitioned = assignments.join(sets.drop("size"), "node").repartition(*keys)
    return map_groups(partitioned, keys, search, "a long, b long", order=["node"])
