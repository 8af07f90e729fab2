"""Approximate nearest neighbours by inner product, using greedy search over a graph built with NN-descent."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_union,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    size,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidewire.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
)
from tidewire.llm.frames import Columns, map_batches, slice_by_size, stored
from tidewire.llm.neighbour_lists import (
    CANDIDATE_SCHEMA,
    merge_candidates,
    infer_code_dtype,
    decode,
    init_neighbour_lists,
)
from tidewire.llm.nn_descent import NNDescentConfig, build_graph
from tidewire.llm.vectors import is_valid_vector, padded
from tidewire.operators.keys import top_per_key
from tidewire.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSearch:
    """Search settings: a query keeps its top ``beam`` nodes and starts from its own vector and ``entries`` fixed nodes.

    A sample of ``probes`` queries is also answered by brute force. The beam width is doubled, and entry points are
    added, until the recall on that sample exceeds ``recall`` by three standard errors.
    """

    neighbours: int = 20
    beam: int = 256
    entries: int = 4
    descent: NNDescentConfig = NNDescentConfig()
    recall: float = 0.9
    probes: int = 256


@stored
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: GraphSearch = GraphSearch()
) -> DataFrame:
    """Find the rows of ``vectors`` with the largest inner product with each query, excluding the query's own id.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``,
    which is computed from the original vectors in double precision. Ties go to the smaller id.

    A row is skipped if its id is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the best score.
    Other columns are ignored. Identical vectors share one node, so duplicates don't crowd the graph.
    """
    vectors = _with_node_ids(vectors)
    queries = _with_node_ids(queries)
    # A query needs at most `neighbours + 1` duplicates of a vector, even if one of them is its own row.
    vectors = materialize(
        top_per_key(vectors, ["node"], ["vec_id"], config.neighbours + 1)
    )
    nodes = vectors.where(col("place") == 1).select("node", "embedding")
    code_dtype = infer_code_dtype(
        nodes.agg(F.max(size("embedding"))).first()[0] or 1, vectors, queries
    )
    graph = build_graph(nodes, code_dtype, config.descent)

    queries = materialize(queries).toDF("query_id", "embedding", "owner")
    probes = materialize(
        queries.orderBy(xxhash64("query_id", "owner")).limit(config.probes)
    )
    beams = materialize(
        init_neighbour_lists(queries.dropDuplicates(["owner"]), code_dtype)
    )
    width = max(config.beam, 2 * config.neighbours + 1)
    n_entries = config.entries
    n_nodes = nodes.count()
    ground_truth = materialize(
        _rank_neighbours(
            probes,
            _brute_force_search(nodes, probes, code_dtype, width),
            vectors,
            config.neighbours,
        )
    )
    while True:
        beams = _beam_search(graph, beams, code_dtype, width, n_entries)
        results = materialize(
            _rank_neighbours(queries, beams, vectors, config.neighbours)
        )
        recall, std_err = _estimate_recall(results, ground_truth)
        logger.info(
            "Recall %.3f, standard error %.3f, with a beam of %d among %d nodes",
            recall,
            std_err,
            width,
            n_nodes,
        )
        # Once every node is an entry point the search is exhaustive, so this terminates even on a disconnected graph.
        if recall - 3 * std_err >= config.recall or n_entries >= n_nodes:
            return results
        width, n_entries = 2 * width, width


def _with_node_ids(df: DataFrame) -> DataFrame:
    valid = df.where(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    return valid.select(
        col("vec_id").cast("long"), "embedding", xxhash64("embedding").alias("node")
    ).distinct()


def _beam_search(
    graph: DataFrame, beams: DataFrame, code_dtype: np.dtype, width: int, n_entries: int
) -> DataFrame:
    """Expand all queries' beams in lockstep to their nodes' neighbours, until no beam has an unvisited node."""

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[part] for batch in batches for part in slice_by_size(batch["codes"])
        ):
            query_vectors = decode(chunk["code"], code_dtype)
            candidate_vectors = decode(chunk["codes"], code_dtype)
            nodes, offsets = flatten_lists(chunk["nodes"])
            row_indices = segment_ids(np.diff(offsets))
            scores = np.einsum(
                "ij,ij->i", query_vectors[row_indices], candidate_vectors
            )
            is_better = scores > chunk["floor"].to_numpy()[row_indices]
            out_offsets = run_offsets(row_indices[is_better])
            query_nodes = chunk["owner"].take(row_indices[is_better][out_offsets[:-1]])
            yield query_nodes, to_list_array(
                nodes[is_better], out_offsets
            ), to_list_array(scores[is_better], out_offsets)

    entry_points = (
        graph.select("node")
        .orderBy("node")
        .limit(n_entries)
        .agg(collect_list("node").alias("entries"))
    )
    frontier = beams.crossJoin(broadcast(entry_points)).withColumn(
        "floor", lit(float("-inf"))
    )
    frontier = frontier.withColumn(
        "node", explode(array_union(array_append("nodes", col("owner")), "entries"))
    )
    is_active = array_contains("fresh", True)
    converged = [beams.limit(0)]
    while not beams.isEmpty():
        candidates = map_batches(
            frontier.select("owner", "code", "floor", "node").join(graph, "node"),
            score_candidates,
            CANDIDATE_SCHEMA,
        )
        updated = materialize(
            merge_candidates(beams, candidates, width, max_offers=width + n_entries + 1)
        )
        converged.append(updated.where(~is_active))
        beams = updated.where(is_active)
        frontier = beams.select(
            "owner", "code", "floor", inline(arrays_zip("nodes", "fresh"))
        )
        frontier = frontier.where("fresh").withColumnRenamed("nodes", "node")
    return reduce(DataFrame.unionByName, converged)


def _brute_force_search(
    nodes: DataFrame, probes: DataFrame, code_dtype: np.dtype, width: int
) -> DataFrame:
    """Compute the beams of a small set of queries by scoring every node."""
    beams = materialize(
        init_neighbour_lists(probes.dropDuplicates(["owner"]), code_dtype)
    )
    encoded = beams.select("owner", "code").toArrow()
    if not len(encoded):
        return beams
    query_nodes = encoded["owner"].to_numpy()
    query_vectors = decode(encoded["code"].combine_chunks(), code_dtype)

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_nodes = np.empty((len(query_nodes), 0), np.int64)
        scores = np.empty((len(query_nodes), 0))
        for batch in batches:
            top_nodes = np.hstack(
                [top_nodes, np.tile(batch["node"].to_numpy(), (len(query_nodes), 1))]
            )
            scores = np.hstack(
                [
                    scores,
                    query_vectors @ padded(batch["embedding"], *code_dtype.shape).T,
                ]
            )
            top_idx = np.argpartition(-scores, min(width, scores.shape[1]) - 1)[
                :, :width
            ]
            top_nodes = np.take_along_axis(top_nodes, top_idx, 1)
            scores = np.take_along_axis(scores, top_idx, 1)
        if top_nodes.size:
            offsets = lengths_to_offsets(np.full(*top_nodes.shape))
            yield query_nodes, to_list_array(top_nodes.ravel(), offsets), to_list_array(
                scores.ravel(), offsets
            )

    return merge_candidates(
        beams,
        map_batches(nodes, score_candidates, CANDIDATE_SCHEMA),
        width,
        max_offers=width,
    )


def _rank_neighbours(
    queries: DataFrame, beams: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    pairs = queries.withColumnRenamed("embedding", "query").join(beams, "owner")
    pairs = pairs.select("query_id", "query", explode("nodes").alias("node")).join(
        vectors, "node"
    )
    score = F.max(_inner_product(col("query"), col("embedding"))).alias("score")
    scored = (
        pairs.where(col("query_id") != col("vec_id"))
        .groupBy("query_id", "vec_id")
        .agg(score)
    )
    top_k = top_per_key(scored, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _estimate_recall(
    results: DataFrame, ground_truth: DataFrame
) -> tuple[float, float]:
    """Return mean recall per query and its standard error. Any row scoring as well as a true neighbour is a hit."""
    expected = ground_truth.groupBy("query_id").agg(
        count("*").alias("wanted"), F.min("score").alias("least")
    )
    hits = results.join(broadcast(expected), "query_id").where(
        col("score") >= col("least")
    )
    hit_counts = expected.join(hits.groupBy("query_id").count(), "query_id", "left")
    recalls = [
        min((row["count"] or 0) / row.wanted, 1) for row in hit_counts.collect()
    ] or [1]
    return np.mean(recalls), np.std(recalls) / np.sqrt(len(recalls))


def _inner_product(a: Column, b: Column) -> Column:
    products = zip_with(
        a, b, lambda x, y: zeroifnull(x.cast("double") * y.cast("double"))
    )
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
