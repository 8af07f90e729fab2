from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of
from tidewire.llm import plans
from tidewire.llm.nearest_neighbours import GraphSearch, nearest_neighbours
from tidewire.llm.nn_descent import NNDescentConfig

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(result, vectors: list[tuple], queries: list[tuple]) -> float:
    """Validate ranks, ordering and scores, then return recall@20 against the exact nearest neighbours."""
    ids = np.array([row[0] for row in vectors])
    matrix = np.array([row[1] for row in vectors], np.float32)
    rows_by_query = {
        query_id: list(rows)
        for query_id, rows in groupby(
            sorted(result.collect()), lambda row: row.query_id
        )
    }
    assert set(rows_by_query) == {row[0] for row in queries}
    hits = 0
    for query_id, vector in queries:
        scores, rows = (matrix * np.array(vector, np.float32).astype(np.float64)).sum(
            axis=1
        ), rows_by_query[query_id]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[ids == row.vec_id][0] for row in rows], 1e-12
        )
        true_neighbours = [
            vec_id for vec_id in ids[np.lexsort([ids, -scores])] if vec_id != query_id
        ][:20]
        hits += len({row.vec_id for row in rows} & set(true_neighbours))
    return hits / (20 * len(queries))


def test_recall_with_varying_norms_duplicates_and_unindexed_queries(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(2500, 32)) * rng.lognormal(0, 0.3, (2500, 1))
    matrix = np.concatenate(
        [
            base,
            np.repeat(base[:1], 400, axis=0),
            base[1] + rng.normal(0, 0.05, (400, 32)),
        ]
    )
    vectors = [
        (int(n), vector.tolist())
        for n, vector in zip(rng.permutation(len(matrix)), matrix)
    ]
    queries = vectors[::20] + [(-n, rng.normal(size=32).tolist()) for n in range(1, 40)]
    result = nearest_neighbours(
        table(spark, vectors, VECTOR_SCHEMA), table(spark, queries, VECTOR_SCHEMA)
    )
    assert recall(result, vectors, queries) >= 0.95


def test_recall_with_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 64))
    matrix[:1000] = matrix[0] + rng.normal(0, 0.001, (1000, 64))
    vectors = list(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    result = nearest_neighbours(
        table(spark, vectors, VECTOR_SCHEMA), table(spark, vectors[::20], VECTOR_SCHEMA)
    )
    assert recall(result, vectors, vectors[::20]) >= 0.95
    assert recall(result.where("query_id < 1000"), vectors, vectors[:1000:20]) >= 0.95


def test_ranking_preserves_double_precision(spark):
    vectors = table(
        spark,
        [(n, [1 + n * 2.0**-40]) for n in range(400)],
        "vec_id long, embedding array<double>",
    )
    actual = nearest_neighbours(vectors, vectors.where("vec_id = 0"))
    assert_same_rows(
        actual.select("rank", "vec_id"), [(rank, 400 - rank) for rank in range(1, 21)]
    )


def test_search_expands_to_find_neighbours_in_disconnected_clusters(spark):
    rng = np.random.default_rng(2)
    clusters = np.repeat(rng.normal(size=(20, 64)), 6, axis=0) + rng.normal(
        0, 0.05, (120, 64)
    )
    vectors = list(enumerate(clusters.tolist()))
    search = GraphSearch(descent=NNDescentConfig(degree=5))
    result = nearest_neighbours(
        table(spark, vectors, VECTOR_SCHEMA),
        table(spark, vectors[::6], VECTOR_SCHEMA),
        search,
    )
    assert recall(result, vectors, vectors[::6]) >= 0.9


def test_handles_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [5.0]),
        (4, [-1.0, 0.0]),
        (4, [-2.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTOR_SCHEMA), "score", "query_id"
    )
    actual = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
    assert_same_rows(actual, [(0, 1, 2, 5.0), (0, 2, 3, 5.0), (0, 3, 4, -1.0)])


def test_single_row_or_empty_input_returns_no_neighbours(spark):
    single_row_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(single_row_df, single_row_df).collect()
        == nearest_neighbours(empty_df, empty_df).collect()
        == []
    )


def test_recall_on_embeddings_table(spark, small_tables):
    vectors = rows_of(plans.read_table(spark, small_tables, "embeddings").drop("label"))
    queries = [row for row in vectors if row[0] % 20 == 0]
    assert (
        recall(plans.embedding_neighbours(spark, small_tables), vectors, queries)
        >= 0.99
    )
