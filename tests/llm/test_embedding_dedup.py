import numpy as np

from tests.llm.corpora import expected_component_ids, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of
from tidewire.llm import plans
from tidewire.llm.embedding_dedup import CosineSearch, link_near_duplicates
from tidewire.llm.multi_index import MultiIndex

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (list(column) for column in zip(*rows))
    vectors = np.array(vectors, np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = expected_component_ids(ids, list(zip(*np.nonzero(adjacency))))
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids
        )
    ]


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(rng.normal(size=(200, 7)), 5, rng)
    vectors = rng.normal(size=(30, 7))
    centroids = np.array(
        [np.concatenate([front, back]) for front in index.front for back in index.back]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert np.array_equal(index.nearest_cells(vectors, 99), expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(1500, 64)), 2, axis=0) + rng.normal(
        0, 0.27, (3000, 64)
    )
    rows = [(n, vector.tolist(), n // 1500) for n, vector in enumerate(vectors)]
    actual = sorted(rows_of(link_near_duplicates(table(spark, rows, EMBEDDING_SCHEMA))))
    expected = brute_force(rows)
    assert 1000 < sum(row[1] for row in expected) < 2500
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected)


def test_dense_cluster_and_chain_match_brute_force_across_tiles(spark, as_if_large):
    rng = np.random.default_rng(2)
    cluster = 1 + rng.normal(0, 0.03, (120, 8))
    background = rng.normal(size=(100, 8))
    chain = [[np.cos(0.25 * n), -np.sin(0.25 * n), *[0] * 6] for n in range(12)]
    vectors = np.concatenate(
        [cluster, cluster[:30], 1e20 * cluster[:5], chain, background]
    )
    rows = [
        (int(n), vector.tolist(), int(n % 17 == 0))
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    actual = link_near_duplicates(
        table(spark, rows, EMBEDDING_SCHEMA), CosineSearch(recall=1, tile_rows=16)
    )
    assert_same_rows(actual, brute_force(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [-float("inf"), 1.0],
    ] * 2
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
    ]
    expected_invalid = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (None, [2.0, 0.1], 1),
        (3, [3.0], 1),
        (5, [1.0, 0.0], 2),
    ]
    expected_valid = [
        (4, 3, 3, False),
        (4, 3, 3, False),
        (None, 3, 3, False),
        (3, 3, 3, True),
        (5, 0, 5, True),
    ]
    actual = link_near_duplicates(
        with_conflicting_columns(
            table(spark, rows, EMBEDDING_SCHEMA), "content", "n_links"
        )
    )
    assert_same_rows(actual, expected_invalid + expected_valid)
    assert link_near_duplicates(table(spark, [], EMBEDDING_SCHEMA)).collect() == []


def test_embedding_near_duplicates_matches_brute_force(spark, small_tables):
    expected = brute_force(rows_of(plans.read_table(spark, small_tables, "embeddings")))
    assert_same_rows(plans.embedding_near_duplicates(spark, small_tables), expected)
