import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_text,
    expected_component_ids,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tidewire.llm import plans, plans_sql
from tidewire.llm.divide_skip import InvertedIndex, merge_skip
from tidewire.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    label_near_duplicates,
)
from tidewire.llm.jaccard_links import count_links, similar_pairs

SMALL_SETS = st.lists(st.sets(st.integers(0, 15)), min_size=1, max_size=10)


def compare_all_pairs(
    rows: list[tuple], join: JaccardJoin
) -> tuple[list[set], list[tuple[int, int]]]:
    """Return each row's shingle set and the pairs of row indices that meet the Jaccard threshold."""

    def extract_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - join.words + 1, bool(tokens)))
        return {tuple(tokens[start : start + join.words]) for start in starts}

    sets = [extract_shingles(text) for _, text in rows]
    pairs = combinations([i for i in range(len(rows)) if sets[i]], 2)
    return sets, [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= join.percent * len(sets[a] | sets[b])
    ]


def brute_force(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    ids, (sets, edges) = [doc_id for doc_id, _ in rows], compare_all_pairs(rows, join)
    return list(zip(ids, map(len, sets), expected_component_ids(ids, edges)))


def make_near_duplicate_chains() -> list[tuple[int, str]]:
    rng = random.Random(4)
    texts = [words(seed, 15 + 20 * seed) for seed in range(6)]
    for _ in range(250):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 2)] = words(
                rng.randrange(99), rng.randint(0, 2)
            )
        texts.append(edited)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


def assert_matches_brute_force(spark, rows: list[tuple], join: JaccardJoin) -> None:
    actual = label_near_duplicates(
        with_conflicting_columns(table(spark, rows), "component_id"), join
    )
    assert_same_rows(
        actual.select("doc_id", "n_shingles", "component_id"), brute_force(rows, join)
    )


@given(SMALL_SETS, st.integers(1, 6))
def test_merge_skip_matches_naive_count(posting_lists, threshold):
    counts = Counter(set_id for postings in posting_lists for set_id in postings)
    expected = sorted(entry for entry in counts.items() if entry[1] >= threshold)
    assert (
        list(merge_skip([sorted(postings) for postings in posting_lists], threshold))
        == expected
    )


@given(SMALL_SETS, st.integers(1, 9))
@settings(deadline=None)
def test_index_search_finds_all_sets_meeting_overlap_threshold(sets, threshold):
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens], np.int64),
        np.array(list(map(len, sets))),
    )
    matches, overlaps = index.search(0, threshold, np.arange(len(sets)) > 0)
    expected = [
        (n, len(tokens & sets[0]))
        for n, tokens in enumerate(sets)
        if n and len(tokens & sets[0]) >= threshold
    ]
    assert list(zip(matches, overlaps)) == expected


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(index_texts=4),
        JaccardJoin(words=2, percent=90, index_shingles=300),
    ],
    ids=str,
)
def test_near_duplicate_chains_match_brute_force(spark, join):
    assert_matches_brute_force(spark, make_near_duplicate_chains(), join)


def test_similar_pairs_returns_each_distinct_text_pair_once(spark):
    rows = make_near_duplicate_chains()
    join = JaccardJoin(index_texts=12)
    distinct = sorted(
        (doc_id, text)
        for text, doc_id in {text: n for n, text in sorted(rows, reverse=True)}.items()
    )
    distinct.append((None, rows[5][1] + " unnumbered"))
    sets, edges = compare_all_pairs(distinct, join)
    sizes = [(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in edges]
    expected = [
        (distinct[a][0], distinct[b][0], overlap, overlap / union)
        for a, b, overlap, union in sizes
    ]
    assert len(expected) > 100

    documents = table(
        spark, [*rows, *rows[:9], distinct[-1], (1000, None), (1001, " "), (1002, "")]
    )
    assert_same_rows(
        similar_pairs(with_conflicting_columns(documents, "other_id", "overlap"), join),
        expected,
    )


def test_link_counts_include_exact_duplicates(spark, as_if_large):
    rows, join, long_text = (
        make_near_duplicate_chains(),
        JaccardJoin(index_texts=12),
        generate_text(2, 50_000),
    )
    rows += [
        *rows[:40],
        (None, rows[5][1]),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "A  b"),
        (6, "a\tb "),
    ]
    rows += [(7, long_text), (8, long_text + " x")]
    degrees = Counter(
        node for edge in compare_all_pairs(rows, join)[1] for node in edge
    )
    documents = with_conflicting_columns(table(spark, rows), "n_links")
    actual = count_links(documents, join)
    assert actual.columns == documents.columns
    assert_same_rows(
        actual.select("doc_id", "n_links"),
        [(row[0], degrees[n]) for n, row in enumerate(rows)],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark, as_if_large):
    base_words = words(1, 104)
    long_text = generate_text(2, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "One  Two"),
        (6, "one\ttwo "),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (None, "one two"),
        (None, "alone"),
        (9, "twice"),
        (9, "twice"),
        (9, "one\xa0two"),
    ]
    rows += [(10, long_text), (11, long_text + " x"), (15, "ha " * 5), (16, "ha " * 99)]
    rows += [
        (12, " ".join(base_words)),
        (13, " ".join(base_words[:84])),
        (14, " ".join(base_words[-83:])),
    ]
    assert_matches_brute_force(spark, rows, JaccardJoin())


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(5, 200)
    expected = [
        (1, text),
        (4, generate_text(6, 50)),
        (5, None),
        (6, " "),
        (7, " "),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        table(
            spark,
            [
                *expected,
                (1, text),
                (2, text),
                (3, text + " more"),
                (None, text),
                (6, " "),
            ],
        )
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        deduplicated.where("digest = 'extra'").select("doc_id", "text"), expected
    )


@pytest.mark.parametrize(
    "operator", [label_near_duplicates, similar_pairs, count_links]
)
def test_handles_empty_input(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_document_near_duplicates_matches_reference_sql(spark, medium_tables):
    result = plans.document_near_duplicates(spark, medium_tables)
    assert_matches_sql(result, plans_sql.DOCUMENT_NEAR_DUPLICATES, medium_tables)
