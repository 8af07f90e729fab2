import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, xxhash64

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of
from tidewire.llm import plans
from tidewire.llm.sorted_runs import Run, merge_with_loser_tree, argsort_strings
from tidewire.llm.suffix_dedup import RepeatSearch, mark_repeats, remove_repeats

FOUR_BYTES = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)


def brute_force(documents, window: int) -> list[tuple]:
    """Return each row's expected ID, text, removed spans and kept bytes, using a set of previously seen windows."""
    rows = rows_of(
        documents.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).select(
            "doc_id", "text"
        )
    )
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed)
        ]
        results[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return [(*row, *results[row]) for row in rows]


def assert_matches_brute_force(documents, search: RepeatSearch) -> None:
    actual = mark_repeats(documents, search).select("doc_id", "text", "repeats", "kept")
    assert_same_rows(actual, brute_force(documents, search.window))


@given(st.lists(st.lists(FOUR_BYTES, min_size=1), min_size=1, max_size=9))
@settings(deadline=None)
def test_merge_returns_sorted_strings_with_fields_and_common_prefix_lengths(runs):
    matrices = [np.array(run, np.uint8) for run in runs]
    merged = Run.merge(
        [
            Run.of_rows(rows, rows.astype(np.int64), argsort_strings(rows)).pack()
            for rows in matrices
        ]
    )
    expected = sorted(string for run in runs for string in run)
    assert merged.strings.tolist() == merged.fields.tolist() == expected
    assert merged.shared.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *expected], expected)
    ]


def test_loser_tree_skips_known_common_prefixes():
    accessed_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            accessed_offsets.append(index.start if isinstance(index, slice) else index)
            return super().__getitem__(index)

    runs = [
        iter(
            [
                (50 * (n > 3), TrackedBytes(b"p" * 50 + bytes([n])))
                for n in range(first, 40, 4)
            ]
        )
        for first in range(4)
    ]
    merge_iter = merge_with_loser_tree(runs, 51)
    next(merge_iter)
    accessed_offsets.clear()
    assert len(list(merge_iter)) == 39 and set(accessed_offsets) == {50}


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearch(window=12),
        RepeatSearch(window=15, run_size=700, hot_count=6, fan_out=3),
    ],
    ids=["one part", "hot grams and several levels"],
)
def test_matches_brute_force_on_two_letter_alphabet(spark, search):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(250))))
        for n in rng.sample(range(-50, 50), 70)
    ]
    assert_matches_brute_force(table(spark, rows), search)


def test_matches_brute_force_on_edge_cases(spark, as_if_large):
    passage = generate_text(1, 40, "aéß€😀")
    long_text = generate_text(2, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (None, "z" + passage),
        (3, passage),
        (3, passage),
        (3, passage + "!"),
    ]
    rows += [
        (4, long_text[:99]),
        (5, long_text[200:300]),
        (6, long_text + passage + long_text[60_000:140_000]),
        (0, long_text[65_500:65_700]),
    ]
    rows += [
        (7, "\0" * 150_000),
        (8, "ab " * 50),
        (9, passage[:30]),
        (10, passage[30:]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(table(spark, rows), "repeats", "kept"),
        RepeatSearch(run_size=5000),
    )


def test_remove_repeats_respects_character_boundaries_and_drops_emptied_documents(
    spark,
):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "©" share their last byte.
    shared = generate_text(3, 30)
    rows = [(1, f"é{shared}é"), (2, f"<©{shared}è>"), (3, shared), (4, None), (5, "")]
    documents = with_conflicting_columns(table(spark, rows), "repeats", "kept")
    cleaned = remove_repeats(documents)
    assert cleaned.columns == documents.columns
    assert_same_rows(
        cleaned.where("kept = 'extra'").select("doc_id", "text"),
        [rows[0], (2, "<>"), *rows[3:]],
    )


def test_empty_input(spark):
    assert mark_repeats(table(spark, [])).collect() == []


def test_repeated_passages_plan_matches_brute_force(spark, small_tables):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force(
            plans.read_table(spark, small_tables, "documents"), 100
        )
    ]
    assert_same_rows(plans.repeated_passages(spark, small_tables), expected)
