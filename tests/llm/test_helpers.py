import random
import re
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, expected_component_ids, table
from tidewire.llm.components import connected_components
from tidewire.llm.training import SampleLimits, collect_sample
from tidewire.llm.words import Words
from tidewire.workspace import get_shared_dir


def list_materialized_tables(spark) -> set[Path]:
    return set(Path(urlsplit(get_shared_dir(spark)).path).glob("rows-*"))


@given(st.lists(st.none() | st.text("aAbé\0 \t\n\x1c.", max_size=60), max_size=6))
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words.between_spaces(pa.array(texts, pa.string()))
    assert [
        end - start for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_connected_components_matches_reference_and_cleans_up_intermediate_tables(
    spark,
):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(150, n) for n in range(100, 150)]
        + [(7, 7), (300, 300)]
    )
    edges += [(rng.randrange(200, 290), rng.randrange(200, 290)) for _ in range(60)]
    tables_before = list_materialized_tables(spark)
    actual = dict(connected_components(table(spark, edges, "a long, b long")).collect())

    min_ids = expected_component_ids(list(range(301)), edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        min_ids[node] == min_ids[label] and actual[min_ids[node]] == label
        for node, label in actual.items()
    )
    assert len(list_materialized_tables(spark) - tables_before) == 1


def test_sample_interleaves_majority_and_minority_labels(spark):
    examples = table(
        spark,
        [(str(n), n % 50 == 0) for n in range(5000)],
        "text string, label boolean",
    )
    sample = collect_sample(
        examples,
        SampleLimits(rows=200, text_bytes=10**6),
        lambda texts: [texts],
        "copy string",
    )
    assert 35 <= sum(sample["label"].to_pylist()[:100]) <= 65


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = (
        [(generate_text(n, 10), "common") for n in range(300)]
        + [("one rare text", "rare")] * 3
        + [(None, "x"), ("y", None)]
    )

    def sample_rows(limits: SampleLimits, num_partitions: int) -> list[dict]:
        examples = table(spark, rows, "text string, label string", num_partitions)
        return collect_sample(
            examples, limits, lambda texts: [texts], "copy string"
        ).to_pylist()

    row_limited_sample = sample_rows(SampleLimits(rows=20, text_bytes=10**6), 2)
    assert sorted(row["label"] for row in row_limited_sample) == ["common"] * 10 + [
        "rare"
    ]
    assert row_limited_sample == sample_rows(SampleLimits(rows=20, text_bytes=10**6), 5)
    assert sorted(
        row["label"] for row in sample_rows(SampleLimits(rows=20, text_bytes=2), 2)
    ) == ["common", "rare"]
