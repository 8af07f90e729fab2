"""Tests for driver memory usage in long-running jobs."""

from unittest.mock import patch

import pyarrow as pa

from tests.llm.corpora import generate_text, table
from tidewire.llm import frames
from tidewire.llm.training import SampleLimits, collect_sample
from tidewire.workspace import release_freed_memory


def test_sample_is_sorted_without_copying_buffers(spark):
    examples = table(
        spark,
        [(generate_text(n, 1000), n % 2) for n in range(100)],
        "text string, label int",
    )
    original_to_arrow = type(examples).toArrow
    collected = []

    def spy_to_arrow(df) -> pa.Table:
        collected.append(original_to_arrow(df))
        return collected[-1]

    def get_buffer_addresses(arrow_table: pa.Table) -> set[int]:
        return {chunk.buffers()[-1].address for chunk in arrow_table["copy"].chunks}

    with patch.object(type(examples), "toArrow", spy_to_arrow):
        sample = collect_sample(
            examples,
            SampleLimits(rows=100, text_bytes=10**6),
            lambda texts: [texts],
            "copy string",
        )
    assert len(sample) == 100 and sample.equals(collected[-1].sort_by("draw"))
    assert get_buffer_addresses(sample) <= get_buffer_addresses(collected[-1])


def test_materialized_step_releases_freed_memory(spark):
    release_results = []
    with patch.object(
        frames,
        "release_freed_memory",
        lambda session: release_results.append(release_freed_memory(session)),
    ):
        assert frames.stored(lambda df: df.distinct())(spark.range(5)).count() == 5
    assert len(release_results) == 1 and release_results[0] is not None
