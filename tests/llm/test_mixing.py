import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, explode, lit, size

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tests.support.compare import rows_of
from tidewire.llm import plans
from tidewire.llm.hypergeometric import allocate_quotas, sample_hypergeometric
from tidewire.llm.mixing import MixConfig, cycling_weights, mix_sources, plan_mix

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SMALL_SHARDS = MixConfig(shard_words=600, block_rows=2, tree_sources=4)
EDGE_CASE_ROWS = [
    *((n, generate_text(n, 5 + n % 30), "big") for n in range(200)),
    *(
        (200 + n, generate_text(n, 20), source)
        for n, source in enumerate(["Z", "é", None, "😀", "￿"] * 12)
    ),
    *[
        (300, "tiny source", "a"),
        (301, None, "silent"),
        (302, " \n", "big"),
        (None, "no id", "big"),
    ],
    *[(303, "twice the same", "é"), (303, "twice the same", "é")],
]


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        share = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if share * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: share * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights if source not in capped
        }


def assert_matches_targets(result, rows: list[tuple]) -> None:
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in result.collect():
        rows_by_source[source_by_id[row.doc_id]].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sizes[source], float(target)), 1e-12)
            for row in source_rows
        )
        assert (
            abs(sum(row.size * len(row.shards) for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copy_counts = [len(row.shards) for row in source_rows]
        assert max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(lit(30), lit(12), lit(21), col("id"))
    counts = dict(
        spark.range(20_000)
        .select(sample_col.alias("drawn"))
        .groupBy("drawn")
        .count()
        .collect()
    )
    for successes in range(13):
        expected = comb(12, successes) * comb(18, 21 - successes) / comb(30, 21)
        assert counts.get(successes, 0) / 20_000 == pytest.approx(
            expected, abs=0.01 if expected else 0
        )


def test_allocate_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = [(1, 0, 5000), (2, 0, 1), (3, 0, 1999)]
    roots = table(
        spark,
        [(0, quotas)],
        "tree long, quotas array<struct<pool: long, first: long, blocks: long>>",
    )
    allocations = allocate_quotas(roots, shards=70, seed=1).collect()
    for pool, _, num_blocks in quotas:
        slots = [
            slot
            for row in allocations
            if row.pool == pool
            for slot in range(row.first, row.first + row.blocks)
        ]
        assert sorted(slots) == list(range(num_blocks))
    assert [
        sum(row.blocks for row in allocations if row.shard == shard)
        for shard in range(70)
    ] == [100] * 70
    assert len({row.blocks for row in allocations if row.pool == 1}) > 5


def test_mix_meets_targets_and_matches_plan_for_edge_case_rows(spark, as_if_large):
    documents = with_conflicting_columns(table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    weights = cycling_weights(documents)
    mix_plan = plan_mix(documents, weights, SMALL_SHARDS)
    assert_matches_targets(mix_plan, EDGE_CASE_ROWS)

    mixed = mix_sources(documents.repartition(5), weights, SMALL_SHARDS)
    assert mixed.columns == documents.columns
    assert not re.search(
        "Python|Arrow|Pandas", mixed._jdf.queryExecution().executedPlan().toString()
    )
    actual = rows_of(mixed.select("doc_id", "shard", "text", "source"))
    assert Counter(row[:2] for row in actual) == Counter(
        rows_of(mix_plan.select("doc_id", explode("shards")))
    )
    assert {(doc_id, *rest) for doc_id, _, *rest in actual} <= set(EDGE_CASE_ROWS)
    assert sum(a[3] != b[3] for a, b in zip(actual, actual[1:])) > len(actual) / 2


def test_unweighted_sources_are_excluded_and_upsampling_is_capped(spark):
    documents = table(
        spark,
        [(1, generate_text(0, 300_000), "a"), (2, "x y", "b"), (3, "z", "c")],
        DOCUMENT_SCHEMA,
    )
    mix_plan = plan_mix(
        documents,
        table(
            spark, [("b", 1.0), ("c", None), ("d", 5.0)], "source string, weight double"
        ),
    )
    actual = mix_plan.select("doc_id", "size", "target", size("shards")).orderBy(
        "doc_id"
    )
    assert rows_of(actual) == [(1, 300_000, 0, 0), (2, 2, 6, 3), (3, 1, 0, 0)]


def test_handles_empty_input(spark):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    assert mix_sources(empty_df, cycling_weights(empty_df)).collect() == []


def test_source_mix_meets_targets(spark, medium_tables):
    result = plans.source_mix(spark, medium_tables)
    documents = plans.read_table(spark, medium_tables, "documents")
    assert_matches_targets(
        result, rows_of(documents.select("doc_id", "text", "source"))
    )
    assert result.where("taken != size * size(shards)").isEmpty()
