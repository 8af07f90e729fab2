import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tidewire.llm import plans
from tidewire.llm.importance import (
    fit_importance_model,
    resample,
    add_importance_weights,
)


def test_weights_match_reference_log_likelihood_ratios(spark):
    raw = ["Good text, good words.", "spam spam!! buy", "good spam", ""]
    target = ["good text", "words"]
    num_buckets = 1 << 18

    def extract_ngrams(text: str) -> list:
        words = re.findall(r"\w+|[^\w\s]+", text.lower())
        return words + list(zip([None, *words], words))

    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    documents = table(spark, list(enumerate(raw)))
    model = fit_importance_model(
        documents,
        table(spark, list(enumerate(target))),
        num_buckets,
        prior_per_bucket=1,
    )
    actual = [
        row.log_weight
        for row in add_importance_weights(documents, model).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [sum(map(log_ratio, extract_ngrams(text))) for text in raw]
    )


def test_rows_are_sampled_in_proportion_to_weight(spark):
    documents = table(spark, [(n, "ab"[n % 2]) for n in range(40_000)])
    model = fit_importance_model(
        documents, table(spark, list(enumerate("aaab"))), prior_per_bucket=1e-9
    )
    sampled = resample(documents, model, 1000).where("selected").collect()
    assert sorted(row.draw_rank for row in sampled) == list(range(1, 1001))
    # Each text has one unigram and one bigram. Both are 3x as likely for "a" as for "b", so "a" has 9x the weight.
    assert np.mean([row.doc_id % 2 == 0 for row in sampled]) == pytest.approx(
        0.9, abs=0.03
    )
    assert sorted(sampled) == sorted(
        resample(documents.repartition(5), model, 1000).where("selected").collect()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "a b"),
        (3, "c"),
        (3, "c"),
        (4, generate_text(0, 400_000)),
    ]
    documents = with_conflicting_columns(table(spark, rows), "log_weight", "selected")
    empty_df = table(spark, [])
    model = fit_importance_model(documents, documents.where("doc_id = 3"))
    actual = resample(documents, model, 4).collect()
    assert (
        sorted(row.draw_rank for row in actual) == [1, 2, 3, 4, 5, 6]
        and sum(row.selected for row in actual) == 4
    )
    assert {row.log_weight for row in actual if row.doc_id in (1, 2)} == {0}
    assert np.ptp([row.draw_rank for row in actual if row.doc_id == 3]) == 1
    assert not fit_importance_model(empty_df, empty_df).log_ratios.any()
    assert resample(empty_df, model, 3).collect() == []


def test_quality_selection_generalizes_to_held_out_documents(
    spark, medium_tables, tmp_path
):
    labels = plans.read_table(spark, medium_tables, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    held_out = (
        plans.quality_selection(spark, str(tmp_path))
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.selected for row in held_out if row.quality == 1]) >= 0.9
    assert np.mean([row.selected for row in held_out if row.quality == 0]) <= 0.35
