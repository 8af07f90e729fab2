"""Tests for document-term matrix blocks and the subject model's shuffle volume. All texts are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support.records import create_df
from tests.support.shuffles import count_shuffled_rows
from tidewire.models import subjects
from tidewire.models.text_blocks import Block, split_into_blocks

VOCABULARY = ["".join(letters) for letters in product("qxz", "abcde", "fghj")]
MESSAGES, WORDS_EACH = 3000, 12


@pytest.fixture
def messages(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)
    return create_df(
        spark,
        [(" ".join(rng.sample(VOCABULARY, WORDS_EACH)),) for _ in range(MESSAGES)],
        "message string",
    )


def test_splitting_into_small_blocks_preserves_all_words(spark, as_if_large):
    rng = random.Random(2)
    texts = [
        None,
        [],
        VOCABULARY,
        *(rng.sample(VOCABULARY, rng.randrange(8)) for _ in range(200)),
    ]
    texts_df = create_df(spark, enumerate(texts), "weight int, words array<string>")
    blocks = split_into_blocks(texts_df, max_entries=40, max_words=20)
    assert blocks.texts.count() == len(texts)
    assert blocks.words.groupBy("block").count().where("count > 20").select(
        "count"
    ).collect() == [(len(VOCABULARY),)]

    def sum_weights(block: Block) -> list:
        word_counts = block.sum_by_text(np.ones(len(block.words)))
        return [
            block.words["word"],
            block.sum_by_word(word_counts * block.texts["weight"].to_numpy()),
        ]

    known_words = set(VOCABULARY[::7])
    expected = Counter()
    for weight, words in enumerate(texts):
        matched_words = known_words.intersection(words or [])
        expected.update(dict.fromkeys(matched_words, weight * len(matched_words)))
    partial_sums_df = blocks.map_with(
        create_df(spark, zip(known_words), "word string"),
        sum_weights,
        "word string, weight double",
    )
    assert (
        dict(partial_sums_df.groupBy("word").agg(F.sum("weight")).collect()) == expected
    )


def test_subject_discovery_shuffles_per_message_not_per_word(spark, messages, tmp_path):
    shuffled_rows = count_shuffled_rows(
        spark, tmp_path, lambda: subjects.discover_subjects(messages, count=2, passes=2)
    )
    assert MESSAGES <= shuffled_rows < MESSAGES * WORDS_EACH


def make_subjects(spark, words: list[tuple]) -> subjects.SubjectModel:
    words_df = create_df(
        spark, words, "word string, subject int, strength double, telling boolean"
    )
    return subjects.SubjectModel(words_df.withColumn("count", lit(1)))


def test_subject_assignment_shuffles_per_message_not_per_word(
    spark, messages, tmp_path
):
    model = make_subjects(
        spark,
        [(word, 1 + index % 8, 1.0, True) for index, word in enumerate(VOCABULARY)],
    )
    assert (
        MESSAGES
        <= count_shuffled_rows(
            spark, tmp_path, lambda: model.assign(messages).collect()
        )
        < 4 * MESSAGES
    )


def test_distinctive_words_take_precedence_and_larger_subject_wins_ties(spark):
    distinctive_words = [
        ("ball", 1, 1.0, True),
        ("soup", 2, 1.0, True),
        ("tax", 3, 0.5, True),
    ]
    model = make_subjects(spark, [*distinctive_words, ("warm", 2, 5.0, False)])
    expected = {
        "soup ball": (1, "ball", True),
        "ball warm soup": (2, "soup", True),
        "warm tax": (3, "tax", True),
        "warm": (2, "soup", False),
        **dict.fromkeys(["unknown", "", None], (1, "ball", False)),
    }
    assignments = model.assign(
        create_df(spark, zip([*expected] * 2), "message string")
    ).collect()
    assert Counter(map(tuple, assignments)) == {
        (text, *result): 2 for text, result in expected.items()
    }
