"""Tests that rows round-trip unchanged through each file format."""

from itertools import product

import pytest

from tests.support.compare import assert_same_rows
from tests.support.records import create_df
from tidewire.tables.formats import FORMATS

EDGE_CASE_STRINGS = [
    "",
    "a",
    ",",
    '"',
    "\\",
    "\r",
    "\n",
    " ",
    "#",
    "\x00",
    "\x85",
    "\ufeff",
]


@pytest.mark.parametrize("name", FORMATS)
def test_special_character_combinations_round_trip(spark, tmp_path, name):
    texts = [None, *map("".join, product(EDGE_CASE_STRINGS, repeat=3))]
    expected = list(zip(range(len(texts)), texts, reversed(texts)))
    df = create_df(spark, expected, "id bigint, middle string, last string")
    file_format = FORMATS[name]
    file_format.configure(file_format.storable(df).write).save(str(tmp_path / name))
    assert_same_rows(file_format.read(spark, str(tmp_path / name), df.schema), expected)
