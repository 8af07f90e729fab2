"""A document-term matrix partitioned into blocks of whole texts, for per-text and per-word sums.

A plain join shuffles a word's values once per text containing the word. This layout shuffles them once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewire.workspace import materialize


class Block(NamedTuple):
    """A sparse matrix block in coordinate (COO) format.

    Row ``text_of[i]`` of ``texts`` contains the word in row ``word_of[i]`` of ``words``.
    """

    texts: pa.Table
    words: pa.Table
    text_of: np.ndarray
    word_of: np.ndarray

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text_of, word_values.take(self.word_of), len(self.texts)
        )

    def sum_by_word(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.word_of, text_values.take(self.text_of), len(self.words)
        )


@dataclass(frozen=True)
class TextBlocks:
    """Texts that are dictionary-encoded per block.

    ``words`` maps each ``word`` in a ``block`` to a ``slot`` index, and ``texts`` holds the ``slots`` of each text.
    """

    texts: DataFrame
    words: DataFrame

    def map_with(
        self, lookup: DataFrame, func: Callable[[Block], list], schema: str
    ) -> DataFrame:
        """Join each block to ``lookup`` (one row per ``word``) and apply ``func`` to produce the output columns.

        Words missing from ``lookup`` are dropped, as are blocks with no matching words.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(texts: pa.Table, words: pa.Table) -> pa.Table:
            if not len(words):
                return arrow_schema.empty_table()
            slots = texts["slots"].combine_chunks()
            word_indices = pc.index_in(
                slots.flatten(), words["slot"].combine_chunks()
            ).cast(pa.int64())
            text_indices = slots.value_parent_indices().filter(word_indices.is_valid())
            block = Block(
                texts,
                words,
                text_indices.to_numpy(),
                word_indices.drop_null().to_numpy(),
            )
            return pa.table(func(block), schema=arrow_schema)

        # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
        sides = (
            df.toDF(*df.columns) for df in (self.texts, self.words.join(lookup, "word"))
        )
        texts, words = (df.groupBy("block") for df in sides)
        return texts.cogroup(words).applyInArrow(process_block, schema)


def split_into_blocks(
    texts: DataFrame, max_entries: int = 1 << 21, max_words: int = 1 << 17
) -> TextBlocks:
    """Dictionary-encode ``words`` and materialize ``texts`` in blocks, without a shuffle. Other columns pass through.

    A block has about ``max_entries`` words, at most ``max_words`` of them distinct, unless it is one oversized text.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for chunk in _chunk_batches(batches, max_entries)
            for block in _encode_blocks(chunk, max_words)
        )
        for block_id, block in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            yield from block.append_column(
                "block", pa.repeat(block_id, len(block))
            ).to_batches()

    passthrough_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("words").dtypes
    )
    encoded = materialize(
        texts.mapInArrow(
            encode_partition,
            passthrough_ddl + "slots array<int>, slot int, word string, block bigint",
        )
    )
    return TextBlocks(
        encoded.where("slot IS NULL").drop("slot", "word"),
        encoded.where("slot IS NOT NULL").select("block", "slot", "word"),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], max_entries: int
) -> Iterator[pa.Table]:
    chunk, num_entries = [], 0
    for batch in batches:
        chunk.append(batch)
        num_entries += max(len(batch["words"].flatten()), len(batch))
        if num_entries >= max_entries:
            yield pa.Table.from_batches(chunk)
            chunk, num_entries = [], 0
    if num_entries:
        yield pa.Table.from_batches(chunk)


def _encode_blocks(texts: pa.Table, max_words: int) -> Iterator[pa.Table]:
    """Yield one table per block, with a row per text followed by a row per distinct word."""
    all_words = pc.list_flatten(texts["words"])
    vocabulary = all_words.unique()
    if len(vocabulary) > max_words and len(texts) > 1:
        for half in (texts[: len(texts) // 2], texts[len(texts) // 2 :]):
            yield from _encode_blocks(half, max_words)
        return
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(texts["words"]).fill_null(0).to_numpy())
    )
    slots = pa.ListArray.from_arrays(
        offsets, pc.index_in(all_words, vocabulary).combine_chunks()
    )
    dictionary = pa.table(
        {"slot": np.arange(len(vocabulary), dtype=np.int32), "word": vocabulary}
    )
    encoded = texts.drop_columns("words").append_column("slots", slots)
    yield pa.concat_tables([encoded, dictionary], promote_options="default")
