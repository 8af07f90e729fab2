import os
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, table, with_conflicting_columns
from tidewire.llm import plans
from tidewire.llm.piece_models import Piece, PieceKind, PieceModel
from tidewire.llm.sentence_pieces import (
    UNKNOWN_SURFACE,
    UnigramTokenizer,
    decode,
    encode,
)

UNKNOWN = Piece("<unk>", kind=PieceKind.UNKNOWN)


@pytest.fixture(scope="module")
def tokenizer() -> UnigramTokenizer:
    return plans.load_tokenizer()


def build_unigram_model(pieces: list[Piece]) -> bytes:
    """Serialize a SentencePiece unigram model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, kind)
        for text, score, kind in pieces
    )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, b"\x18\1\x98\2\1")
        + encode_field(3, b"\x18\1\x20\0")
    )


def test_token_ids_match_sentencepiece_library(small_tables):
    model = PieceModel.parse(
        Path(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE).read_bytes()
    )
    # SentencePiece sums scores in float32, so round them to multiples of 1/64 to keep the sums exact.
    model_proto = build_unigram_model(
        [
            piece._replace(log_score=round(piece.log_score * 64) / 64)
            for piece in model.pieces
        ]
    )
    texts = pq.read_table(f"{small_tables}/documents.parquet")["text"].to_pylist() + [
        "  two  𒀀 😀\n",
        "",
        " ",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts, num_threads=1
    )
    assert (
        UnigramTokenizer(PieceModel.parse(model_proto))
        .encode(pa.array(texts))
        .to_pylist()
        == expected
    )


@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-9, -1), max_size=12
    ),
    st.lists(st.text("ab é☃", max_size=12), min_size=1, max_size=4),
    st.booleans(),
)
@settings(deadline=None)
def test_encode_finds_highest_scoring_segmentation(scores, texts, add_dummy_prefix):
    pieces = [UNKNOWN, *(Piece(*entry) for entry in scores.items())]
    unknown_score = min(scores.values(), default=0) - 10

    @cache
    def best_score(text: str) -> int:
        candidate_scores = (
            score + best_score(text[len(piece) :])
            for piece, score in scores.items()
            if text.startswith(piece)
        )
        return (
            max([unknown_score + best_score(text[1:]), *candidate_scores])
            if text
            else 0
        )

    encoded = (
        UnigramTokenizer(PieceModel(pieces, add_dummy_prefix))
        .encode(pa.array(texts))
        .to_pylist()
    )
    for text, ids in zip(texts, encoded):
        normalized = (" " * (add_dummy_prefix and text != "") + text).replace(" ", "▁")
        assert sum(
            pieces[piece_id].log_score if piece_id else unknown_score
            for piece_id in ids
        ) == best_score(normalized)


@given(texts=st.lists(st.none() | st.text() | st.text(" ▁a\n"), min_size=1, max_size=5))
@settings(deadline=None)
def test_arbitrary_text_round_trips(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string())))
        .cast(pa.string())
        .to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " x "),
        (3, " x "),
        (4, generate_text(0, 400_000)),
        (5, "a" * 70_000),
    ]
    encoded = encode(
        with_conflicting_columns(table(spark, rows), "token_ids"),
        tokenizer,
        verify=True,
    )
    decoded = (
        decode(encoded.withColumnRenamed("text", "original"), tokenizer)
        .toArrow()
        .to_pylist()
    )
    assert len(decoded) == len(rows)
    for row in decoded:
        assert (
            row["text"] == row["original"]
            and row["round_trip"]
            and row["size"] == "extra"
        )
        assert row["n_tokens"] == len(row["token_ids"] or []) and (
            row["token_ids"] is None
        ) == (row["text"] is None)
    assert encode(table(spark, []), tokenizer).collect() == []


def test_decode_handles_control_tokens_invalid_ids_and_incomplete_utf8(
    spark, tokenizer
):
    bos_id = 1
    eos_id = 2
    letter_a_id = 3 + ord("a")
    lead_byte_id = 3 + 0xC3
    rows = [
        (1, [bos_id, letter_a_id, eos_id]),
        (2, [letter_a_id, None, -1, 10**6]),
        (3, [lead_byte_id]),
    ]
    decoded = (
        decode(table(spark, rows, "n long, token_ids array<int>"), tokenizer)
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in decoded] == ["a", "a" + 3 * UNKNOWN_SURFACE, "�"]


def test_all_documents_round_trip(spark, small_tables):
    result = plans.document_pieces(spark, small_tables)
    documents = plans.read_table(spark, small_tables, "documents")
    assert result.where("round_trip and n_tokens > 0").count() == documents.count()
