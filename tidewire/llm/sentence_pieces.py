"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tidewire.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)
from tidewire.llm.double_array import DoubleArrayTrie
from tidewire.llm.frames import Columns, add_columns, slice_by_size
from tidewire.llm.piece_models import Piece, PieceKind, PieceModel

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "

_SPACE = ord(" ")
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16


class UnigramTokenizer:
    """Segment text into the pieces with the highest total log score. Ties prefer the longer final piece.

    An out-of-vocabulary character falls back to one byte piece per byte, or to the unknown piece if the model has
    no byte pieces. The space marker in a piece matches only a space, so a literal marker in the input also falls
    back to bytes. With byte pieces, every text round-trips exactly.
    """

    def __init__(self, model: PieceModel):
        surfaces = [_decode_piece(piece) for piece in model.pieces]
        kinds = np.array([piece.kind for piece in model.pieces])
        matchable_ids = np.flatnonzero(
            np.isin(kinds, [PieceKind.NORMAL, PieceKind.USER_DEFINED])
        )
        self._trie = DoubleArrayTrie.build(
            {surfaces[piece_id]: piece_id for piece_id in matchable_ids}
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._scores = np.array([piece.log_score for piece in model.pieces], np.float64)
        self._fallback_score = (
            self._scores[matchable_ids].min(initial=0) - _FALLBACK_PENALTY
        )
        self._unknown = int(np.flatnonzero(kinds == PieceKind.UNKNOWN)[0])
        self._byte_pieces = np.full(256, self._unknown, np.int32)
        for piece_id in np.flatnonzero(kinds == PieceKind.BYTE):
            self._byte_pieces[surfaces[piece_id][0]] = piece_id
        self._leading_marker = model.leading_marker
        self._pieces_span_words = any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in matchable_ids
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids. Each distinct word is segmented only once."""
        data, offsets = text_bytes(texts)
        if self._leading_marker:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        paths = [
            self._best_paths(words.dictionary[chunk])
            for chunk in slice_by_size(words.dictionary, _LATTICE_BYTES)
        ]
        ids, path_offsets = flatten_lists(
            pa.chunked_array(paths, pa.list_(pa.int32())).combine_chunks()
        )
        path_indices = words.indices.to_numpy()
        lengths = np.diff(path_offsets)[path_indices]
        text_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, offsets)
        ]
        return to_list_array(
            ids[concat_ranges(path_offsets[path_indices], lengths)],
            text_offsets,
            texts.is_null(),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes."""
        ids, offsets = flatten_lists(token_ids)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        ).astype(np.int32)
        data, piece_offsets = text_bytes(self._surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets])
        if self._leading_marker:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(token_ids.is_null(), None, texts)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each lattice edge's start, end, id and score. A fallback is penalised only on its first byte."""
        starts, ends, ids = matches = self._trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        unmatched = np.ones(len(data), bool)
        unmatched[starts[ends - starts == 1]] = False
        unmatched = np.flatnonzero(unmatched)
        fallbacks = np.stack(
            [unmatched, unmatched + 1, self._byte_pieces[data[unmatched]]],
            dtype=np.int32,
        )
        scores = np.concatenate(
            [
                np.where(
                    _is_continuation_byte(data[unmatched]), 0, self._fallback_score
                ),
                self._scores.take(ids),
            ]
        )
        return *np.concatenate([fallbacks, matches], axis=1), scores

    def _best_paths(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(words)
        starts, ends, ids, scores = self._lattice(data, offsets)
        path = _viterbi(starts, ends, scores, len(data))
        path = path[
            (ids[path] != self._unknown) | ~_is_continuation_byte(data[starts[path]])
        ]
        return to_list_array(ids[path], np.searchsorted(starts[path], offsets))


def encode(
    documents: DataFrame, tokenizer: UnigramTokenizer, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trip``, which is true if the ids decode back to the original text. Null text
    yields null ids and empty text an empty array; both have 0 tokens. Duplicate rows are preserved, and other
    columns pass through unless an output column has the same name.
    """

    def tokenize(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        columns = [ids, ids.value_lengths().fill_null(0)]
        return (
            [*columns, pc.equal(tokenizer.decode(ids), texts).fill_null(True)]
            if verify
            else columns
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return add_columns(documents, tokenize, schema, col("text").cast("binary"))


def decode(df: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``text`` column. A null array yields null text.

    Control pieces are skipped. A null or out-of-range id decodes as the unknown piece, and byte pieces that form
    invalid UTF-8 decode as U+FFFD.
    """
    decoded_df = add_columns(
        df, lambda ids: [tokenizer.decode(ids)], "text binary", col("token_ids")
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _viterbi(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the best path from 0 to ``size``. Ties prefer the last incoming edge listed.

    A position that no edge crosses is a cut point and lies on every path. The segments between cut points are
    therefore independent, and are processed together, one byte per vectorised step.
    """
    positions = np.arange(size + 1, dtype=np.int32)
    max_ends = np.zeros(size + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut = np.maximum.accumulate(max_ends) <= positions
    depths = ends - np.maximum.accumulate(np.where(is_cut, positions, 0)).take(starts)
    sources = np.where(is_cut, 0, positions).take(starts)

    best_scores = np.full(size + 1, -np.inf)
    best_scores[0] = 0
    edges_by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    offset = 0
    for count in np.bincount(depths)[1:].tolist():
        edges = edges_by_depth[offset : offset + count]
        offset = offset + count
        np.maximum.at(
            best_scores, ends[edges], best_scores.take(sources[edges]) + scores[edges]
        )

    best_edges = np.flatnonzero(
        best_scores.take(sources) + scores == best_scores.take(ends)
    )
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)
    on_path = np.zeros(size + 1, bool)
    frontier = np.flatnonzero(is_cut)
    while len(frontier := frontier[frontier > 0]):
        on_path[frontier] = True
        frontier = sources[backpointers[frontier]]
    return backpointers[on_path]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _decode_piece(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    if piece.kind == PieceKind.UNKNOWN:
        return UNKNOWN_SURFACE.encode()
    return (
        b""
        if piece.kind == PieceKind.CONTROL
        else piece.text.replace(SPACE_MARKER, " ").encode()
    )
