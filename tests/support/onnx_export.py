"""Export a token weight table as a model directory that ``NeuralModel`` or any ONNX runtime can serve.

The network is an embedding lookup followed by a masked sum. It predicts the same labels as the table, so it
provides known expected outputs for testing neural model serving.
"""

import numpy as np
from pyspark.sql import DataFrame

from tidewire.functions.emotions import EMOTIONS
from tidewire.models.neural import NETWORK_FILE, TOKENIZER_FILE
from tidewire.models.token_weights import BIAS_TOKEN
from tidewire.workspace import get_max_broadcast_rows, write_new_file

# ONNX format constants: element types, attribute types, IR version and opset version.
_FLOAT, _INT64 = 1, 7
_INT_ATTRIBUTE, _STRING_ATTRIBUTE = 2, 3
_IR_VERSION, _OPSET = 8, 13

# Contains a space, so it cannot collide with a real token.
_UNKNOWN_TOKEN = "[unknown token]"


def export_weights(weights: DataFrame, model_dir: str) -> None:
    """Export ``weights`` as a tokenizer and an ONNX model to the new directory ``model_dir``."""
    spark = weights.sparkSession
    if weights.count() > get_max_broadcast_rows(spark):
        raise ValueError(
            "The table is too large for one model file; score with TokenWeightModel instead"
        )
    table = weights.toArrow()
    tokens = table["token"].to_pylist()
    matrix = np.column_stack([table[emotion].to_numpy() for emotion in EMOTIONS])
    bias = matrix[[token == BIAS_TOKEN for token in tokens]].sum(axis=0)
    embeddings = np.vstack([np.zeros(len(EMOTIONS)), matrix])
    write_new_file(
        spark,
        f"{model_dir}/{TOKENIZER_FILE}",
        _tokenizer([_UNKNOWN_TOKEN, *tokens]).encode(),
    )
    write_new_file(
        spark, f"{model_dir}/{NETWORK_FILE}", _serialize_model(embeddings, bias)
    )


def _tokenizer(tokens: list[str]) -> str:
    from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(tokens)}, _UNKNOWN_TOKEN
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"[\s\x1c-\x1f]+"), "removed")
    return tokenizer.to_str()


def _serialize_model(embeddings: np.ndarray, bias: np.ndarray) -> bytes:
    """Serialize the model to protobuf, using the field numbers from ``onnx.proto``."""

    def encode_tensor(name: str, values: np.ndarray) -> bytes:
        data = values.astype("<f4").tobytes()
        return _encode_message(
            *((1, size) for size in values.shape), (2, _FLOAT), (8, name), (9, data)
        )

    def encode_value_info(name: str, element_type: int, *dimensions: str) -> bytes:
        shape = _encode_message(
            *((1, _encode_message((2, dimension))) for dimension in dimensions)
        )
        return _encode_message(
            (1, name),
            (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
        )

    def encode_node(
        operator: str, inputs: list[str], output: str, *attributes: bytes
    ) -> bytes:
        return _encode_message(
            *((1, name) for name in inputs),
            (2, output),
            (4, operator),
            *((5, attr) for attr in attributes),
        )

    to_float = _encode_message((1, "to"), (3, _FLOAT), (20, _INT_ATTRIBUTE))
    masked_sum = _encode_message(
        (1, "equation"), (4, "bte,bt->be"), (20, _STRING_ATTRIBUTE)
    )
    graph = _encode_message(
        (1, encode_node("Gather", ["embeddings", "input_ids"], "embedded")),
        (1, encode_node("Cast", ["attention_mask"], "mask", to_float)),
        (1, encode_node("Einsum", ["embedded", "mask"], "sums", masked_sum)),
        (1, encode_node("Add", ["sums", "bias"], "logits")),
        (2, "token_weights"),
        (5, encode_tensor("embeddings", embeddings)),
        (5, encode_tensor("bias", bias)),
        (11, encode_value_info("input_ids", _INT64, "batch", "tokens")),
        (11, encode_value_info("attention_mask", _INT64, "batch", "tokens")),
        (12, encode_value_info("logits", _FLOAT, "batch", "emotions")),
    )
    return _encode_message(
        (1, _IR_VERSION), (7, graph), (8, _encode_message((2, _OPSET)))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
