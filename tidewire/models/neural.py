"""A pretrained neural text classifier, run on the executors with ONNX Runtime."""

from collections.abc import Iterator, Sequence
from importlib.util import find_spec

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tidewire.functions.emotions import EMOTIONS
from tidewire.models.emotion_model import CONTEXT_TOKENS, EmotionModel
from tidewire.sources.storage import resolve_filesystem

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


class NeuralModel(EmotionModel):
    """A sequence classifier loaded from a folder containing ``model.onnx`` and ``tokenizer.json``.

    The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, and returns one logit
    per emotion in alphabetical order. Each task reads the files directly, so the folder must be on storage shared
    by all executors. ``providers`` selects CPU or GPU execution.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_size: int = 64,
        context: int = CONTEXT_TOKENS,
        providers: Sequence[str] = ("CPUExecutionProvider",),
    ):
        missing = [
            package
            for package in ("onnxruntime", "tokenizers")
            if find_spec(package) is None
        ]
        if missing:
            raise ImportError(
                f"A neural model needs {' and '.join(missing)}; install tidewire[neural]"
            )
        files = [
            resolve_filesystem(spark, f"{folder}/{name}")
            for name in (NETWORK_FILE, TOKENIZER_FILE)
        ]

        @arrow_udf("array<float>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            contents = []
            for file_system, path in files:
                with file_system.open_input_file(path) as file:
                    contents.append(file.read())
            classifier = OnnxClassifier(*contents, context, providers)
            for texts in batches:
                logits = classifier.logits(texts.fill_null("").to_pylist(), batch_size)
                yield pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * len(EMOTIONS), logits.ravel()
                )

        self._score = score

    def with_logits(self, messages: DataFrame) -> DataFrame:
        # Inference costs far more than a shuffle, so repartition to use every core regardless of input partitioning.
        num_partitions = messages.sparkSession.sparkContext.defaultParallelism
        return messages.repartition(num_partitions).withColumn(
            "logits", self._score("message")
        )


class OnnxClassifier:
    """A per-task tokenizer and inference session."""

    def __init__(
        self,
        model_bytes: bytes,
        tokenizer_bytes: bytes,
        context: int,
        providers: Sequence[str],
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._padding = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(context)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            model_bytes, options, list(providers)
        )

    def logits(self, texts: list[str], batch_size: int) -> np.ndarray:
        """Return the logits for each text, batching texts of similar length to minimize padding."""
        encoded = [self._tokenizer.encode(text).ids for text in texts]
        indices_by_length = np.argsort([len(ids) for ids in encoded])
        logits = np.empty((len(texts), len(EMOTIONS)), np.float32)
        for start in range(0, len(texts), batch_size):
            batch_indices = indices_by_length[start : start + batch_size]
            logits[batch_indices] = self._run(
                [encoded[index] for index in batch_indices]
            )
        return logits

    def _run(self, encoded: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in encoded])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(mask.shape, self._padding, np.int64)
        ids[mask] = np.concatenate(encoded)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
