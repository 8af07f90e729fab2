"""A convolutional text classifier (Kim, 2014) on hashed word embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewire.llm.arrays import mix
from tidewire.llm.words import Words

ROWS_PER_WORD = 3

_TABLE_ROWS = 1 << 18
_STEM_BYTES = 5
_WORDS_PER_BATCH = 1 << 14
_CONFIDENCE = 3.0


def compute_embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices for each word and the word offsets of each text.

    A word's embedding is the sum of three rows. Two are hashed from the whole word, so that words rarely collide in
    both. The third is hashed from its prefix and is shared with its inflected forms.
    """
    words = Words.and_punctuation(texts)
    hashes = mix(words.hashes())
    indices = np.stack(
        [hashes, hashes >> 32, words.stem_hashes(_STEM_BYTES)], axis=1
    ) & np.uint64(_TABLE_ROWS - 1)
    return indices.astype(np.int32), words.offsets


@dataclass(frozen=True)
class CnnSettings:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 1500
    rate: float = 0.2
    embedding_rate: float = 0.03
    seed: int = 0


class TextCnn:
    """Binary classifier with embeddings, multi-width convolutions, global max pooling, ReLU and a sigmoid output."""

    def __init__(self, settings: CnnSettings):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.settings = settings
        self.span = max(settings.widths)
        self.table = 0.01 * rng.standard_normal(
            (_TABLE_ROWS, settings.dimensions), np.float32
        )
        # All filters are stored at the maximum width. Unused taps of narrower filters are masked to zero.
        self._taps = (np.arange(self.span) < widths[:, None])[:, :, None]
        self.filters = 0.3 * rng.standard_normal(
            (len(widths), self.span, settings.dimensions), np.float32
        )
        self.filters *= self._taps
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.full(len(widths), 0.1, np.float32)
        self.output_bias = np.full(1, -2.0, np.float32)

    def score(self, indices: np.ndarray) -> float:
        """Return the probability of label 1 for one text, given its indices from ``compute_embedding_indices``."""
        return self._probability(self._pool(indices)[0])

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Minimise cross-entropy one text at a time, using SGD for the embeddings and AdaGrad for other weights."""
        if not len(texts):
            return
        self._start_from_counts(texts, labels)
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        weights = [self.filters, self.filter_bias, self.output, self.output_bias]
        accumulators = [np.full_like(weight, 0.1) for weight in weights]
        for _ in range(max(settings.epochs, settings.min_steps // len(texts))):
            for i in rng.permutation(len(texts)):
                gradients, indices, embedding_grads = self.gradients(
                    texts[i], int(labels[i])
                )
                np.subtract.at(
                    self.table,
                    indices,
                    settings.embedding_rate * embedding_grads[:, None],
                )
                for weight, accumulator, gradient in zip(
                    weights, accumulators, gradients
                ):
                    accumulator += gradient**2
                    weight -= settings.rate * gradient / np.sqrt(accumulator)

    def gradients(
        self, indices: np.ndarray, label: int
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Backpropagate the loss for one text.

        Returns the gradients for [filters, filter bias, output, output bias], the embedding indices of the words
        selected by max pooling, and the gradients for those words' embeddings.
        """
        hidden, starts = self._pool(indices)
        error = self._probability(hidden) - label
        bias_grad = error * self.output * (hidden > 0)
        positions = starts[:, None] + np.arange(self.span)
        valid = (positions >= 0) & (positions < len(indices))
        selected = indices[positions[valid]]
        windows = np.zeros_like(self.filters)
        windows[valid] = self._embed(selected)
        delta = bias_grad[:, None, None]
        return (
            [delta * windows * self._taps, bias_grad, error * hidden, error],
            selected,
            (delta * self.filters)[valid],
        )

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.table.take(indices.T, axis=0).sum(axis=0)

    def _pool(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation over the zero-padded text and the start position of that window."""
        filter_ids = np.arange(len(self.filters))
        padding = self.span - 1
        pooled = np.full(len(filter_ids), -np.inf, np.float32)
        starts = np.zeros(len(filter_ids), np.int64)
        for batch_start in range(-padding, max(len(indices), 1), _WORDS_PER_BATCH):
            num_windows = min(_WORDS_PER_BATCH, max(len(indices), 1) - batch_start)
            embeddings = self._embed(
                indices[max(batch_start, 0) : batch_start + num_windows + padding]
            )
            padded = np.zeros((num_windows + padding, self.table.shape[1]), np.float32)
            padded[max(-batch_start, 0) :][: len(embeddings)] = embeddings
            stacked = np.concatenate(
                [padded[tap : tap + num_windows] for tap in range(self.span)], axis=1
            )
            activations = self.filters.reshape(len(filter_ids), -1) @ stacked.T
            max_positions = activations.argmax(axis=1)
            values = activations[filter_ids, max_positions]
            starts = np.where(values > pooled, batch_start + max_positions, starts)
            pooled = np.maximum(values, pooled)
        return np.maximum(pooled + self.filter_bias, 0), starts

    def _probability(self, hidden: np.ndarray) -> float:
        return 0.5 + 0.5 * float(
            np.tanh(0.5 * float(hidden @ self.output + self.output_bias[0]))
        )

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialise embedding dimension 0 from each row's association with label 1, and set the filters to use it.

        Max pooling propagates gradients to only a few words per text. With random initialisation, the model would
        overfit long before finding the few predictive words. Association is measured by the Wilson lower bound.
        """
        doc_freq = np.zeros((2, _TABLE_ROWS))
        for indices, label in zip(texts, labels):
            doc_freq[label, indices.ravel()] += 1
        total = doc_freq.sum(axis=0)
        base_rate = labels.mean()
        margin = _CONFIDENCE * np.sqrt(
            doc_freq.prod(axis=0) / np.maximum(total, 1) + _CONFIDENCE**2 / 4
        )
        lower_bound = (doc_freq[1] + _CONFIDENCE**2 / 2 - margin) / (
            total + _CONFIDENCE**2
        )
        association = np.maximum(lower_bound - base_rate, 0) ** 2
        if association.max() > 1e-6:
            self.table[:, 0] = association / association.max()
        self.filters[:, 0, 0] = 1
