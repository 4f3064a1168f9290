"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

A word vector is the sum of a few embedding rows, selected by hashing the word and its prefixes. No vocabulary is
stored, a single hash collision cannot make two words identical, and unseen inflections share rows with their stem.
Convolution filters of several widths are followed by max pooling and a logistic output layer.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import sizes_to_offsets, hash_spans, mix64, find_true_runs
from tillbook.llm.letters import fold_letters

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
PREFIX_LENGTHS = (4, 6)

# The embedding table takes 32 MB. Its last row is a zero vector used for padding.
_BUCKET_BITS = 20
_PADDING_INDEX = 1 << _BUCKET_BITS
_ROWS_PER_WORD = 2 + len(PREFIX_LENGTHS)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORDS_AT_ONCE = 1 << 16

# Restricts each filter to its own width within a maximum-width window.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)

_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
# Smoothing pseudo-count: an embedding row seen in this many texts has its initial class association halved.
_UNCERTAINTY_PENALTY = 8


def hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the embedding indices of each text's words, followed by one full window of padding."""
    letters, offsets = fold_letters(texts)
    starts, ends = find_true_runs(letters != 0, offsets)

    def hash_prefixes(stops: np.ndarray) -> np.ndarray:
        return hash_spans(
            letters.view(np.uint8), starts * letters.itemsize, stops * letters.itemsize
        )

    word_hashes = hash_prefixes(ends)
    features = [
        word_hashes,
        mix64(word_hashes),
        *(
            mix64(hash_prefixes(np.minimum(ends, starts + n)) + n)
            for n in PREFIX_LENGTHS
        ),
    ]
    word_offsets = np.searchsorted(starts, offsets)
    padding_offsets = np.arange(len(offsets)) * _MAX_FILTER_WIDTH
    rows = np.full(
        (_ROWS_PER_WORD, len(starts) + padding_offsets[-1]), _PADDING_INDEX, np.int32
    )
    positions = np.arange(len(starts)) + np.repeat(
        padding_offsets[:-1], np.diff(word_offsets)
    )
    for row, hashes in zip(rows, features, strict=True):
        row[positions] = hashes >> 64 - _BUCKET_BITS
    return [
        rows[:, start:end] for start, end in pairwise(word_offsets + padding_offsets)
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class TextCnn:
    """The CNN weights. Methods expect texts in the format returned by ``hashed_words``."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(row, axis=0) for row in rows)
        return np.hstack(
            [
                vectors[i : len(vectors) - _MAX_FILTER_WIDTH + 1 + i]
                for i in range(_MAX_FILTER_WIDTH)
            ]
        )

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the logit of each text. Activations are computed in chunks to bound memory use."""
        rows = np.hstack(texts)
        offsets = sizes_to_offsets([text.shape[1] for text in texts])
        cross_text_windows = (
            offsets[1:-1, None] - np.arange(1, _MAX_FILTER_WIDTH)
        ).ravel()
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1] - _MAX_FILTER_WIDTH + 1, _WORDS_AT_ONCE):
            activations = (
                self.filters
                @ self._windows(
                    rows[:, start : start + _WORDS_AT_ONCE + _MAX_FILTER_WIDTH - 1]
                ).T
            )
            end = start + activations.shape[1]
            activations[
                :,
                cross_text_windows[
                    (cross_text_windows >= start) & (cross_text_windows < end)
                ]
                - start,
            ] = -np.inf
            text_indices = np.flatnonzero((offsets[:-1] < end) & (offsets[1:] > start))
            maxima = np.maximum.reduceat(
                activations, np.maximum(offsets[text_indices] - start, 0), axis=1
            )
            pooled[:, text_indices] = np.maximum(pooled[:, text_indices], maxima)
        return (
            np.maximum(pooled.T + self.filter_bias, 0).astype(float) @ self.output
            + self.output_bias
        )

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the log-loss gradients of ``dense_weights``, the embedding indices to update, and their gradients.

        Max pooling backpropagates only through the window with each filter's highest activation.
        """
        windows, rows = [], []
        for text in texts:
            candidates = self._windows(text)
            max_indices = (self.filters @ candidates.T).argmax(axis=1)
            windows.append(candidates[max_indices])
            rows.append(text[:, max_indices[:, None] + np.arange(_MAX_FILTER_WIDTH)])
        windows, rows = np.array(windows), np.array(rows)
        hidden = np.maximum((windows * self.filters).sum(axis=2) + self.filter_bias, 0)
        errors = sigmoid(hidden @ self.output + self.output_bias) - labels
        conv_grads = errors[:, None] * self.output * (hidden > 0)
        filter_grads = (conv_grads[..., None] * windows).sum(axis=0) * _FILTER_MASK
        word_grads = (conv_grads[..., None] * self.filters).reshape(
            len(texts), 1, -1, _MAX_FILTER_WIDTH, EMBEDDING_DIM
        )
        embedding_grads = np.broadcast_to(word_grads, (*rows.shape, EMBEDDING_DIM))[
            rows != _PADDING_INDEX
        ]
        dense_grads = [
            filter_grads,
            conv_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return dense_grads, rows[rows != _PADDING_INDEX], embedding_grads


def _positive_class_scores(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Score each embedding row's association with the positive class from 0 to 1, shrinking rare rows towards 0."""
    class_counts = np.zeros((2, _PADDING_INDEX + 1), np.float32)
    for text, label in zip(texts, labels, strict=True):
        class_counts[label][text] += 1
    total = class_counts.sum(axis=0)
    prior = labels.mean()
    association = (class_counts[1] - prior * total) / (
        (1 - prior) * (total + _UNCERTAINTY_PENALTY)
    )
    return np.maximum(association, 0) ** 2


def _init_network(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize small random weights, with positive-class scores in one embedding dimension that all filters use.

    With fully random initialization, max pooling selects arbitrary words in long texts and the network fits those.
    """
    class_scores = _positive_class_scores(texts, labels)
    embeddings = rng.standard_normal((_PADDING_INDEX + 1, EMBEDDING_DIM), np.float32)
    embeddings *= 0.005
    embeddings[:, 0] = class_scores
    embeddings[_PADDING_INDEX] = 0
    filters = rng.standard_normal(_FILTER_MASK.shape, np.float32) * 0.1
    filters[:, ::EMBEDDING_DIM] += 0.5
    num_filters = len(filters)
    bias = rng.uniform(-0.5, 0, num_filters).astype(np.float32)
    return TextCnn(
        embeddings,
        filters * _FILTER_MASK,
        bias,
        np.full(num_filters, 8 / num_filters),
        np.array([-3.0]),
    )


def train_cnn(
    texts: list[np.ndarray], labels: np.ndarray, steps: int = 300, seed: int = 0
) -> TextCnn:
    """Train with Adam for the dense weights and sparse SGD for the embeddings. Labels must include both 0 and 1."""
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    moments = [np.zeros((2, *weights.shape)) for weights in network.dense_weights]
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        dense_grads, rows, embedding_grads = network.gradients(
            [texts[index] for index in batch], labels[batch]
        )
        np.subtract.at(
            network.embeddings,
            rows,
            (_LEARNING_RATE * embedding_grads).astype(np.float32),
        )
        for weights, grad, (mean, mean_square) in zip(
            network.dense_weights, dense_grads, moments, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.001 * (grad**2 - mean_square)
            weights -= (
                _LEARNING_RATE
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8)
            )
    return network
