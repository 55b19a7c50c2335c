"""A small convolutional network that classifies fixed-length windows of bytes.

The network consists of a byte embedding, convolution filters of several widths, max pooling over
each window, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FILTER_WIDTHS = (2, 3, 4, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
EMBEDDING_DIM = 8
# Each window's leading spaces also right-pad the previous window, so no filter mixes their content.
WINDOW_OVERLAP = MAX_FILTER_WIDTH - 1
WINDOW_BYTES = 32 * MAX_FILTER_WIDTH
WINDOW_STRIDE = WINDOW_BYTES - WINDOW_OVERLAP
SPACE = ord(" ")

BATCH_SIZE = 48
LEARNING_RATE = 0.02
# Adam decay rates for the first and second moment estimates.
ADAM_BETAS = (0.9, 0.99)


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased ``texts`` as rows of ``WINDOW_BYTES`` bytes, and row counts per text."""
    counts = [max(1, -(-len(text) // WINDOW_STRIDE)) for text in texts]
    data = b"".join(
        text.ljust(count * WINDOW_STRIDE) for text, count in zip(texts, counts)
    )
    windows = np.full((sum(counts), WINDOW_BYTES), SPACE, np.uint8)
    windows[:, WINDOW_OVERLAP:] = np.frombuffer(data.lower(), np.uint8).reshape(
        -1, WINDOW_STRIDE
    )
    return windows, np.array(counts, np.int64)


class ByteNetwork(NamedTuple):
    """Network weights. Filters are the columns of one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        batches = (
            windows[start : start + BATCH_SIZE]
            for start in range(0, len(windows), BATCH_SIZE)
        )
        pooled = [
            self._responses(_stream(batch)).max(axis=0).max(axis=1) for batch in batches
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        stream = _stream(windows)
        feature_maps = (
            self._responses(stream)
            .transpose(1, 3, 2, 0)
            .reshape(len(windows), -1, WINDOW_BYTES)
        )
        max_indices = feature_maps.argmax(axis=2)
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices[..., None], 2)[..., 0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Gradients flow only through the receptive field selected by max pooling.
        patch_starts = max_indices + WINDOW_BYTES * np.arange(len(windows))[:, None]
        patches = stream[patch_starts[..., None] + np.arange(MAX_FILTER_WIDTH)]
        inputs = self.embedding[patches].reshape(*max_indices.shape, -1)
        grad_inputs = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_DIM
        )
        return [
            np.stack(
                [np.bincount(patches.ravel(), grad, 256) for grad in grad_inputs.T],
                axis=1,
            ),
            np.einsum("nfi,nf->if", inputs, grad_pooled)
            * _filter_mask(max_indices.shape[1]),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, stream: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, indexed by (phase, window, step, filter).

        Each entry corresponds to byte offset ``step * MAX_FILTER_WIDTH + phase``. Input patches
        within a phase do not overlap, so they can be reshaped into a matrix without copying.
        """
        embedded = self.embedding.take(stream, axis=0)
        size = len(stream) - WINDOW_OVERLAP
        feature_maps = np.empty(
            (MAX_FILTER_WIDTH, size // MAX_FILTER_WIDTH, self.filters.shape[1]),
            embedded.dtype,
        )
        for phase in range(MAX_FILTER_WIDTH):
            inputs = embedded[phase : phase + size].reshape(
                size // MAX_FILTER_WIDTH, -1
            )
            np.matmul(inputs, self.filters, out=feature_maps[phase])
        return feature_maps.reshape(
            MAX_FILTER_WIDTH, size // WINDOW_BYTES, WINDOW_BYTES // MAX_FILTER_WIDTH, -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    n_steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam on random mini-batches.

    About a third of the windows are randomly truncated so the model learns to handle short texts.
    """
    rng = np.random.default_rng(seed)
    network = init_network(filters_per_width, int(labels.max()) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in ADAM_BETAS
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(windows), size=BATCH_SIZE)
        max_lengths = rng.integers(
            WINDOW_OVERLAP + 8, 3 * WINDOW_BYTES, size=(BATCH_SIZE, 1)
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < max_lengths,
            windows[batch_indices],
            np.uint8(SPACE),
        )
        step_size = LEARNING_RATE * (1 - (step - 1) / n_steps)
        step_size *= (1 - ADAM_BETAS[1] ** step) ** 0.5 / (1 - ADAM_BETAS[0] ** step)
        gradients = network.gradients(batch, labels[batch_indices])
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - ADAM_BETAS[0]) * (gradient - m)
            v += (1 - ADAM_BETAS[1]) * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def init_network(
    filters_per_width: int, n_classes: int, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize a network with small random weights and zero biases."""
    n_filters = filters_per_width * len(FILTER_WIDTHS)
    weights = (
        rng.normal(0, 0.3, (256, EMBEDDING_DIM)),
        rng.normal(0, 0.2, (MAX_FILTER_WIDTH * EMBEDDING_DIM, n_filters))
        * _filter_mask(n_filters),
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights))


def _filter_mask(n_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None] < widths * EMBEDDING_DIM


def _stream(windows: np.ndarray) -> np.ndarray:
    return np.append(windows, np.full(WINDOW_OVERLAP, SPACE, np.uint8))
