"""A small convolutional network that classifies windows of bytes.

Bytes are embedded, convolved with filters of several widths and max-pooled over the window. A softmax layer
turns the pooled features into class probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# This byte never occurs in valid UTF-8, so it is safe to use as padding. Its embedding is fixed at zero.
PADDING = 0xFF
FILTER_WIDTHS = (2, 3, 5)
WIDEST_FILTER = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
# Small enough for the intermediate arrays to fit in the CPU cache.
_BYTES_PER_CHUNK = 4096
_LEARNING_RATE = 0.02
# Standard Adam decay rates (beta1, beta2) for the first and second moment estimates.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities for each byte window."""
        chunk_size = max(_BYTES_PER_CHUNK // windows.shape[1], 1)
        pooled = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), chunk_size):
            pooled[start : start + chunk_size] = self._responses(
                _byte_ngrams(windows[start : start + chunk_size])
            ).max(axis=0)
        return self._classify(np.maximum(pooled + self.filter_biases, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the gradients of the mean cross-entropy loss. Only each filter's argmax position contributes."""
        ngrams = _byte_ngrams(windows)
        responses = self._responses(ngrams)
        features = np.maximum(responses.max(axis=0) + self.filter_biases, 0)
        logit_grads = self._classify(features)
        logit_grads[np.arange(len(windows)), labels] -= 1
        logit_grads /= len(windows)

        feature_grads = (logit_grads @ self.class_weights.T) * (features > 0)
        argmax_ngrams = ngrams[
            responses.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        argmax_inputs = self.embeddings[argmax_ngrams].reshape(*feature_grads.shape, -1)
        input_grads = (feature_grads[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.stack(
                [
                    np.bincount(argmax_ngrams.ravel(), column, 256)
                    for column in input_grads.T
                ],
                axis=1,
            ),
            np.einsum("wf,wfi->if", feature_grads, argmax_inputs),
            feature_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
    n_classes: int,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train a network with Adam. `sample_batch` returns a batch of windows and their class labels."""
    rng = np.random.default_rng(seed)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    trainable_masks = [
        (np.arange(256) != PADDING)[:, None].repeat(_EMBEDDING_SIZE, axis=1),
        np.arange(WIDEST_FILTER).repeat(_EMBEDDING_SIZE)[:, None] < widths,
        np.ones(len(widths), bool),
        np.ones((len(widths), n_classes), bool),
        np.ones(n_classes, bool),
    ]
    weights = [
        (rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32)
        for mask in trainable_masks
    ]
    means, mean_squares = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        gradients = vars(ByteNetwork(*weights).gradients(*sample_batch(rng))).values()
        for weight, mask, gradient, mean, mean_square in zip(
            weights, trainable_masks, gradients, means, mean_squares
        ):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - _SQUARE_DECAY) * (gradient**2 - mean_square)
            weight -= step_size * mask * mean / (np.sqrt(mean_square) + 1e-8)
    return ByteNetwork(*weights)


def _byte_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return n-grams of `WIDEST_FILTER` bytes, indexed by (position, window) so pooling reduces over whole rows."""
    return sliding_window_view(windows.T, WIDEST_FILTER, axis=0)
