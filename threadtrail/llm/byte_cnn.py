"""A convolutional network that classifies fixed-length windows of UTF-8 bytes.

Filters of several widths slide over the one-hot encoded bytes of a window. Each feature map is max-pooled
and passed through a ReLU into a softmax layer (Kim, "Convolutional neural networks for sentence
classification", 2014). With one-hot input, a convolution reduces to a sum of table lookups.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtrail.llm.arrays import (
    concat_bytes,
    lengths_of,
    offsets,
    row_indices,
    concat_ranges,
)
from threadtrail.llm.training import Adam, softmax

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
# This byte never occurs in UTF-8.
PADDING = 0xFF
BATCH_WINDOWS = 64

_IS_LETTER_BYTE = np.array(
    [0x80 <= byte < PADDING or bytes([byte]).isalpha() for byte in range(256)]
)
_SPACE_UNLESS_LETTER = np.where(_IS_LETTER_BYTE, np.arange(256), 0x20).astype(np.uint8)


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into consecutive windows, and return them with the count per text (at least one).

    Case, digits and ASCII punctuation indicate style more than language, so they are normalized away.
    """
    texts = pc.utf8_lower(texts)
    lengths = lengths_of(texts)
    counts = np.maximum(1, -(-lengths // WINDOW_BYTES))
    remaining = np.repeat(lengths, counts) - WINDOW_BYTES * concat_ranges(0, counts)
    windows = np.full((len(remaining), WINDOW_BYTES), PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = _SPACE_UNLESS_LETTER[
        concat_bytes(texts)
    ]
    return windows, counts


def is_letter(windows: np.ndarray) -> np.ndarray:
    return _IS_LETTER_BYTE[windows]


def _window_weights(windows: np.ndarray) -> np.ndarray:
    """Weight each window by its number of letter bytes, plus an epsilon to avoid zero weights."""
    return np.count_nonzero(_IS_LETTER_BYTE[windows], axis=1) + 1e-6


class ByteNetwork:
    """A byte-level CNN with `n_filters` filters per width and randomly initialized weights."""

    def __init__(self, n_classes: int, n_filters: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.filters = [self._noise(width, 256, n_filters) for width in WIDTHS]
        self.filter_bias = np.zeros(len(WIDTHS) * n_filters, np.float32)
        self.output = self._noise(len(WIDTHS) * n_filters, n_classes)
        self.output_bias = np.zeros(n_classes, np.float32)

    def _noise(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, 0.1, shape).astype(np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return the feature maps for each filter width, indexed by position, window and filter."""
        columns = windows.T.astype(np.intp, order="C")
        feature_maps = []
        for kernel in self.filters:
            n_positions = len(columns) - len(kernel) + 1
            feature_map = kernel[0].take(columns[:n_positions], axis=0)
            for shift in range(1, len(kernel)):
                feature_map += kernel[shift].take(
                    columns[shift : shift + n_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _pooled(self, feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.hstack([fmap.max(axis=0) for fmap in feature_maps]) + self.filter_bias, 0
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        batches = np.split(windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS))
        logits = np.vstack(
            [self._pooled(self._responses(batch)) @ self.output for batch in batches]
        )
        return softmax(logits + self.output_bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's class probabilities, averaged over its windows and weighted by letter count."""
        windows, counts = split_into_windows(texts)
        weighted = (
            self.window_probabilities(windows) * _window_weights(windows)[:, None]
        )
        totals = np.add.reduceat(weighted, offsets(counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the `parameters`."""
        feature_maps = self._responses(windows)
        pooled = self._pooled(feature_maps)
        logit_grads = softmax(pooled @ self.output + self.output_bias)
        logit_grads[np.arange(len(windows)), classes] -= 1
        logit_grads /= len(windows)
        pooled_grads = (logit_grads @ self.output.T) * (pooled > 0)

        kernel_grads = [np.zeros_like(kernel) for kernel in self.filters]
        for kernel_grad, fmap, pooled_grad in zip(
            kernel_grads, feature_maps, np.hsplit(pooled_grads, len(WIDTHS))
        ):
            max_positions = fmap.argmax(axis=0)
            for shift, tap_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(windows, max_positions + shift, axis=1)
                np.add.at(
                    tap_grad, (input_bytes, np.arange(tap_grad.shape[1])), pooled_grad
                )
        return [
            *kernel_grads,
            pooled_grads.sum(axis=0),
            pooled.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def fit(self, texts: pa.Array, classes: np.ndarray, n_steps: int) -> "ByteNetwork":
        """Train on batches of windows, sampling uniformly over classes and over the texts in each class.

        A quarter of the windows are truncated, so that the network also learns to classify short texts.
        """
        windows, counts = split_into_windows(texts)
        text_idx = row_indices(counts)
        weights = _window_weights(windows)
        weights /= (np.bincount(text_idx, weights) * np.bincount(classes)[classes])[
            text_idx
        ]
        optimizer = Adam(self.parameters, 0.03, n_steps)
        for batch_idx in self._random.choice(
            len(windows), (n_steps, BATCH_WINDOWS), p=weights / weights.sum()
        ):
            ends = self._random.integers(4, 4 * WINDOW_BYTES, (BATCH_WINDOWS, 1))
            batch = np.where(
                np.arange(WINDOW_BYTES) < ends, windows[batch_idx], PADDING
            )
            optimizer.step(self.gradients(batch, classes[text_idx[batch_idx]]))
        return self
