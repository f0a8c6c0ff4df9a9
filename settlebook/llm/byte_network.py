"""A convolutional neural network that classifies byte windows.

The model consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer (Kim, "Convolutional neural networks for sentence classification", 2014).
Narrow filters are zero-padded to the maximum width so that the whole convolution is a single
matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding symbol for window positions past the end of the text. Its embedding is fixed at zero.
PADDING = 256


class ByteNetwork:
    """A randomly initialized CNN with ``filters`` filters for each kernel width in ``widths``."""

    def __init__(
        self,
        classes: int,
        rng: np.random.Generator,
        widths: Sequence[int] = (2, 3, 4),
        filters: int = 16,
        dimensions: int = 8,
    ):
        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.standard_normal((rows, columns), np.float32) * np.float32(scale)

        self._shape = dict(
            classes=classes, widths=widths, filters=filters, dimensions=dimensions
        )
        self.reach = max(widths)
        n_inputs = self.reach * dimensions
        n_features = len(widths) * filters
        self._mask = (
            np.arange(n_inputs)[:, None] < np.repeat(widths, filters) * dimensions
        )
        self.embedding = init_weights(PADDING + 1, dimensions, 0.5)
        self.embedding[PADDING] = 0
        self.filters = init_weights(n_inputs, n_features, n_inputs**-0.5) * self._mask
        self.filter_bias = np.zeros(n_features, np.float32)
        self.output = init_weights(n_features, classes, 0.01)
        self.output_bias = np.zeros(classes, np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def to_dict(self) -> dict:
        """Serialize the network's shape and weights to plain Python values."""
        return {
            "shape": self._shape,
            "weights": [weights.tolist() for weights in self.weights],
        }

    @classmethod
    def from_dict(cls, state: dict) -> ByteNetwork:
        """Restore a network from the output of ``to_dict``."""
        network = cls(rng=np.random.default_rng(0), **state["shape"])
        for weights, values in zip(network.weights, state["weights"], strict=True):
            weights[:] = values
        return network

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in ``weights``."""
        patches, feature_maps = self._convolve(windows)
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_features = grad_logits @ self.output.T * (features > 0)
        max_pos = feature_maps.argmax(axis=0)
        row = np.arange(len(windows))[:, None]
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_pos, row], grad_features) * self._mask
        )
        symbols = windows[
            row[..., None], max_pos[..., None] + np.arange(self.reach)
        ].ravel()
        grad_symbols = (grad_features[..., None] * self.filters.T).reshape(
            len(symbols), -1
        )
        grad_embedding = np.stack(
            [np.bincount(symbols, grad, PADDING + 1) for grad in grad_symbols.T], 1
        )
        grad_embedding[PADDING] = 0
        return [
            grad_embedding,
            grad_filters,
            grad_features.sum(0),
            features.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Sequence[float],
    ) -> None:
        """Run one Adam step per learning rate, each on one (windows, labels) batch."""
        first_moments = [np.zeros_like(weights) for weights in self.weights]
        second_moments = [np.zeros_like(weights) for weights in self.weights]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            bias_corrected_lr = lr * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            gradients = self.gradients(*batch)
            for weights, m, v, grad in zip(
                self.weights, first_moments, second_moments, gradients
            ):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                weights -= bias_corrected_lr * m / (np.sqrt(v) + 1e-8)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, indexed by position and window."""
        ngrams = sliding_window_view(windows.T, self.reach, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
