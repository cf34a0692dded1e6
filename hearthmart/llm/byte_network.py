"""A convolutional network that classifies fixed-length byte windows.

The architecture is a byte embedding, 1D convolutions with several kernel widths, global max
pooling, and a softmax output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hearthmart.llm.learning import Adam, Weights, log_softmax

PADDING = 0xFF  # This byte never occurs in valid UTF-8.

_CACHE_BLOCK_WINDOWS = 32


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier.

    All filters share one weight matrix sized for the widest kernel; ``mask`` zeroes the unused
    weights of narrower kernels.
    """

    weights: Weights
    mask: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_classes: int,
        widths: Sequence[int],
        filters: int,
        embedding: int,
        random: np.random.Generator,
    ) -> "ByteNetwork":
        """Create a randomly initialised network with ``filters`` filters per kernel width."""
        fan_in = np.repeat(widths, filters) * embedding
        mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = {
            "embedding": random.normal(size=(256, embedding)) * 0.3,
            "filters": random.normal(size=mask.shape) * mask / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": random.normal(size=(len(fan_in), n_classes))
            / np.sqrt(len(fan_in)),
            "output_bias": np.zeros(n_classes),
        }
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()}, mask
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), self.mask.shape[1]), np.float32)
        for start in range(0, len(windows), _CACHE_BLOCK_WINDOWS):
            block = slice(start, start + _CACHE_BLOCK_WINDOWS)
            self._responses(self._patches(windows[block])).max(
                axis=0, out=pooled[block]
            )
        return np.exp(self._classify(pooled)[1])

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss and its gradients.

        With max pooling, gradients flow only through each filter's argmax position.
        """
        rows = np.arange(len(windows))
        patches = self._patches(windows)
        feature_maps = self._responses(patches)
        argmax = feature_maps.argmax(axis=0)
        hidden, log_probs = self._classify(feature_maps.max(axis=0))
        logit_grad = np.exp(log_probs)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ self.weights["output"].T) * (hidden > 0)

        dim = self.weights["embedding"].shape[1]
        ids = windows[
            rows[:, None, None], argmax[:, :, None] + np.arange(len(self.mask) // dim)
        ]
        flat_indices = ids.astype(np.int64)[..., None] * dim + np.arange(dim)
        patch_grad = pooled_grad[:, :, None] * self.weights["filters"].T
        embedding_grad = np.bincount(
            flat_indices.ravel(), patch_grad.ravel(), 256 * dim
        )
        filter_grad = np.einsum(
            "wfk,wf->kf", patches[argmax, rows[:, None]], pooled_grad
        )
        return -float(log_probs[rows, labels].mean()), {
            "embedding": embedding_grad.reshape(256, dim),
            "filters": filter_grad * self.mask,
            "filter_bias": pooled_grad.sum(axis=0),
            "output": hidden.T @ logit_grad,
            "output_bias": logit_grad.sum(axis=0),
        }

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train in place, truncating about a third of the windows to generalise to short texts."""
        optimiser = Adam(self.weights)
        batch_size = 64
        length = windows.shape[1]
        for step in range(steps):
            rows = random.integers(len(windows), size=batch_size)
            cutoffs = random.integers(4, 3 * length, size=batch_size)
            inputs = np.where(
                np.arange(length) < cutoffs[:, None], windows[rows], PADDING
            )
            _, gradients = self.loss_and_gradients(inputs, labels[rows])
            optimiser.step(gradients, rate=0.02 * (1 - step / steps))

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches for the widest kernel, indexed by position and then window."""
        embedding = self.weights["embedding"]
        flat = embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(flat, len(self.mask), axis=1)[
            :, :: embedding.shape[1]
        ]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        flat = patches.reshape(-1, len(self.mask)) @ self.weights["filters"]
        return flat.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.weights["filter_bias"], 0)
        return hidden, log_softmax(
            hidden @ self.weights["output"] + self.weights["output_bias"]
        )
