"""A neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax: first
the token's frequency class, then the token within that class, so a prediction costs about
O(sqrt(vocabulary size)). An *example* is a row of token ids with the masked target in the middle.
"""

from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from hearthmart.llm.learning import Adam, Weights, cache_sized_slices

_SCORING_BATCH_SIZE = 8_192
_SMALLEST_BATCH, _LARGEST_BATCH = 128, 8_192
_CACHE_LINE = 64


class _BufferPool:
    """Named matrix buffers, reused across batches to avoid page faults on new allocations."""

    def __init__(self, dtype: np.dtype):
        self._dtype, self._memory = dtype, {}

    def get(self, name: str, num_rows: int, num_cols: int) -> np.ndarray:
        if len(self._memory.get(name, ())) < num_rows * num_cols:
            buffer = np.empty(2 * num_rows * num_cols + _CACHE_LINE, self._dtype)
            self._memory[name] = buffer[
                -buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :
            ]
        return self._memory[name][: num_rows * num_cols].reshape(num_rows, num_cols)


class _HierarchicalSoftmax:
    """Index layout of the class and within-class softmaxes for a sorted batch of target tokens.

    Logit matrices have shape (units, rows), and those of all ``groups`` are concatenated into one
    vector of length ``size``. Each group holds slices for its rows, its units and its span of that
    vector. ``class_picks`` and ``picks`` give the index of each row's target in the flattened class
    and token logits, respectively.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        rows = np.arange(len(tokens))
        starts = np.searchsorted(tokens, bounds)
        sizes = np.diff(starts)
        classes = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.append(0, np.cumsum(sizes * np.diff(bounds)))
        self.size = int(offsets[-1])
        self.class_picks = classes * len(tokens) + rows
        local_indices = (
            (tokens - bounds[classes]) * sizes[classes] + rows - starts[classes]
        )
        self.picks = offsets[classes] + local_indices
        slices = [
            starmap(slice, pairwise(edges.tolist()))
            for edges in (starts, bounds, offsets)
        ]
        self.groups = [
            group for group in zip(*slices) if group[0].stop > group[0].start
        ]


@dataclass(frozen=True)
class WindowNetwork:
    """Masked-token model; class ``c`` covers ids ``[class_bounds[c], class_bounds[c + 1])``."""

    weights: Weights
    class_bounds: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        context_radius: int,
        embedding: int,
        hidden: int,
        seed: int,
    ) -> "WindowNetwork":
        """Initialise a network equivalent to the unigram model of ``counts``.

        The embedding table has one extra, input-only padding token for positions outside a text.
        """
        rng = np.random.default_rng(seed)
        cumulative_mass = np.cumsum(np.sqrt(counts))
        thresholds = np.linspace(0, cumulative_mass[-1], int(np.sqrt(len(counts))) + 1)[
            1:-1
        ]
        bounds = np.unique(
            [0, *np.searchsorted(cumulative_mass, thresholds), len(counts)]
        )
        input_dim = 2 * context_radius * embedding
        weights = {
            "embedding": rng.normal(size=(len(counts) + 1, embedding)) * 0.1,
            "hidden": rng.normal(size=(input_dim, hidden)) / np.sqrt(input_dim),
            "hidden_bias": np.zeros(hidden),
            "class": np.zeros((len(bounds) - 1, hidden)),
            "class_bias": np.log(np.add.reduceat(counts, bounds[:-1])),
            "token": np.zeros((len(counts), hidden)),
            "token_bias": np.log(counts),
        }
        return cls(
            {name: array.astype(np.float32) for name, array in weights.items()}, bounds
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([array.ravel() for array in self.weights.values()])

    def with_flat(self, vector: np.ndarray) -> "WindowNetwork":
        """Return a network of the same shape with weights from a vector in :meth:`flat` order."""
        parts = np.split(
            vector, np.cumsum([array.size for array in self.weights.values()])[:-1]
        )
        pairs = zip(self.weights.items(), parts, strict=True)
        weights = {
            name: part.reshape(old.shape).astype(old.dtype)
            for (name, old), part in pairs
        }
        return WindowNetwork(weights, self.class_bounds)

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the log-probability of each example's target token given its context."""
        result = np.zeros(len(examples))
        buffers = self._arrays()
        sort_order = np.argsort(_target_tokens(examples), kind="stable")
        for start in range(0, len(examples), _SCORING_BATCH_SIZE):
            rows = sort_order[start : start + _SCORING_BATCH_SIZE]
            batch = examples.take(rows, axis=0)
            log_probs = np.zeros(len(rows))
            _, hidden = self._forward(_context_tokens(batch), buffers)
            softmax = _HierarchicalSoftmax(_target_tokens(batch), self.class_bounds)
            logits, log_norm = self._class_logits(hidden, buffers)
            log_probs += logits.take(softmax.class_picks) - log_norm
            logits, log_norm = self._token_logits(hidden, softmax, buffers)
            log_probs += logits.take(softmax.picks) - log_norm
            result[rows] = log_probs
        return result

    def gradients(self, examples: np.ndarray) -> Weights:
        """Compute the gradient of the mean negative log-likelihood."""
        return self._gradients(examples, self._arrays())

    def train(self, examples: np.ndarray, rate: float) -> None:
        """Train in place for one epoch over ``examples`` with an increasing batch size."""
        optimiser = Adam(self.weights)
        buffers = self._arrays()
        offset = 0
        while offset < len(examples):
            batch_size = int(np.clip(offset // 16, _SMALLEST_BATCH, _LARGEST_BATCH))
            optimiser.step(
                self._gradients(examples[offset : offset + batch_size], buffers), rate
            )
            offset += batch_size

    def _arrays(self) -> _BufferPool:
        return _BufferPool(self.weights["embedding"].dtype)

    def _gradients(self, examples: np.ndarray, buffers: _BufferPool) -> Weights:
        batch = examples.take(
            np.argsort(_target_tokens(examples), kind="stable"), axis=0
        )
        context = _context_tokens(batch)
        inputs, hidden = self._forward(context, buffers)
        grads = {name: np.zeros_like(array) for name, array in self.weights.items()}
        hidden_error = buffers.get("hidden_error", *hidden.shape)
        softmax = _HierarchicalSoftmax(_target_tokens(batch), self.class_bounds)
        error, log_norm = self._class_logits(hidden, buffers)
        for unit in error:
            unit -= log_norm
            np.exp(unit, out=unit)
        error.ravel()[softmax.class_picks] -= 1
        np.matmul(error, hidden, out=grads["class"])
        np.add.reduce(error, axis=1, out=grads["class_bias"])
        np.matmul(error.T, self.weights["class"], out=hidden_error)
        hidden_error += self._token_slopes(hidden, softmax, grads, buffers)
        hidden_error *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads["hidden"] = inputs.T @ hidden_error
        grads["hidden_bias"] = np.einsum("ij->j", hidden_error)
        input_error = np.matmul(hidden_error, self.weights["hidden"].T, out=inputs)
        _scatter_add_rows(grads["embedding"], context.ravel(), input_error)
        for grad in grads.values():
            grad /= len(batch)
        return grads

    def _forward(
        self, context: np.ndarray, buffers: _BufferPool
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated context embeddings and the hidden-layer activations."""
        input_dim, hidden_dim = self.weights["hidden"].shape
        inputs = buffers.get("inputs", len(context), input_dim)
        embedded = inputs.reshape(*context.shape, -1)
        # Use mode="clip" because take buffers its output in the default mode.
        self.weights["embedding"].take(context, axis=0, out=embedded, mode="clip")
        hidden = buffers.get("hidden", len(context), hidden_dim)
        np.matmul(inputs, self.weights["hidden"], out=hidden)
        hidden += self.weights["hidden_bias"]
        return inputs, np.tanh(hidden, out=hidden)

    def _class_logits(
        self, hidden: np.ndarray, buffers: _BufferPool
    ) -> tuple[np.ndarray, ...]:
        """Return logits of shape (classes, rows) and the log normaliser for each example."""
        weights = self.weights["class"]
        logits = np.matmul(
            weights, hidden.T, out=buffers.get("logits", len(weights), len(hidden))
        )
        max_logits = np.full(len(hidden), -np.inf, logits.dtype)
        # Process one unit at a time because the full matrix does not fit in the CPU cache.
        for unit, bias in zip(logits, self.weights["class_bias"], strict=True):
            unit += bias
            np.maximum(max_logits, unit, out=max_logits)
        sum_exp = np.zeros_like(max_logits)
        exp_logits = np.empty_like(max_logits)
        for unit in logits:
            unit -= max_logits
            sum_exp += np.exp(unit, out=exp_logits)
        return logits, np.log(sum_exp)

    def _token_logits(
        self, hidden: np.ndarray, softmax: _HierarchicalSoftmax, buffers: _BufferPool
    ) -> tuple[np.ndarray, ...]:
        """Return the flattened logits of all groups and the log normaliser for each example."""
        weights = self.weights["token"]
        biases = self.weights["token_bias"][:, None]
        (logits,), exp_sums = buffers.get("logits", 1, softmax.size), []
        for rows, units, span in softmax.groups:
            group_logits = logits[span].reshape(units.stop - units.start, -1)
            np.matmul(weights[units], hidden[rows].T, out=group_logits)
            group_logits += biases[units]
            group_logits -= np.maximum.reduce(group_logits)
            exp_sums.append(np.add.reduce(np.exp(group_logits)))
        return logits, np.log(np.concatenate(exp_sums))

    def _token_slopes(
        self,
        hidden: np.ndarray,
        softmax: _HierarchicalSoftmax,
        grads: Weights,
        buffers: _BufferPool,
    ) -> np.ndarray:
        """Write the token layer's gradients to ``grads`` and return its backpropagated error."""
        errors, log_norm = self._token_logits(hidden, softmax, buffers)
        group_errors = [
            errors[span].reshape(u.stop - u.start, -1) for _, u, span in softmax.groups
        ]
        for (rows, _, _), error in zip(softmax.groups, group_errors):
            error -= log_norm[rows]
        np.exp(errors, out=errors)[softmax.picks] -= 1
        hidden_error = buffers.get("token_error", *hidden.shape)
        for (rows, units, _), error in zip(softmax.groups, group_errors):
            np.matmul(error, hidden[rows], out=grads["token"][units])
            np.add.reduce(error, axis=1, out=grads["token_bias"][units])
            np.matmul(error.T, self.weights["token"][units], out=hidden_error[rows])
        return hidden_error


def _scatter_add_rows(
    table: np.ndarray, row_ids: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the rows of ``table`` at ``row_ids``, accumulating duplicate indices."""
    values = values.reshape(len(row_ids), -1)
    if table.shape[1] % 2 == 0:
        # View column pairs as complex numbers to add two columns at a time.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    flat_indices = np.arange(table.size).reshape(table.shape)
    for chunk in cache_sized_slices(values):
        np.add.at(
            table.ravel(),
            flat_indices.take(row_ids[chunk], axis=0).ravel(),
            values[chunk].ravel(),
        )


def _target_tokens(examples: np.ndarray) -> np.ndarray:
    return examples[:, examples.shape[1] // 2]


def _context_tokens(examples: np.ndarray) -> np.ndarray:
    return np.delete(examples, examples.shape[1] // 2, axis=1).astype(np.intp)
