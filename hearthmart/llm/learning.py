"""NumPy utilities shared by the small models in this package."""

import numpy as np

Weights = dict[str, np.ndarray]

_CACHE_BLOCK_ELEMENTS = 1 << 15


def cache_sized_slices(array: np.ndarray) -> list[slice]:
    """Return row slices small enough to stay in the CPU cache between operations."""
    block_rows = max(_CACHE_BLOCK_ELEMENTS * len(array) // max(array.size, 1), 1)
    return [
        slice(start, start + block_rows) for start in range(0, len(array), block_rows)
    ]


class Adam:
    """The Adam optimiser (Kingma and Ba 2015), updating named arrays in place."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.steps = 0
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}

    def step(self, gradients: Weights, rate: float) -> None:
        """Update the weights from ``gradients`` with learning rate ``rate``."""
        self.steps += 1
        step_size = rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            arrays = self.weights[name], self.means[name], self.squares[name], gradient
            for block in cache_sized_slices(gradient):
                _apply_adam_update(*(array[block] for array in arrays), step_size)


def _apply_adam_update(
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step_size: float,
) -> None:
    delta = gradient - first_moment
    delta *= 0.1
    first_moment += delta
    np.square(gradient, out=delta)
    delta -= second_moment
    delta *= 0.01
    second_moment += delta
    denominator = np.sqrt(second_moment)
    update = step_size * first_moment
    denominator += 1e-8
    update /= denominator
    weights -= update


def log_softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to log-probabilities along ``axis``."""
    shifted = logits - logits.max(axis=axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=axis, keepdims=True))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: np.ndarray | float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its coefficients and intercept.

    Uses Newton's method with a backtracking line search.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    ridge = np.append(np.broadcast_to(penalty, features.shape[1]), 1e-6)

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        return (design @ coefficients.astype(design.dtype)).astype(np.float64)

    def compute_loss(coefficients: np.ndarray) -> float:
        z = compute_logits(coefficients)
        return (
            weights @ (np.logaddexp(0, z) - targets * z) + ridge @ coefficients**2 / 2
        )

    params = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(compute_logits(params))
        gradient = (weights * (probs - targets)).astype(
            design.dtype
        ) @ design + ridge * params
        weighted_design = (
            design
            * np.sqrt(weights * probs * (1 - probs)).astype(design.dtype)[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        previous_loss = compute_loss(params)
        while (new_loss := compute_loss(params - step)) > previous_loss:
            step /= 2
        params = params - step
        if not previous_loss - new_loss > 1e-4 * previous_loss:
            return params[:-1], float(params[-1])
