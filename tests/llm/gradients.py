"""Finite-difference gradient checks for neural networks."""

from collections.abc import Callable

import numpy as np
import pytest

from hearthmart.llm.learning import Weights


def assert_gradients(
    weights: Weights, gradients: Weights, loss_fn: Callable[[], float]
) -> None:
    """Assert that each gradient matches the finite difference of the loss along its direction."""
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        step = 1e-6 * gradient / np.linalg.norm(gradient)
        base_loss = loss_fn()
        weights[name] += step
        assert loss_fn() - base_loss == pytest.approx(
            (step * gradient).sum(), rel=1e-3
        ), name
        weights[name] -= step
