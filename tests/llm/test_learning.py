import tracemalloc

import numpy as np

from hearthmart.llm.learning import Adam


def test_adam_step_matches_update_rule_without_copying_weights():
    weights, gradient = (
        np.random.default_rng(0).normal(size=(2, 20_000, 24)).astype(np.float32)
    )
    step_size = 0.01 * (1 - 0.99) ** 0.5 / (1 - 0.9)
    expected = weights - step_size * (0.1 * gradient) / (
        np.sqrt(0.01 * gradient**2) + 1e-8
    )
    optimiser = Adam({"layer": weights})
    tracemalloc.start()
    try:
        optimiser.step({"layer": gradient}, rate=0.01)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(weights, expected)
    assert peak_bytes < weights.nbytes / 2
