from dataclasses import replace

import numpy as np
import pytest
from hearthmart.models.support_vectors import SupportVectorModel, SupportVectorRegressor
from tests.brute_force import r_squared
from tests.helpers import create_labelled_vectors_df, values


@pytest.fixture(scope="module")
def two_steps(spark):
    """Dataset whose label is 4 times the first feature plus 2 times the second."""
    x = np.array([[0.0, 0, 7], [0, 1, 7], [1, 0, 7], [1, 1, 7]] * 5)
    return create_labelled_vectors_df(spark, x, x @ [4, 2, 0])


def split_features(tree) -> set[int]:
    return (
        set()
        if isinstance(tree, float)
        else {tree[0]}.union(*map(split_features, tree[2:]))
    )


def test_linear_svr_minimises_epsilon_insensitive_loss(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=300)
    y = 2 * x + rng.normal(0, 0.2, 300) + (rng.random(300) < 0.1) * 5

    def compute_loss(predictions):
        return np.maximum(np.abs(y - predictions) - 0.1, 0).sum(axis=-1)

    df = create_labelled_vectors_df(spark, x[:, None], y)
    model = SupportVectorRegressor("linear", cost=1000.0).fit(df)
    slopes, intercepts = np.meshgrid(
        np.linspace(1.8, 2.2, 81), np.linspace(-0.2, 0.2, 81)
    )
    min_loss = compute_loss(slopes[..., None] * x + intercepts[..., None]).min()
    assert compute_loss(values(model.transform(df), "prediction")) < min_loss * 1.002
    assert compute_loss(np.polyval(np.polyfit(x, y, 1), x)) > min_loss * 1.2


@pytest.mark.parametrize("kernel", ["poly", "rbf"])
def test_nonlinear_kernels_fit_quadratic_target_and_reload(spark, tmp_path, kernel):
    x = np.random.default_rng(8).uniform(-2, 2, (400, 2))
    y = x[:, 0] * x[:, 1] + x[:, 0] ** 2
    df = create_labelled_vectors_df(spark, x, y)
    regressor = SupportVectorRegressor(kernel, cost=1000.0, max_steps=2)
    regressor.fit(df.filter("id >= 100")).save(str(tmp_path / "model"))
    predictions_df = SupportVectorModel.load(str(tmp_path / "model")).transform(
        df.filter("id < 100")
    )
    assert r_squared(y[:100], values(predictions_df, "prediction")) > 0.99
