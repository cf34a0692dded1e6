import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmart.models import moments as moments_module
from hearthmart.models.linear import (
    ElasticNet,
    Lasso,
    LeastSquares,
    LinearModel,
    PartialLeastSquares,
    Ridge,
)
from hearthmart.models.moments import Moments, collect_moments
from tests import brute_force
from tests.helpers import get_executed_plan, values


@pytest.mark.parametrize("fan_in", [16, 2])
def test_moments_match_numpy_regardless_of_merge_depth(problem, monkeypatch, fan_in):
    monkeypatch.setattr(moments_module, "MERGE_FAN_IN", fan_in)
    grouped_moments = collect_moments(problem.table, ["fold", "segment"])
    assert grouped_moments.values("segment") == ["a", "b"]
    for actual, mask in [
        (grouped_moments.outside("fold", 1), problem.folds != 1),
        (grouped_moments.outside("segment", "a"), problem.segments == "b"),
    ]:
        data = np.column_stack([problem.x, problem.y])[mask]
        assert actual.count == len(data)
        np.testing.assert_allclose(actual.mean, data.mean(axis=0))
        np.testing.assert_allclose(
            actual.scatter, np.cov(data.T) * (len(data) - 1), atol=1e-9
        )
        assert actual.varying.tolist() == [True] * 5 + [False, True]


def test_moments_are_correct_when_tasks_flush_full_buffers(problem, monkeypatch):
    monkeypatch.setattr(moments_module, "HELD_PRODUCTS", 100)
    actual = collect_moments(problem.table, ["id"]).total()
    expected = np.cov(problem.x.T) * 120
    np.testing.assert_allclose(actual.feature_scatter, expected, atol=1e-9)


def test_fit_raises_on_empty_input(problem):
    with pytest.raises(ValueError, match="no rows"):
        Ridge().fit(problem.table.filter("id < 0"))


@pytest.mark.parametrize(
    ("regressor", "fit"),
    [
        (LeastSquares(), lambda x, y: brute_force.ridge(x, y, 0, normalize=True)),
        (Ridge(3.0), lambda x, y: brute_force.ridge(x, y, 3.0)),
        (
            Ridge(0.2, normalize=True),
            lambda x, y: brute_force.ridge(x, y, 0.2, normalize=True),
        ),
        (Lasso(0.1), lambda x, y: brute_force.elastic_net(x, y, 0.1)),
        (
            ElasticNet(0.01, True, 0.3),
            lambda x, y: brute_force.elastic_net(x, y, 0.01, 0.3, True),
        ),
        (
            PartialLeastSquares(2),
            lambda x, y: brute_force.partial_least_squares(x, y, 2),
        ),
        (
            PartialLeastSquares(19),
            lambda x, y: brute_force.ridge(x, y, 0, normalize=True),
        ),
    ],
    ids=lambda value: "" if callable(value) else repr(value),
)
def test_regressor_matches_brute_force_fit(problem, regressor, fit):
    model = regressor.fit(problem.table)
    predictions = values(model.transform(problem.table), "prediction")
    np.testing.assert_allclose(
        predictions, fit(problem.x, problem.y)(problem.x), atol=1e-6
    )
    assert model.coefficients[5] == 0


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(2, 40), st.integers(1, 30))
def test_lasso_paths_are_optimal_with_collinear_columns_and_few_rows(
    seed, num_rows, num_features
):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 2, (num_rows, num_features)).astype(float)
    x = np.column_stack([x, x[:, 0], 1 - x[:, -1], x.sum(axis=1)])
    y = rng.normal(size=num_rows) + x[:, 0]
    alphas = np.logspace(-9, 1, 15)
    for alpha, weights in zip(alphas, Lasso().path(Moments.of(x, y), alphas)):
        centred = x - x.mean(axis=0)
        gradient = centred.T @ (centred @ weights - y + y.mean()) / num_rows
        assert brute_force.l1_optimality_gap(gradient, weights, alpha) < 1e-7


@settings(max_examples=150, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(2, 30), st.integers(1, 14))
def test_partial_least_squares_is_stable_when_components_exceed_rank(
    seed, num_rows, rank
):
    rng = np.random.default_rng(seed)
    factors = rng.normal(size=(num_rows, rank)) * 10 ** rng.uniform(-2, 2, rank)
    x = factors @ rng.normal(size=(rank, 120)) + 2000
    y = rng.normal(size=num_rows)
    model = PartialLeastSquares(19).solve(Moments.of(x, y))
    assert np.mean((x @ model.coefficients + model.intercept - y) ** 2) <= y.var()


@pytest.mark.parametrize(
    "regressor", [LeastSquares(), Ridge(), Lasso(), PartialLeastSquares()]
)
def test_constant_features_produce_intercept_only_model(regressor):
    model = regressor.solve(Moments.of(np.ones((3, 2)), np.array([1.0, 2, 6])))
    assert (model.intercept, model.coefficients.tolist()) == (3, [0, 0])


def test_linear_models_reload_and_score_without_python_udfs(problem, tmp_path):
    model = Ridge().fit(problem.table)
    model.save(str(tmp_path / "ridge"))
    scored_df = LinearModel.load(str(tmp_path / "ridge")).transform(problem.table)
    assert values(scored_df, "prediction") == values(
        model.transform(problem.table), "prediction"
    )
    assert "Python" not in get_executed_plan(scored_df)
