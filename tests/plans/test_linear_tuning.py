from functools import partial

import numpy as np
import pytest
from hearthmart.plans.houses import features_sql, linear_tuning
from hearthmart.plans.houses.splits import holdout_split
from tests import brute_force
from tests.brute_force import assign_consecutive_folds
from tests.helpers import frame
from tests.plans.houses import load_houses

MEDIAN_ONEHOT_SQL = (
    f"FROM ({features_sql.HOUSE_MATRIX_VARIANTS_SQL}) WHERE variant = 'onehot'"
)
MISSING_DATA_DIR = "/no/such/folder"


def fold_mse(fit, x, y, folds) -> np.ndarray:
    return brute_force.fold_mse(
        y, brute_force.predict_out_of_fold(fit, x, y, folds), folds
    )


def assert_curve_point(point, fit, houses, rtol: float) -> None:
    x = houses.x
    y = np.log(houses.price)
    holdout_mask = houses.held_out
    rmse = fold_mse(fit, x, y, assign_consecutive_folds(len(y), 10)) ** 0.5
    errors = fit(x[~holdout_mask], y[~holdout_mask])(x[holdout_mask]) - y[holdout_mask]
    assert point.cv_rmse == pytest.approx(rmse.mean(), rtol)
    assert point.holdout_mse == pytest.approx(np.mean(errors**2), rtol)


@pytest.mark.job(
    linear_tuning.lasso_validation_curve, "messy_dir", features_dir=MISSING_DATA_DIR
)
def test_lasso_curve_computes_features_when_none_are_saved(run, messy_dir):
    curve = run.frame("step")
    fit = partial(brute_force.elastic_net, alpha=curve.alpha[19])
    assert_curve_point(
        curve.iloc[19], fit, load_houses(MEDIAN_ONEHOT_SQL, messy_dir), 1e-3
    )


@pytest.mark.job(linear_tuning.ridge_holdout_curve, "messy_dir", seed=4)
def test_ridge_holdout_curve(run, spark, messy_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_SPREAD_SQL, messy_dir)
    curve = run.frame("step")
    split_pdf = frame(holdout_split(spark, messy_dir, [30], seed=4), "house_id")
    train_mask = (split_pdf.split == "fit").values
    for point in curve.iloc[[0, 50, 99]].itertuples():
        predict = brute_force.ridge(
            houses.x[train_mask], houses.price[train_mask], point.alpha
        )
        squared_errors = (predict(houses.x) - houses.price) ** 2
        assert point.fit_mse == pytest.approx(squared_errors[train_mask].mean())
        assert point.holdout_mse == pytest.approx(squared_errors[~train_mask].mean())


@pytest.mark.job(linear_tuning.pls_component_curve, "messy_dir")
def test_pls_component_curve(run, messy_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_ONEHOT_SQL, messy_dir)
    curve = run.frame("components")
    assert curve.components.tolist() == list(range(1, 20))
    for num_components in (1, 2, 19):
        fit = partial(brute_force.partial_least_squares, components=num_components)
        errors = fold_mse(fit, houses.x, np.log1p(houses.price), houses.keys % 10)
        assert curve.mean_mse[num_components - 1] == pytest.approx(errors.mean())


@pytest.mark.job(linear_tuning.nested_lasso, "medium_dir")
def test_nested_lasso_excludes_outer_fold_when_selecting_alpha(run, medium_dir):
    houses = load_houses(MEDIAN_ONEHOT_SQL, medium_dir)
    result = run.frame("fold")
    assert result.houses.tolist() == [len(houses.x) // 10] * 10
    summary = run.report("summary")
    assert summary.mean_rmse[0] == pytest.approx(result.rmse.mean())

    train_mask = assign_consecutive_folds(len(houses.x), 10) != 4
    x = houses.x[train_mask]
    y = np.log(houses.price[train_mask])
    alphas = linear_tuning.LASSO_CURVE_ALPHAS
    fit_by_alpha = {
        alpha: partial(brute_force.elastic_net, alpha=alpha) for alpha in alphas
    }
    inner_folds = assign_consecutive_folds(len(y), 3)
    best_alpha = min(
        fit_by_alpha,
        key=lambda alpha: fold_mse(fit_by_alpha[alpha], x, y, inner_folds).mean(),
    )
    errors = fit_by_alpha[best_alpha](x, y)(houses.x[~train_mask]) - np.log(
        houses.price[~train_mask]
    )
    assert result.alpha[4] == best_alpha
    assert result.rmse[4] == pytest.approx(np.mean(errors**2) ** 0.5, 1e-3)


@pytest.mark.job(linear_tuning.regularization_paths, "messy_dir")
def test_regularization_paths_are_optimal_at_every_step(run, messy_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_MEDIAN_RANKED_SQL, messy_dir)
    paths = run.frame("step", "feature")
    non_constant = np.ptp(houses.x, axis=0) > 0
    x = houses.x[:, non_constant] - houses.x[:, non_constant].mean(axis=0)
    y = houses.price - houses.price.mean()
    norms = np.linalg.norm(x, axis=0)

    def compute_optimality_gap(weights, l1, l2) -> float:
        gradient = x.T @ (x @ weights - y) + l2 * weights
        return brute_force.l1_optimality_gap(gradient / norms, weights, l1 / norms)

    for _, step_pdf in paths.groupby("step"):
        assert (
            step_pdf.feature.tolist() == np.array(houses.names)[non_constant].tolist()
        )
        alpha = step_pdf.alpha.iloc[0]
        elastic_penalty = len(y) * step_pdf.elastic_alpha.iloc[0] / 2
        gaps = [
            compute_optimality_gap(step_pdf.ridge.values, 0, alpha * norms**2),
            compute_optimality_gap(step_pdf.lasso.values, len(y) * alpha * norms, 0),
            compute_optimality_gap(
                step_pdf.elastic_net.values, elastic_penalty, elastic_penalty
            ),
        ]
        assert max(gaps) < 1e-8 * np.linalg.norm(y)
    assert not paths[paths.step == 99].lasso.any()
