from functools import partial
from statistics import NormalDist

import numpy as np
import pytest

from hearthmart.plans.houses import diagnostics
from tests import brute_force
from tests.brute_force import assign_consecutive_folds, predict_out_of_fold, r_squared
from tests.plans.houses import NUMERIC_FEATURES_SQL, load_houses

ridge = partial(brute_force.ridge, alpha=1.0)


@pytest.fixture(scope="module")
def houses(messy_dir):
    return load_houses(NUMERIC_FEATURES_SQL, messy_dir)


@pytest.fixture(scope="module")
def label(houses):
    return np.log1p(houses.price)


@pytest.fixture(scope="module")
def predicted(houses, label):
    return ridge(houses.x[~houses.held_out], label[~houses.held_out])(houses.x)


@pytest.mark.job(diagnostics.out_of_fold_predictions, "messy_dir")
def test_out_of_fold_predictions(run, houses, label):
    result = run.frame("house_id")
    train_pdf = result[result.split == "train"]
    test_pdf = result[result.split == "test"]
    folds = assign_consecutive_folds(len(label), 3)
    fold_predictions = [
        ridge(houses.x[folds != i], label[folds != i])(houses.new) for i in range(3)
    ]
    assert train_pdf.fold.tolist() == folds.tolist()
    assert train_pdf.refit_price.isna().all() and test_pdf.fold.isna().all()
    oof_predictions = predict_out_of_fold(ridge, houses.x, label, folds)
    np.testing.assert_allclose(train_pdf.predicted_price, np.expm1(oof_predictions))
    np.testing.assert_allclose(
        test_pdf.predicted_price, np.expm1(fold_predictions).mean(axis=0)
    )
    np.testing.assert_allclose(
        test_pdf.refit_price, np.expm1(ridge(houses.x, label)(houses.new))
    )


@pytest.mark.job(diagnostics.cross_validation_scores, "messy_dir")
def test_cross_validation_scores(run, houses, label):
    result = run.frame("scope").set_index("scope")
    folds = assign_consecutive_folds(len(label), 10)
    oof_predictions = predict_out_of_fold(ridge, houses.x, label, folds)

    def compute_scores(mask):
        y_true = label[mask]
        y_pred = oof_predictions[mask]
        mae_dollars = np.abs(np.expm1(y_true) - np.expm1(y_pred)).mean()
        return [
            len(y_true),
            np.mean((y_true - y_pred) ** 2) ** 0.5,
            r_squared(y_true, y_pred),
            mae_dollars,
        ]

    fold_scores = np.array([compute_scores(folds == fold) for fold in range(10)])
    mean, std = (
        [np.nan, *aggregate(fold_scores[:, 1:], axis=0)]
        for aggregate in (np.mean, np.std)
    )
    assert result.index.tolist() == [*"0123456789", "mean", "pooled", "std"]
    np.testing.assert_allclose(
        result, [*fold_scores, mean, compute_scores(folds >= 0), std]
    )


@pytest.mark.job(diagnostics.fold_count_sweep, "messy_dir")
def test_fold_count_sweep(run, houses, label):
    result = run.frame("folds")
    assert result.folds.tolist() == list(range(3, 10))
    for row in result.itertuples():
        folds = assign_consecutive_folds(len(label), row.folds)
        oof_predictions = predict_out_of_fold(ridge, houses.x, label, folds)
        errors = [
            1 - r_squared(label[folds == i], oof_predictions[folds == i])
            for i in range(row.folds)
        ]
        assert (row.mean_error, row.std_error) == pytest.approx(
            (np.mean(errors), np.std(errors))
        )


@pytest.mark.job(diagnostics.regression_metrics, "messy_dir")
def test_regression_metrics(run, houses, label, predicted):
    result = run.frame("split").set_index("split")
    for split, mask in {"fit": ~houses.held_out, "holdout": houses.held_out}.items():
        price = houses.price[mask]
        predicted_price = np.expm1(predicted[mask])
        mse = np.mean((price - predicted_price) ** 2)
        mae = np.abs(price - predicted_price).mean()
        rmsle = np.mean((label - predicted)[mask] ** 2) ** 0.5
        expected = [
            len(price),
            mse,
            mse**0.5,
            mae,
            rmsle,
            r_squared(price, predicted_price),
        ]
        np.testing.assert_allclose(result.loc[split], expected)


@pytest.mark.job(diagnostics.residual_table, "messy_dir")
def test_residual_table(run, houses, label, predicted):
    result = run.frame("house_id")
    assert (result.split == "holdout").tolist() == houses.held_out.tolist()
    expected = np.column_stack([label, predicted, label - predicted])
    np.testing.assert_allclose(
        result[["actual", "prediction", "residual"]], expected, atol=1e-9
    )


@pytest.mark.job(diagnostics.residual_normality_test, "messy_dir")
def test_residual_normality(run, houses, label):
    result = run.frame("scaling")
    residuals = label - ridge(houses.x, label)(houses.x)
    expected = [
        brute_force.kolmogorov_smirnov(r)
        for r in (residuals, residuals / residuals.std())
    ]
    np.testing.assert_allclose(result[["statistic", "p_value"]], expected, atol=1e-9)


@pytest.mark.job(diagnostics.residual_qq_table, "messy_dir")
def test_residual_qq_table(run, houses, label, predicted):
    result = run.frame("percent")
    probabilities = np.arange(1, 100) / 100
    normal_quantiles = np.array([NormalDist().inv_cdf(p) for p in probabilities])
    sample_quantiles = np.quantile((label - predicted)[houses.held_out], probabilities)
    qq_line = np.polyval(
        np.polyfit(normal_quantiles[[24, 74]], sample_quantiles[[24, 74]], 1),
        normal_quantiles,
    )
    expected = np.column_stack(
        [probabilities * 100, normal_quantiles, sample_quantiles, qq_line]
    )
    np.testing.assert_allclose(result, expected, atol=1e-9)
