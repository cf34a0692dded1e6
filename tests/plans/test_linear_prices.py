from functools import partial

import numpy as np
import pytest

from hearthmart.plans.houses import features_sql, linear_prices, tier_prices
from hearthmart.plans.houses.pricing import predict_with_saved_model
from hearthmart.plans.houses.tables import read_test
from tests import brute_force
from tests.helpers import frame, run_sql, values
from tests.plans.houses import load_houses, get_verified_prices


@pytest.fixture(scope="module")
def onehot(medium_dir):
    return load_houses(features_sql.HOUSE_FEATURES_ONEHOT_SQL, medium_dir)


def assert_prices_match_fit(fit, prices, houses, rtol: float) -> None:
    expected = np.expm1(houses.holdout_and_test(fit, np.log1p(houses.price)))
    np.testing.assert_allclose(prices.predicted_price, expected, rtol)


def fold_mse(fit, houses, num_folds: int) -> np.ndarray:
    label = np.log1p(houses.price)
    folds = brute_force.assign_consecutive_folds(len(houses.x), num_folds)
    return brute_force.fold_mse(
        label, brute_force.predict_out_of_fold(fit, houses.x, label, folds), folds
    )


@pytest.mark.job(linear_prices.price_least_squares, "medium_dir")
def test_least_squares(run, onehot):
    prices = get_verified_prices(run)
    fit = partial(brute_force.ridge, alpha=0, normalize=True)
    assert_prices_match_fit(fit, prices, onehot, rtol=1e-4)
    rmse = fold_mse(fit, onehot, 10) ** 0.5
    reported_rmse = run.report("fold_scores").rmse
    np.testing.assert_allclose(reported_rmse, [*rmse, rmse.mean(), rmse.std()], 1e-6)
    assert len(run.table("new_gaps")) > 0


@pytest.mark.job(linear_prices.price_least_squares, "messy_dir")
def test_least_squares_handles_more_features_than_rows(run):
    assert get_verified_prices(run).predicted_price.notna().all()


@pytest.mark.job(linear_prices.price_ridge, "messy_dir")
def test_ridge_selects_alpha_with_lowest_cv_error(run, messy_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_ONEHOT_SQL, messy_dir)
    prices = get_verified_prices(run)
    candidates = run.report("candidates")
    best_step = candidates.test_mse.idxmin()
    assert len(candidates) == 100
    assert prices.alpha.unique() == pytest.approx([candidates.alpha[best_step]])
    for step in (30, 99, best_step):
        fit = partial(brute_force.ridge, alpha=candidates.alpha[step], normalize=True)
        assert candidates.test_mse[step] == pytest.approx(
            fold_mse(fit, houses, 5).mean()
        )
    assert_prices_match_fit(fit, prices, houses, rtol=1e-8)


@pytest.mark.job(linear_prices.price_lasso, "medium_dir")
def test_lasso_predictions_match_saved_model_and_coefficient_report(
    run, spark, onehot, medium_dir
):
    prices = get_verified_prices(run)
    (alpha,) = prices.alpha.unique()
    fit = partial(brute_force.elastic_net, alpha=alpha, normalize=True)
    assert_prices_match_fit(fit, prices, onehot, rtol=1e-3)
    assert onehot.holdout_r2(prices) > 0.8
    test_prices = prices[prices.split == "test"].predicted_price

    predictions_df = predict_with_saved_model(
        read_test(spark, medium_dir), str(run.folder)
    )
    saved_model_prices = values(
        predictions_df.select("house_id", "predicted_price"),
        "predicted_price",
        "house_id",
    )
    np.testing.assert_allclose(saved_model_prices, test_prices, rtol=0, atol=1)

    report = frame(linear_prices.lasso_coefficient_report(spark, medium_dir), "place")
    assert report.coefficient.is_monotonic_increasing
    assert len(report) == (np.ptp(onehot.x, axis=0) > 0).sum()
    assert (
        0 < report.kept_count[0] == np.count_nonzero(report.coefficient) < len(report)
    )
    weights = report.set_index("feature").coefficient.reindex(
        onehot.names, fill_value=0
    )
    reconstructed_prices = np.expm1(onehot.new @ weights + report.intercept[0])
    np.testing.assert_allclose(reconstructed_prices, test_prices, rtol=0, atol=1.01)


@pytest.mark.job(linear_prices.price_elastic_net, "medium_dir")
def test_elastic_net(run, onehot):
    prices = get_verified_prices(run)
    best_params = {"alpha": prices.alpha[0], "l1_ratio": prices.l1_ratio[0]}
    fit = partial(brute_force.elastic_net, **best_params, normalize=True)
    assert_prices_match_fit(fit, prices, onehot, rtol=1e-3)
    assert onehot.holdout_r2(prices) > 0.8
    assert len(run.report("candidates")) == 500


@pytest.mark.job(linear_prices.price_partial_least_squares, "medium_dir")
def test_partial_least_squares(run, onehot):
    prices = get_verified_prices(run)
    assert_prices_match_fit(
        partial(brute_force.partial_least_squares, components=2), prices, onehot, 1e-8
    )


@pytest.mark.job(linear_prices.price_four_column_baseline, "medium_dir")
def test_baseline_uses_only_four_columns(run, onehot, medium_dir):
    prices = get_verified_prices(run)
    assert 0.45 < onehot.holdout_r2(prices) < 0.7
    test_pdf = (
        run_sql("FROM house_test", medium_dir)
        .to_pandas()
        .merge(prices[prices.split == "test"])
    )
    groups = test_pdf.groupby(
        ["neighborhood", "yr_sold", "mo_sold", "overall_qual"], dropna=False
    )
    assert (groups.predicted_price.nunique() == 1).all()


@pytest.mark.job(tier_prices.price_by_tier, "medium_dir")
def test_trains_a_separate_model_per_tier(run, medium_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_RANKED_SQL, medium_dir)
    prices = get_verified_prices(run)
    assert prices.tier.isna().any()
    assert run.report("fold_scores").groupby("tier").size().tolist() == [12] * 3
    scored_pdf = run.table("holdout_residuals").dropna()
    assert (
        brute_force.r_squared(scored_pdf.label.values, scored_pdf.prediction.values)
        > 0.75
    )
    assert prices.predicted_price.isna().equals(prices.tier.isna())
    tiers_sql = "FROM house_train LEFT JOIN neighborhood_tiers USING (neighborhood) ORDER BY house_id"
    tiers = run_sql(tiers_sql, medium_dir).to_pandas().tier.values
    for tier, holdout_pdf in prices[prices.split == "holdout"].groupby("tier"):
        train_mask = (tiers == tier) & ~houses.held_out
        holdout_mask = (tiers == tier) & houses.held_out
        predict = brute_force.ridge(
            houses.x[train_mask], np.log(houses.price[train_mask]), 0, True
        )
        np.testing.assert_allclose(
            holdout_pdf.predicted_price, np.exp(predict(houses.x[holdout_mask])), 1e-4
        )


@pytest.mark.job(tier_prices.price_tuned_by_tier, "medium_dir")
def test_each_tier_is_tuned_separately_and_predicts_with_best_params(run, medium_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_RANKED_SQL, medium_dir)
    prices = run.frame("model", "split", "house_id")
    assert prices.alpha.isna().equals(prices.tier.isna())
    assert prices.groupby("model").l1_ratio.max().tolist()[1:] == [1, 0]
    assert len(run.export("lasso/predictions")) == len(houses.new)
    tiers_sql = "FROM house_train LEFT JOIN neighborhood_tiers USING (neighborhood) ORDER BY house_id"
    tier_mask = run_sql(tiers_sql, medium_dir).to_pandas().tier.values == "best"
    x = houses.x[tier_mask]
    y = np.log(houses.price[tier_mask])
    holdout_mask = houses.held_out[tier_mask]
    holdout_pdf = prices.query(
        "model == 'ridge' and split == 'holdout' and tier == 'best'"
    )
    folds = brute_force.assign_consecutive_folds(len(y), 5)
    alpha = holdout_pdf.alpha.iloc[0]

    def compute_cv_mse(penalty: float) -> float:
        fit = partial(brute_force.ridge, alpha=penalty, normalize=True)
        return brute_force.fold_mse(
            y, brute_force.predict_out_of_fold(fit, x, y, folds), folds
        ).mean()

    grid_ratio = 10 ** (9 / 99)
    assert compute_cv_mse(alpha) <= min(
        map(
            compute_cv_mse,
            [alpha * grid_ratio, max(alpha / grid_ratio, 1e-7), 1e-7, 100],
        )
    )
    predict = brute_force.ridge(x[~holdout_mask], y[~holdout_mask], alpha, True)
    np.testing.assert_allclose(
        holdout_pdf.predicted_price, np.exp(predict(x[holdout_mask])), 1e-6
    )


@pytest.mark.job(tier_prices.tier_penalty_search, "medium_dir")
def test_penalty_search_returns_best_params_per_tier(run):
    best = run.frame("tier", "model")
    assert best.model.tolist() == ["elastic_net", "lasso", "ridge"] * 3
    assert best.l1_ratio.notna().tolist() == [True, False, False] * 3
    assert ((best.train_rmse < best.test_rmse) & (best.test_rmse < 0.2)).all()


@pytest.mark.job(linear_prices.price_pca_ridge, "messy_dir", variance_share=0.999)
def test_ridge_on_principal_components(run, messy_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_SPREAD_SQL, messy_dir)
    prices = run.frame("house_id")
    train_mask = ~houses.held_out
    _, singular_values, components = np.linalg.svd(
        houses.x[train_mask] - houses.x[train_mask].mean(axis=0)
    )
    num_components = (
        np.argmax(np.cumsum(singular_values**2) > 0.999 * np.sum(singular_values**2))
        + 1
    )
    x_pca = houses.x @ components[:num_components].T
    expected = brute_force.ridge(x_pca[train_mask], houses.price[train_mask], 100)(
        x_pca
    )
    assert prices.components.unique().tolist() == [num_components]
    np.testing.assert_allclose(prices.predicted_price, expected)


@pytest.mark.job(linear_prices.price_support_vectors, "medium_dir")
def test_support_vector_regression_generalizes_to_holdout(run, onehot):
    prices = run.frame("kernel")
    scores = {
        kernel: onehot.holdout_r2(pdf) for kernel, pdf in prices.groupby("kernel")
    }
    assert list(scores) == ["linear", "poly", "rbf"]
    assert min(scores.values()) > 0.6
