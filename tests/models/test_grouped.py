import numpy as np
import pandas as pd
import pytest

from hearthmart.models.grouped import fit_hierarchical_lines, fit_independent_lines
from tests.helpers import frame

ESTIMATES = ["intercept", "slope", "intercept_sd", "slope_sd"]


def generate_grouped_data(intercept_sd: float, slope_sd: float) -> pd.DataFrame:
    rng = np.random.default_rng(10)
    group = np.repeat(np.arange(20), [1, 2, 300, *[25] * 17])
    x = rng.integers(1, 11, len(group))
    noiseless_y = (
        rng.normal(11, intercept_sd, 20)[group]
        + rng.normal(0.2, slope_sd, 20)[group] * x
    )
    return pd.DataFrame(
        {"group": group, "x": x, "y": noiseless_y + rng.normal(0, 0.2, len(group))}
    )


def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows.x])


def posterior(
    rows: pd.DataFrame, prior_mean, prior_variances, noise_variance: float
) -> list[float]:
    z = build_design_matrix(rows)
    covariance = np.linalg.inv(
        z.T @ z / noise_variance + np.diag(1 / np.asarray(prior_variances))
    )
    mean = prior_mean + covariance @ z.T @ (rows.y - z @ prior_mean) / noise_variance
    return [*mean, *np.sqrt(np.diag(covariance))]


def deviance(pdf: pd.DataFrame, parameters: np.ndarray) -> float:
    """Compute -2 * log-likelihood from each group's full covariance matrix."""
    total = 0.0
    for _, rows in pdf.groupby("group"):
        z = build_design_matrix(rows)
        covariance = z @ np.diag(parameters[2:4]) @ z.T + parameters[4] * np.eye(
            len(rows)
        )
        residual = rows.y - z @ parameters[:2]
        total += np.linalg.slogdet(covariance)[1] + residual @ np.linalg.solve(
            covariance, residual
        )
    return total


def test_independent_fits_match_exact_posterior(spark):
    pdf = generate_grouped_data(0.3, 0.03)
    estimates_df = fit_independent_lines(
        spark.createDataFrame(pdf), "x", "y", "group", prior_sd=2.0
    )
    actual = frame(estimates_df, "group")
    assert actual[ESTIMATES][:2].isna().all(axis=None)
    for group, rows in list(pdf.groupby("group"))[2:]:
        noise_variance = np.linalg.lstsq(build_design_matrix(rows), rows.y)[1][0] / (
            len(rows) - 2
        )
        expected = posterior(rows, np.zeros(2), [4, 4], noise_variance)
        assert actual[ESTIMATES].iloc[group].tolist() == pytest.approx(expected)


@pytest.mark.parametrize(("intercept_sd", "slope_sd"), [(0.3, 0.03), (0.0, 0.0)])
def test_hierarchical_fit_maximises_likelihood(spark, intercept_sd, slope_sd):
    pdf = generate_grouped_data(intercept_sd, slope_sd)
    fit = fit_hierarchical_lines(spark.createDataFrame(pdf), "x", "y", "group")
    shared = fit.shared
    variances = (
        np.array([shared.intercept_ratio, shared.slope_ratio, 1])
        * shared.noise_variance
    )
    optimum = np.array([shared.intercept, shared.slope, *variances])

    assert fit.converged
    steps = np.diag([0.01, 0.002, *(0.1 * variances)])
    perturbed = [
        *(optimum + steps),
        *(optimum - steps),
        *(optimum + np.diag([0, 0, 1e-3, 1e-5, 0])),
    ]
    assert (
        deviance(pdf, optimum)
        < min(deviance(pdf, parameters) for parameters in perturbed) + 1e-3
    )
    expected = [
        posterior(rows, optimum[:2], optimum[2:4], optimum[4])
        for _, rows in pdf.groupby("group")
    ]
    np.testing.assert_allclose(
        frame(fit.lines, "group")[ESTIMATES], expected, rtol=1e-6
    )


def test_input_without_valid_rows_returns_empty_fit(spark):
    df = spark.createDataFrame(
        [(None, 1, 1), ("a", None, 1)], "group string, x int, y int"
    )
    fit = fit_hierarchical_lines(df, "x", "y", "group")
    assert (fit.lines.collect(), fit.converged) == ([], False)
