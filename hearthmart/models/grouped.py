"""Per-group Bayesian linear regression using closed-form posteriors instead of sampling.

A single aggregation reduces the rows to six sufficient statistics per group. All later steps use
that aggregated DataFrame, which stays distributed, so groups may be large, small or numerous.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from hearthmart.functions.sql_text import column, literal
from hearthmart.operators.correlation import compute_regression_moments
from hearthmart.workspace import materialize

_MIN_VARIANCE = 1e-9
# Search bounds (log10) for the ratio of a random effect's variance to the noise variance.
_RATIO_EXPONENTS = (-12.0, 8.0)
_GRID_POINTS = 33
_CELLS_KEPT_AROUND_BEST = 2
_MAX_REFINEMENTS = 8
_DEVIANCE_TOLERANCE = 1e-3


def _group_moments(df: DataFrame, x: str, y: str, group: str) -> DataFrame:
    """Compute the moments, OLS fit and residual sum of squares for each non-null group."""
    moments = compute_regression_moments(
        df.filter(column(group).isNotNull()), x, y, [group]
    ).filter("rows > 0")
    slope = coalesce(try_divide("sxy", "sxx"), lit(0.0))
    return moments.withColumns(
        {
            "own_intercept": col("mean_y") - slope * col("mean_x"),
            "own_slope": slope,
            "own_error": greatest(col("syy") - slope * col("sxy"), lit(0.0)),
        }
    )


class _GroupPrecision:
    """Precision of a group's OLS estimates around the prior means.

    ``a`` and ``b`` are the prior variances of intercept and slope in units of the noise variance.
    ``aa``, ``ab`` and ``bb`` are the entries of the symmetric 2x2 precision matrix.
    """

    def __init__(self, a: Column, b: Column):
        self.a, self.b = a, b
        self.rows = col("rows")
        sum_x = col("rows") * col("mean_x")
        self.sum_xx = col("sxx") + sum_x * col("mean_x")
        gram_det = self.rows * col("sxx")
        self.determinant = 1 + a * self.rows + b * self.sum_xx + a * b * gram_det
        self.aa = (self.rows + b * gram_det) / self.determinant
        self.ab = sum_x / self.determinant
        self.bb = (self.sum_xx + a * gram_det) / self.determinant

    def pull(self, intercept: float, slope: float) -> tuple[Column, Column]:
        """Multiply the precision matrix by the OLS estimates' deviation from the prior means."""
        da = col("own_intercept") - intercept
        db = col("own_slope") - slope
        return self.aa * da + self.ab * db, self.ab * da + self.bb * db

    def posterior(
        self, intercept: float, slope: float, noise_var: Column
    ) -> list[Column]:
        """Return posterior means and standard deviations given prior means and noise variance."""
        score_a, score_b = self.pull(intercept, slope)
        scale = noise_var / self.determinant
        return [
            (intercept + self.a * score_a).alias("intercept"),
            (slope + self.b * score_b).alias("slope"),
            sqrt(scale * self.a * (1 + self.b * self.sum_xx)).alias("intercept_sd"),
            sqrt(scale * self.b * (1 + self.a * self.rows)).alias("slope_sd"),
        ]


def fit_independent_lines(
    df: DataFrame, x: str, y: str, group: str, prior_sd: float = 1.0
) -> DataFrame:
    """Fit a Bayesian linear regression per group with independent N(0, prior_sd) priors.

    The noise variance is estimated from the group's OLS residuals. Estimates are null for a
    group with fewer than three rows, a constant ``x`` or negligible residual variance.
    """
    variance = try_divide("own_error", col("rows") - 2)
    is_estimable = (col("rows") > 2) & (col("sxx") > 0) & (variance >= _MIN_VARIANCE)
    noise_var = col("noise")
    precision = _GroupPrecision(prior_sd**2 / noise_var, prior_sd**2 / noise_var)
    estimates = [
        *precision.posterior(0.0, 0.0, noise_var),
        sqrt(noise_var).alias("noise_sd"),
    ]
    moments_df = _group_moments(df, x, y, group).withColumn(
        "noise", when(is_estimable, variance)
    )
    return moments_df.select(group, "rows", *estimates)


@dataclass(frozen=True)
class SharedLine:
    """Population-level estimates shared by all groups in a hierarchical fit."""

    intercept: float
    slope: float
    noise_variance: float
    intercept_ratio: float
    slope_ratio: float
    deviance: float


@dataclass(frozen=True)
class HierarchicalFit:
    """Per-group estimates (``lines``), population estimates (``shared``) and convergence status."""

    lines: DataFrame
    shared: SharedLine
    converged: bool


def _profile_likelihood(
    moments_df: DataFrame, a_exponents: np.ndarray, b_exponents: np.ndarray
) -> dict[tuple[int, int], SharedLine]:
    """Estimate fixed effects and noise variance over a grid of variance ratios in one pass."""
    grid_df = moments_df.selectExpr(
        "*", f"posexplode({literal(10**a_exponents)}) AS (i, a)"
    )
    grid_df = grid_df.selectExpr(
        "*", f"posexplode({literal(10**b_exponents)}) AS (j, b)"
    )
    precision = _GroupPrecision(col("a"), col("b"))
    score_a, score_b = precision.pull(0.0, 0.0)
    sum_sq = (
        col("own_error") + score_a * col("own_intercept") + score_b * col("own_slope")
    )
    terms = [precision.aa, precision.ab, precision.bb, score_a, score_b, sum_sq]
    sums_df = grid_df.groupBy("i", "j", "a", "b").agg(
        F.sum("rows"), F.sum(log(precision.determinant)), *map(F.sum, terms)
    )
    candidates = {}
    for (
        i,
        j,
        a,
        b,
        num_rows,
        log_determinant,
        aa,
        ab,
        bb,
        *score,
        total_sq,
    ) in sums_df.collect():
        fixed_effects = np.linalg.lstsq([[aa, ab], [ab, bb]], score, rcond=1e-12)[0]
        noise_var = max((total_sq - fixed_effects @ score) / num_rows, _MIN_VARIANCE)
        deviance = num_rows * math.log(noise_var) + log_determinant
        candidates[i, j] = SharedLine(
            *map(float, (*fixed_effects, noise_var, a, b, deviance))
        )
    return candidates


def _refine_grid(exponents: np.ndarray, best: int) -> np.ndarray:
    window = exponents[
        max(best - _CELLS_KEPT_AROUND_BEST, 0) : best + _CELLS_KEPT_AROUND_BEST + 1
    ]
    return np.linspace(window[0], window[-1], _GRID_POINTS)


def fit_hierarchical_lines(
    df: DataFrame, x: str, y: str, group: str
) -> HierarchicalFit:
    """Fit a linear mixed model with normally distributed random intercepts and slopes.

    The fixed effects and the three variances maximise the likelihood with the random effects
    integrated out (Laird and Ware, 1982). Only two variance ratios need a search. Their grid is
    refined until neighbouring points have nearly equal deviance; unlike EM, this does not slow down
    when a variance is 0. Small groups shrink towards the fixed effects, while large groups stay
    close to their OLS estimates.
    """
    moments_df = materialize(_group_moments(df, x, y, group))
    a_exponents = b_exponents = np.linspace(*_RATIO_EXPONENTS, _GRID_POINTS)
    shared, converged = SharedLine(0.0, 0.0, 1.0, 0.0, 0.0, 0.0), False
    for _ in range(_MAX_REFINEMENTS):
        candidates = _profile_likelihood(moments_df, a_exponents, b_exponents)
        if not candidates:
            break
        (i, j), shared = min(
            candidates.items(), key=lambda item: (item[1].deviance, item[0])
        )
        neighbours = [
            fit for (k, m), fit in candidates.items() if abs(k - i) + abs(m - j) == 1
        ]
        converged = all(
            fit.deviance - shared.deviance < _DEVIANCE_TOLERANCE for fit in neighbours
        )
        if converged:
            break
        a_exponents = _refine_grid(a_exponents, i)
        b_exponents = _refine_grid(b_exponents, j)
    precision = _GroupPrecision(lit(shared.intercept_ratio), lit(shared.slope_ratio))
    posterior = precision.posterior(
        shared.intercept, shared.slope, lit(shared.noise_variance)
    )
    return HierarchicalFit(
        moments_df.select(group, "rows", *posterior), shared, converged
    )
