"""Linear regressors fitted in a single pass over the data.

Penalties follow the conventions of common single-machine libraries, so hyperparameters carry over.
The intercept is not penalised. With n rows, sum of squared errors E and coefficients w, the
objectives are:

=============  ==================================================================
``Ridge``      E + alpha * sum(w^2)
``Lasso``      E / (2n) + alpha * sum(|w|)
``ElasticNet`` E / (2n) + alpha * (l1_ratio * sum(|w|) + (1 - l1_ratio) * sum(w^2) / 2)
=============  ==================================================================

``normalize`` applies the penalty to centred features scaled to unit L2 norm. Coefficients are
always reported on the original feature scale, and constant features get a coefficient of 0.
"""

import itertools
from abc import abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from hearthmart.functions.numeric import dot_product
from hearthmart.models import solvers
from hearthmart.models.moments import Moments, collect_moments
from hearthmart.models.shared_rows import Subset, SubsetLearner
from hearthmart.stage import Stage


@dataclass
class LinearModel(Stage, Model):
    """Predicts ``intercept + coefficients . features``."""

    intercept: float
    coefficients: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weighted_sum = dot_product("features", self.coefficients)
        return dataset.withColumn("prediction", weighted_sum + self.intercept)

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error on the rows summarised by ``moments``."""
        return float(
            moments.mse(np.array([self.intercept]), self.coefficients[None])[0]
        )

    def distance(self, other: "LinearModel", moments: Moments) -> float:
        """Compute the RMS difference between the two models' predictions from ``moments``."""
        coef_diff = other.coefficients - self.coefficients
        mean_diff = other.intercept - self.intercept + coef_diff @ moments.feature_mean
        diff_variance = coef_diff @ moments.feature_scatter @ coef_diff / moments.count
        return float(np.sqrt(mean_diff**2 + max(diff_variance, 0.0)))

    def midpoint(self, other: "LinearModel") -> "LinearModel":
        """Return a model that averages the parameters of this model and ``other``."""
        intercept = (self.intercept + other.intercept) / 2
        return LinearModel(intercept, (self.coefficients + other.coefficients) / 2)


def sorted_coefficients(
    model: LinearModel, feature_names: Sequence[str], mask: Iterable[bool] | None = None
) -> list[dict]:
    """Return report rows sorted by ascending coefficient, optionally filtered by ``mask``."""
    pairs = zip(model.coefficients.tolist(), feature_names, strict=True)
    sorted_pairs = sorted(pairs if mask is None else itertools.compress(pairs, mask))
    return [
        {"feature": name, "coefficient": value, "kept": value != 0, "place": rank}
        for rank, (value, name) in enumerate(sorted_pairs, start=1)
    ]


class _ScaledNormalEquations:
    """Normal equations for the non-constant features, each scaled to unit L2 norm."""

    def __init__(self, moments: Moments):
        self._varying = moments.varying
        scatter = moments.feature_scatter[self._varying][:, self._varying]
        self.lengths = np.sqrt(np.diag(scatter))
        self.gram = scatter / np.outer(self.lengths, self.lengths)
        self.target = moments.scatter[:-1, -1][self._varying] / self.lengths

    def coefficients(self, solutions: np.ndarray) -> np.ndarray:
        """Convert each solution to original-scale coefficients, with 0 for constant features."""
        coefficients = np.zeros((len(solutions), len(self._varying)))
        coefficients[:, self._varying] = solutions / self.lengths
        return coefficients


class MomentRegressor(Stage, SubsetLearner, Estimator):
    """A regressor fitted from the data's moments alone, so many fits can share one scan."""

    @abstractmethod
    def _coefficients(self, moments: Moments) -> np.ndarray:
        """Compute the coefficient of each feature."""

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model to the rows summarised by ``moments``."""
        coefficients = self._coefficients(moments)
        return LinearModel(float(moments.intercepts(coefficients)), coefficients)

    def fit_subset(self, subset: Subset) -> LinearModel:
        return self.solve(subset.measured(collect_moments).total())


@dataclass
class LeastSquares(MomentRegressor):
    """Ordinary least squares; collinear features get the minimum-norm solution after scaling."""

    def _coefficients(self, moments: Moments) -> np.ndarray:
        equations = _ScaledNormalEquations(moments)
        solution = solvers.solve_min_norm(equations.gram, equations.target)
        return equations.coefficients(solution[None])[0]


@dataclass
class PenalisedRegressor(MomentRegressor):
    """Least squares with regularisation strength ``alpha``."""

    alpha: float = 1.0
    normalize: bool = False

    @abstractmethod
    def _penalty_mix(self, num_rows: float) -> tuple[float, float]:
        """Return the weights of sum(|w|) and sum(w^2) / 2 per unit of alpha, relative to E / 2."""

    def path(self, moments: Moments, alphas: Sequence[float]) -> np.ndarray:
        """Return one row of coefficients per alpha, warm-started from the next larger alpha."""
        equations = _ScaledNormalEquations(moments)
        l1_weight, l2_weight = self._penalty_mix(moments.count)
        scale = (
            np.ones_like(equations.lengths) if self.normalize else 1 / equations.lengths
        )
        solutions = np.zeros((len(alphas), len(scale)))
        solution = np.zeros_like(scale)
        for i in np.argsort(alphas)[::-1]:
            l1 = alphas[i] * l1_weight * scale
            l2 = alphas[i] * l2_weight * scale**2
            solution = solvers.solve_elastic_net(
                equations.gram, equations.target, l1, l2, solution
            )
            solutions[i] = solution
        return equations.coefficients(solutions)

    def _coefficients(self, moments: Moments) -> np.ndarray:
        return self.path(moments, [self.alpha])[0]


@dataclass
class Ridge(PenalisedRegressor):
    """L2-regularised regression, which shrinks all coefficients."""

    def _penalty_mix(self, num_rows: float) -> tuple[float, float]:
        return 0.0, 1.0

    def path(self, moments: Moments, alphas: Sequence[float]) -> np.ndarray:
        """Return one row of coefficients per alpha.

        With ``normalize``, all features have the same penalty, so work is shared across alphas.
        """
        if not self.normalize or len(alphas) == 1 or min(alphas) <= 0:
            return super().path(moments, alphas)
        equations = _ScaledNormalEquations(moments)
        solutions = solvers.ridge_path(
            equations.gram, equations.target, np.asarray(alphas)
        )
        return equations.coefficients(solutions)


@dataclass
class Lasso(PenalisedRegressor):
    """L1-regularised regression, which sets weak coefficients to exactly 0."""

    def _penalty_mix(self, num_rows: float) -> tuple[float, float]:
        return num_rows, 0.0


@dataclass
class ElasticNet(PenalisedRegressor):
    """Regression with combined L1 and L2 penalties."""

    l1_ratio: float = 0.5

    def _penalty_mix(self, num_rows: float) -> tuple[float, float]:
        return num_rows * self.l1_ratio, num_rows * (1 - self.l1_ratio)


@dataclass
class PartialLeastSquares(MomentRegressor):
    """Regression on latent components of the standardised features that covary with the label."""

    components: int = 2

    def path(self, moments: Moments) -> np.ndarray:
        """Return one row of coefficients for each component count from 1 to ``components``."""
        equations = _ScaledNormalEquations(moments)
        return equations.coefficients(
            solvers.partial_least_squares_path(
                equations.gram, equations.target, self.components
            )
        )

    def _coefficients(self, moments: Moments) -> np.ndarray:
        return self.path(moments)[-1]
