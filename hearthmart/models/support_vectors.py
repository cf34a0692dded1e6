"""Distributed support vector regression, trained on the full dataset.

The dual problem needs a kernel value for each pair of rows, so the primal is solved instead:
kernels become explicit feature maps, and the loss is minimised by iteratively reweighted least
squares, with one scan per iteration. The Gaussian kernel is approximated by random Fourier
features (Rahimi and Recht, 2007).
"""

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from hearthmart.models.blocks import Block, map_features
from hearthmart.models.linear import Ridge
from hearthmart.models.moments import (
    Moments,
    BlockTransform,
    collect_moments,
    collect_grouped_moments,
)
from hearthmart.stage import Stage

KERNELS = ("linear", "poly", "rbf")

# Smoothing radius around the loss's non-differentiable points, in label standard deviations.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class KernelFeatureMap:
    """Standardises features and expands them so that a linear model acts like a kernel machine."""

    kernel: str
    center: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, block: np.ndarray) -> np.ndarray:
        scaled = (block - self.center) / self.scale
        if self.kernel == "poly":
            left_idx, right_idx = np.triu_indices(scaled.shape[1])
            return np.column_stack([scaled, scaled[:, left_idx] * scaled[:, right_idx]])
        if self.kernel == "rbf":
            angles = scaled @ self.frequencies
            return np.column_stack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )
        return scaled


@dataclass
class SupportVectorModel(Stage, Model):
    """Predicts a linear function of the mapped features."""

    feature_map: KernelFeatureMap
    intercept: float
    coefficients: np.ndarray
    converged: bool = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_map = self.feature_map
        coefficients = self.coefficients
        # A row-wise sum guarantees identical results for identical rows; a matrix product does not.
        weighted_sum = map_features(
            lambda block: (feature_map(block) * coefficients).sum(1)[:, None]
        )
        return dataset.withColumn("prediction", weighted_sum[0] + self.intercept)


def _quadratic_bound(
    feature_map: KernelFeatureMap,
    intercept: float,
    coefficients: np.ndarray,
    epsilon: float,
    smoothing: float,
    block: Block,
) -> Block:
    """Build the weighted least-squares problem that majorises the loss at the current residuals.

    The loss is (|r - epsilon| + |r + epsilon|) / 2 up to a constant, and each absolute value is
    bounded above by a quadratic.
    """
    mapped = feature_map(block.matrix())
    labels = block.labels
    residuals = labels - intercept - mapped @ coefficients
    upper_dist = np.maximum(np.abs(residuals - epsilon), smoothing)
    lower_dist = np.maximum(np.abs(residuals + epsilon), smoothing)
    targets = labels - epsilon * (lower_dist - upper_dist) / (lower_dist + upper_dist)
    return Block.dense(mapped, targets, (1 / upper_dist + 1 / lower_dist) / 4)


@dataclass
class SupportVectorRegressor(Stage, Estimator):
    """Minimise ``cost * sum(max(0, |error| - epsilon)) + sum(w^2) / 2``.

    ``kernel`` is ``linear``, ``poly`` (all terms up to degree 2) or ``rbf``. Fitting stops when an
    iteration changes the predictions by less than ``tolerance`` label standard deviations.
    """

    kernel: str = "rbf"
    cost: float = 1.0
    epsilon: float = 0.1
    gamma: float = 0.1
    frequencies: int = 48
    max_steps: int = 30
    tolerance: float = 1e-3
    seed: int = 0

    def _fit(self, dataset: DataFrame) -> SupportVectorModel:
        if self.kernel not in KERNELS:
            raise ValueError(f"kernel must be one of {KERNELS}, not {self.kernel!r}.")
        input_moments = collect_moments(dataset).total()
        stddevs = np.sqrt(np.diag(input_moments.scatter) / input_moments.count)
        *scale, label_scale = np.where(stddevs > 0, stddevs, 1.0)
        draws = np.random.default_rng(self.seed).normal(
            size=(len(scale), self.frequencies)
        )
        feature_map = KernelFeatureMap(
            self.kernel,
            input_moments.feature_mean,
            np.array(scale),
            draws * np.sqrt(2 * self.gamma),
        )
        ridge = Ridge(alpha=1 / (2 * self.cost))

        def compute_moments(transform: BlockTransform) -> Moments:
            return collect_grouped_moments(dataset, [transform])[0].total()

        mapped_moments = compute_moments(
            lambda block: Block.dense(feature_map(block.matrix()), block.labels)
        )
        model = ridge.solve(mapped_moments)
        for _ in range(self.max_steps):
            bound_args = (
                model.intercept,
                model.coefficients,
                self.epsilon,
                _SMOOTHING * label_scale,
            )
            bound = partial(_quadratic_bound, feature_map, *bound_args)
            previous_model = model
            model = ridge.solve(compute_moments(bound))
            if (
                model.distance(previous_model, mapped_moments)
                < self.tolerance * label_scale
            ):
                return SupportVectorModel(
                    feature_map, model.intercept, model.coefficients
                )
        warnings.warn(
            f"The kernel fit did not converge in {self.max_steps} steps.", stacklevel=2
        )
        return SupportVectorModel(
            feature_map, model.intercept, model.coefficients, converged=False
        )
