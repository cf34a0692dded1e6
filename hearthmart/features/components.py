"""Principal component analysis (PCA) with components selected by explained variance ratio."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthmart.models.blocks import map_features
from hearthmart.models.moments import collect_moments
from hearthmart.stage import Stage


@dataclass
class ComponentScores(Stage, Model):
    """Center ``features`` and replace it with its projection onto each row of ``axes``."""

    center: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        center, axes = self.center, self.axes
        scores = map_features(lambda block: (block - center) @ axes.T)
        return dataset.withColumn("features", array_to_vector(scores))


@dataclass
class PrincipalComponents(Stage, Estimator):
    """Keep the fewest components of ``features`` that explain more than ``variance_share``.

    Unlike MLlib's ``PCA``, this selects the number of components automatically and centers rows
    before projecting. Each axis is oriented so that its largest-magnitude entry is positive.
    """

    variance_share: float = 0.95

    def _fit(self, dataset: DataFrame) -> ComponentScores:
        moments = collect_moments(dataset.withColumn("label", lit(0.0))).total()
        eigenvalues, eigenvectors = np.linalg.eigh(moments.feature_scatter)
        eigenvalues = eigenvalues[::-1].clip(min=0)
        axes = eigenvectors.T[::-1]
        variance_ratios = eigenvalues / (eigenvalues.sum() or 1.0)
        k = (
            np.searchsorted(
                np.cumsum(variance_ratios), self.variance_share, side="right"
            )
            + 1
        )
        signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes[:k]])
        return ComponentScores(
            moments.feature_mean, axes[:k] * signs[:, None], variance_ratios[:k]
        )
