"""Cross-validated regularization tuning for linear models, from moments computed in one scan."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, row_number, sqrt

from hearthmart.models.linear import MomentRegressor, PenalisedRegressor
from hearthmart.models.moments import GroupedMoments, Moments

_PATH_SCORES_SCHEMA = "fold_column string, path long, step long, alpha double, train_mse double, test_mse double"


@dataclass(frozen=True)
class RegularizationPath:
    """A regressor and its candidate alpha values."""

    regressor: PenalisedRegressor
    alphas: Sequence[float]

    def at(self, step: int) -> PenalisedRegressor:
        """Return a copy of the regressor with the alpha at index ``step``."""
        return replace(self.regressor, alpha=float(self.alphas[step]))


def compute_train_test_mse(
    coefficients: np.ndarray, train_moments: Moments, test_moments: Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the train and test MSE for each row of fitted ``coefficients``."""
    intercepts = train_moments.intercepts(coefficients)
    return train_moments.mse(intercepts, coefficients), test_moments.mse(
        intercepts, coefficients
    )


def score_paths(
    spark: SparkSession,
    moments: GroupedMoments,
    paths: Sequence[RegularizationPath],
    *fold_columns: str
) -> DataFrame:
    """Return cross-validation errors, with one row per ``fold_column``, ``path`` and ``step``.

    ``train_mse``, ``test_mse`` and ``test_rmse`` are computed per fold and then averaged. Each path
    is fitted once per fold on the executors, using the sparse cross-products in ``moments``, which
    Spark serializes with the tasks and releases with the query plan.
    """
    work_items = [
        (fold_column, fold, path_index)
        for fold_column in fold_columns
        for fold in moments.values(fold_column)
        for path_index in range(len(paths))
    ]

    def fit_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                fold_column, fold, path_index = work_items[index]
                path = paths[path_index]
                train_moments = moments.outside(fold_column, fold)
                coefs = path.regressor.path(train_moments, path.alphas)
                train_mse, test_mse = compute_train_test_mse(
                    coefs, train_moments, moments.within(fold_column, fold)
                )
                yield pa.record_batch(
                    {
                        "fold_column": [fold_column] * len(train_mse),
                        "path": [path_index] * len(train_mse),
                        "step": range(len(train_mse)),
                        "alpha": np.asarray(path.alphas, float),
                        "train_mse": train_mse,
                        "test_mse": test_mse,
                    }
                )

    num_partitions = max(min(len(work_items), spark.sparkContext.defaultParallelism), 1)
    return (
        spark.range(0, len(work_items), numPartitions=num_partitions)
        .mapInArrow(fit_and_score, _PATH_SCORES_SCHEMA)
        .groupBy("fold_column", "path", col("step").cast("int").alias("step"), "alpha")
        .agg(
            avg("train_mse").alias("train_mse"),
            avg("test_mse").alias("test_mse"),
            avg(sqrt("test_mse")).alias("test_rmse"),
        )
    )


def mark_best(
    scores: DataFrame,
    group_columns: Sequence[str] = ("fold_column",),
    error: str = "test_mse",
) -> DataFrame:
    """Flag the lowest-error row per group of :func:`score_paths` output as ``is_best``.

    Ties are broken by ``path``, then ``step``.
    """
    window = Window.partitionBy(*group_columns).orderBy(error, "path", "step")
    return scores.withColumn("is_best", row_number().over(window) == 1)


def search_penalties(
    spark: SparkSession,
    moments: GroupedMoments,
    paths: Sequence[RegularizationPath],
    fold_column: str,
) -> tuple[PenalisedRegressor, list[dict]]:
    """Return the candidate with the lowest mean test MSE, and a report row for every candidate."""
    scores = sorted(score_paths(spark, moments, paths, fold_column).collect())
    candidates = [paths[row.path].at(row.step) for row in scores]
    best_index = int(np.argmin([row.test_mse for row in scores]))
    return candidates[best_index], [
        asdict(candidates[i])
        | {
            "train_mse": row.train_mse,
            "test_mse": row.test_mse,
            "is_best": i == best_index,
        }
        for i, row in enumerate(scores)
    ]


def build_fold_rmse_rows(
    regressor: MomentRegressor, moments: GroupedMoments, fold_column: str
) -> list[dict]:
    """Build report rows for the test RMSE per fold, its mean and population standard deviation."""
    folds = moments.values(fold_column)
    if len(folds) < 2:
        return []
    scores = {
        str(fold): regressor.solve(moments.outside(fold_column, fold)).mse(
            moments.within(fold_column, fold)
        )
        ** 0.5
        for fold in folds
    }
    scores |= {"mean": fmean(scores.values()), "std": pstdev(scores.values())}
    return [{"scope": scope, "rmse": rmse} for scope, rmse in scores.items()]
