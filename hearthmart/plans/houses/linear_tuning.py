"""Validation curves, regularization paths and hyperparameter searches for linear price models."""

from collections.abc import Sequence
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, sqrt

from hearthmart.models.linear import (
    ElasticNet,
    Lasso,
    PartialLeastSquares,
    Ridge,
    sorted_coefficients,
)
from hearthmart.models.moments import collect_moments
from hearthmart.models.target import LOG, LOG1P
from hearthmart.operators.splits import KeyRangeSplitter, is_holdout
from hearthmart.plans.houses import recipes
from hearthmart.plans.houses.matrix import (
    HouseMatrix,
    house_matrix,
    read_feature_files,
    read_feature_tables,
)
from hearthmart.plans.houses.pricing import REPORT_FOLDS, save_price_model
from hearthmart.plans.houses.tables import KEY
from hearthmart.sources.outputs import JobOutput
from hearthmart.sources.tables import create_df_from_columns, create_df_from_dicts
from hearthmart.validation.penalties import (
    RegularizationPath,
    mark_best,
    score_paths,
    compute_train_test_mse,
)
from hearthmart.workspace import materialize

# Candidate regularization strengths for each job.
RIDGE_CURVE_ALPHAS = (0.05, 0.1, 0.3, 1, 3, 5, 10, 15, 30, 50, 75)
LASSO_CURVE_ALPHAS = tuple(1e-10 + 0.0005 * step for step in range(20))
WIDE_RIDGE_ALPHAS = np.logspace(0, 8, 100)
DOLLAR_ALPHAS = np.logspace(-2, 5, 100)
DOLLAR_ELASTIC_ALPHAS = np.logspace(-2, 4, 100)


def _median_onehot_matrix(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> HouseMatrix:
    saved_features = read_feature_tables(spark, features_dir, "onehot")
    return house_matrix(
        spark, data_dir, recipes.median_imputation_recipe("onehot"), saved_features
    )


def _median_ranked_matrix(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> HouseMatrix:
    saved_features = read_feature_files(spark, features_dir)
    return house_matrix(spark, data_dir, recipes.median_ranked_recipe(), saved_features)


def _validation_curve(matrix: HouseMatrix, path: RegularizationPath) -> DataFrame:
    train_df = matrix.training(LOG, REPORT_FOLDS)
    moments = collect_moments(train_df, ["fold", "held_out"])
    holdout_mse = lit(None).cast("double")
    if moments.values("held_out") == [False, True]:
        train_moments = moments.within("held_out", False)
        holdout_moments = moments.within("held_out", True)
        _, mse_per_alpha = compute_train_test_mse(
            path.regressor.path(train_moments, path.alphas),
            train_moments,
            holdout_moments,
        )
        holdout_mse = lit(mse_per_alpha)[col("step")]
    scores = score_paths(train_df.sparkSession, moments, [path], "fold")
    return mark_best(scores, error="test_rmse").select(
        "step",
        "alpha",
        col("test_rmse").alias("cv_rmse"),
        holdout_mse.alias("holdout_mse"),
        "is_best",
    )


def ridge_validation_curve(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    alphas: Sequence[float] = RIDGE_CURVE_ALPHAS,
) -> DataFrame:
    """Compute cross-validated RMSE and holdout MSE per alpha for ridge on the log price.

    Reuses the output of ``house_matrix_variants`` if it exists in ``features_dir``.
    """
    matrix = _median_onehot_matrix(spark, data_dir, features_dir)
    return _validation_curve(matrix, RegularizationPath(Ridge(), alphas))


def lasso_validation_curve(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    alphas: Sequence[float] = LASSO_CURVE_ALPHAS,
) -> DataFrame:
    """Compute cross-validated RMSE and holdout MSE per alpha for lasso on the log price."""
    matrix = _median_onehot_matrix(spark, data_dir, features_dir)
    return _validation_curve(matrix, RegularizationPath(Lasso(), alphas))


def ridge_holdout_curve(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None = None,
    holdout_share: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Compute training and holdout MSE for ridge on the dollar price over a wide range of alphas.

    Uses the ``spread_recipe`` features and a random holdout split.
    """
    saved_features = read_feature_files(spark, features_dir)
    train_df = house_matrix(
        spark, data_dir, recipes.spread_recipe(), saved_features
    ).training()
    split_df = train_df.withColumn("held_out", is_holdout(KEY, holdout_share, seed))
    moments = collect_moments(split_df, ["held_out"])
    train_moments = moments.within("held_out", False)
    holdout_moments = moments.within("held_out", True)
    train_mse, holdout_mse = compute_train_test_mse(
        Ridge().path(train_moments, WIDE_RIDGE_ALPHAS), train_moments, holdout_moments
    )
    curve = {
        "alpha": WIDE_RIDGE_ALPHAS,
        "fit_mse": train_mse,
        "holdout_mse": holdout_mse,
    }
    return create_df_from_columns(
        spark, {"step": np.arange(len(train_mse), dtype=np.int32), **curve}
    )


def pls_component_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_components: int = 19,
    saved_components: int | None = None,
) -> DataFrame:
    """Compute the cross-validated MSE of partial least squares for each number of components.

    Saves a price model with ``saved_components`` components, defaulting to the best-scoring count.
    """
    matrix = house_matrix(spark, data_dir, recipes.main_recipe("onehot"))
    train_df = matrix.training(LOG1P).withColumn("fold", pmod(KEY, lit(REPORT_FOLDS)))
    moments = collect_moments(train_df, ["fold"])
    mse_per_fold = []
    for fold in moments.values("fold"):
        train_moments = moments.outside("fold", fold)
        holdout_moments = moments.within("fold", fold)
        path = PartialLeastSquares(max_components).path(train_moments)
        mse_per_fold.append(
            compute_train_test_mse(path, train_moments, holdout_moments)[1]
        )
    mean_mse = np.mean(mse_per_fold, axis=0)
    regressor = PartialLeastSquares(saved_components or int(mean_mse.argmin()) + 1)
    with JobOutput(spark, "pls_component_curve", output_dir) as output:
        save_price_model(output, matrix, regressor.solve(moments.total()), LOG1P)
    component_counts = np.arange(1, max_components + 1, dtype=np.int32)
    return create_df_from_columns(
        spark, {"components": component_counts, "mean_mse": mean_mse}
    )


def nested_lasso(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    outer_folds: int = 10,
    inner_folds: int = 3,
) -> DataFrame:
    """Run nested cross-validation for lasso and return the RMSE of each outer fold.

    Reports the mean RMSE, which avoids the selection bias of a non-nested search.
    """
    matrix = _median_onehot_matrix(spark, data_dir, features_dir)
    outer, inner = KeyRangeSplitter(matrix.train, KEY).nested_folds(
        outer_folds, inner_folds
    )
    fold_columns = {
        "outer": outer,
        **{f"inner_{i}": fold for i, fold in enumerate(inner)},
    }
    moments = collect_moments(
        matrix.training(LOG).withColumns(fold_columns), list(fold_columns)
    )
    path = RegularizationPath(Lasso(), LASSO_CURVE_ALPHAS)
    outer_fold_by_column = {f"inner_{fold}": fold for fold in moments.values("outer")}
    rows = []
    for best in (
        mark_best(score_paths(spark, moments, [path], *outer_fold_by_column))
        .filter("is_best")
        .collect()
    ):
        fold = outer_fold_by_column[best.fold_column]
        holdout_moments = moments.within("outer", fold)
        rmse = (
            path.at(best.step)
            .solve(moments.outside("outer", fold))
            .mse(holdout_moments)
            ** 0.5
        )
        rows.append(
            {
                "fold": fold,
                "houses": int(holdout_moments.count),
                "alpha": best.alpha,
                "rmse": rmse,
            }
        )
    with JobOutput(spark, "nested_lasso", output_dir) as output:
        output.report("summary", [{"mean_rmse": fmean(row["rmse"] for row in rows)}])
    return create_df_from_dicts(spark, rows).withColumn("fold", col("fold").cast("int"))


def penalty_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    folds: int = 5,
) -> DataFrame:
    """Compute training and validation MSE for 1,300 ridge, lasso and elastic-net models.

    The target is the dollar price. Refits and saves the best model of each type, and reports its
    RMSE and coefficients. Reuses the output of ``house_features_median_ranked`` if it exists in
    ``features_dir``.
    """
    paths = {
        ("ridge", 0): RegularizationPath(Ridge(normalize=True), DOLLAR_ALPHAS),
        ("lasso", 10): RegularizationPath(Lasso(normalize=True), DOLLAR_ALPHAS),
    }
    for tenths in range(11):
        elastic_net = ElasticNet(normalize=True, l1_ratio=tenths / 10)
        paths["elastic_net", tenths] = RegularizationPath(
            elastic_net, DOLLAR_ELASTIC_ALPHAS
        )
    matrix = _median_ranked_matrix(spark, data_dir, features_dir)
    moments = collect_moments(matrix.training(folds=folds), ["fold"])
    model, l1_tenths = (lit(list(labels))[col("path")] for labels in zip(*paths))
    scores = score_paths(spark, moments, list(paths.values()), "fold")
    scores = materialize(
        mark_best(
            scores.withColumns({"model": model, "l1_tenths": l1_tenths}), ["model"]
        ).select(
            "model", "step", "l1_tenths", "alpha", "train_mse", "test_mse", "is_best"
        )
    )
    best_scores = scores.filter("is_best").drop("is_best")
    with JobOutput(spark, "penalty_grid_search", output_dir) as output:
        output.report("best", best_scores.withColumn("test_rmse", sqrt("test_mse")))
        for best in best_scores.collect():
            best_model = (
                paths[best.model, best.l1_tenths].at(best.step).solve(moments.total())
            )
            output.model(best.model, best_model)
            output.report(
                f"{best.model}_coefficients",
                sorted_coefficients(best_model, matrix.names),
            )
    return scores


def regularization_paths(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return ridge, lasso and elastic-net coefficients of non-constant features at 100 alphas."""
    matrix = _median_ranked_matrix(spark, data_dir, features_dir)
    moments = collect_moments(matrix.training()).total()
    paths = {
        "ridge": Ridge(normalize=True).path(moments, DOLLAR_ALPHAS),
        "lasso": Lasso(normalize=True).path(moments, DOLLAR_ALPHAS),
        "elastic_net": ElasticNet(l1_ratio=0.5).path(moments, DOLLAR_ELASTIC_ALPHAS),
    }
    step_indices, feature_indices = np.nonzero(
        np.tile(moments.varying, (len(DOLLAR_ALPHAS), 1))
    )
    return create_df_from_columns(
        spark,
        {
            "step": step_indices.astype(np.int32),
            "feature": [matrix.names[index] for index in feature_indices],
            "alpha": DOLLAR_ALPHAS[step_indices],
            "elastic_alpha": DOLLAR_ELASTIC_ALPHAS[step_indices],
            **{
                name: coefficients[step_indices, feature_indices]
                for name, coefficients in paths.items()
            },
        },
    )
