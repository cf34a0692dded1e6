"""Linear price models. Each fits in one pass over the prepared data, including any tuning.

Jobs that return ``holdout`` and ``test`` predictions export the latter as CSV, and report holdout
scores and residuals, 10-fold cross-validation RMSE, and the sorted coefficients.

If ``features_dir`` is set, the one-hot models load the features that ``house_features_onehot``
saved there, so that several models can share one preprocessing run.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthmart.features.components import PrincipalComponents
from hearthmart.models.linear import (
    ElasticNet,
    Lasso,
    LeastSquares,
    MomentRegressor,
    PartialLeastSquares,
    PenalisedRegressor,
    Ridge,
    sorted_coefficients,
)
from hearthmart.models.moments import GroupedMoments, collect_moments
from hearthmart.models.support_vectors import KERNELS, SupportVectorRegressor
from hearthmart.models.target import LOG, LOG1P, LabelTransform
from hearthmart.operators.metrics import score
from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.operators.splits import KeyRangeSplitter
from hearthmart.parallel import map_concurrently, run_concurrently
from hearthmart.plans.houses import recipes
from hearthmart.plans.houses.audits import report_new_gaps
from hearthmart.plans.houses.features import read_onehot_features
from hearthmart.plans.houses.matrix import HouseMatrix, house_matrix, select_split
from hearthmart.plans.houses.pricing import (
    PREDICTED_PRICE,
    REPORT_FOLDS,
    PriceModels,
    add_holdout_split,
)
from hearthmart.plans.houses.tables import KEY, PRICE, SPLIT, read_houses
from hearthmart.sources.outputs import JobOutput
from hearthmart.sources.tables import create_df_from_dicts
from hearthmart.validation.penalties import (
    RegularizationPath,
    build_fold_rmse_rows,
    search_penalties,
)
from hearthmart.workspace import materialize

# Candidate regularization strengths for each model.
LASSO_PATHS = [RegularizationPath(Lasso(normalize=True), np.logspace(-7, -2, 100))]
RIDGE_PATHS = [RegularizationPath(Ridge(normalize=True), np.logspace(-7, 2, 100))]
ELASTIC_NET_PATHS = [
    RegularizationPath(
        ElasticNet(normalize=True, l1_ratio=ratio), np.logspace(-7, 3, 100)
    )
    for ratio in (0.5, 0.6, 0.7, 0.8, 0.9)
]
BASELINE_PATHS = [RegularizationPath(Lasso(normalize=True), np.logspace(-7, 1, 100))]

SVR_FEATURES = ("total_porch_sf", "total_flr_sf", "overall_qual", "central_air")


@dataclass(frozen=True)
class LinearStudy:
    """A feature matrix and its moments by ``search_fold``, reporting ``fold`` and ``held_out``."""

    matrix: HouseMatrix
    scale: LabelTransform
    cells: GroupedMoments

    @classmethod
    def of(
        cls,
        houses: DataFrame,
        recipe: Pipeline,
        label_transform: LabelTransform,
        search_folds: int = 5,
    ) -> "LinearStudy":
        """Build the feature matrix for ``houses`` and collect its grouped moments."""
        matrix, (search_fold, fold) = run_concurrently(
            lambda: HouseMatrix.prepare(houses, recipe),
            lambda: KeyRangeSplitter(select_split(houses, "train"), KEY).folds(
                search_folds, REPORT_FOLDS
            ),
        )
        train_df = matrix.training(label_transform).withColumns(
            {"search_fold": search_fold, "fold": fold}
        )
        moments = collect_moments(train_df, ["search_fold", "fold", "held_out"])
        return cls(matrix, label_transform, moments)

    def tune(
        self, paths: Sequence[RegularizationPath], output: JobOutput
    ) -> PenalisedRegressor:
        """Return the candidate with the lowest cross-validation error and report all scores."""
        best, scores = search_penalties(output.spark, self.cells, paths, "search_fold")
        output.report("candidates", scores)
        return best

    def models(self, regressor: MomentRegressor, output: JobOutput) -> PriceModels:
        """Fit the holdout and final models; report per-fold RMSE and the final coefficients."""
        holdout_model = regressor.solve(self.cells.within("held_out", False))
        final_model = regressor.solve(self.cells.total())
        output.report(
            "fold_scores", build_fold_rmse_rows(regressor, self.cells, "fold")
        )
        output.report(
            "coefficients", sorted_coefficients(final_model, self.matrix.names)
        )
        return PriceModels(self.matrix, self.scale, holdout_model, final_model)


def _onehot_study(
    spark: SparkSession, data_dir: str, features_dir: str | None, search_folds: int = 5
) -> LinearStudy:
    if features_dir is None:
        houses = read_houses(spark, data_dir)
        return LinearStudy.of(
            houses, recipes.main_recipe("onehot"), LOG1P, search_folds
        )
    recipe, features_df = read_onehot_features(spark, features_dir)
    study = LinearStudy.of(features_df, Pipeline(stages=[]), LOG1P, search_folds)
    full_pipeline = PipelineModel([recipe, study.matrix.preparation])
    return replace(study, matrix=replace(study.matrix, preparation=full_pipeline))


def price_least_squares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict whole-dollar prices with ordinary least squares on the one-hot features."""
    with JobOutput(spark, "price_least_squares", output_dir) as output:
        report_new_gaps(output, data_dir)
        models = _onehot_study(spark, data_dir, features_dir).models(
            LeastSquares(), output
        )
        predictions = models.publish(output, whole_dollars=True)
    return predictions.select(SPLIT, KEY, PREDICTED_PRICE)


def price_lasso(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict whole-dollar prices with lasso (5-fold CV over 100 alphas) and save the model."""
    with JobOutput(spark, "price_lasso", output_dir) as output:
        report_new_gaps(output, data_dir)
        study = _onehot_study(spark, data_dir, features_dir)
        lasso = study.tune(LASSO_PATHS, output)
        models = study.models(lasso, output)
        models.save(output)
        predictions = models.publish(output, whole_dollars=True)
    return predictions.select(
        SPLIT, KEY, lit(lasso.alpha).alias("alpha"), PREDICTED_PRICE
    )


def price_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict prices with ridge regression (5-fold CV over 100 alphas)."""
    with JobOutput(spark, "price_ridge", output_dir) as output:
        study = _onehot_study(spark, data_dir, features_dir)
        ridge = study.tune(RIDGE_PATHS, output)
        predictions = study.models(ridge, output).publish(output)
    return predictions.select(
        SPLIT, KEY, lit(ridge.alpha).alias("alpha"), PREDICTED_PRICE
    )


def price_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict prices with an elastic net (10-fold CV over 500 parameter combinations)."""
    with JobOutput(spark, "price_elastic_net", output_dir) as output:
        study = _onehot_study(spark, data_dir, features_dir, search_folds=10)
        elastic_net = study.tune(ELASTIC_NET_PATHS, output)
        predictions = study.models(elastic_net, output).publish(output)
    best_param_columns = [
        lit(elastic_net.alpha).alias("alpha"),
        lit(elastic_net.l1_ratio).alias("l1_ratio"),
    ]
    return predictions.select(SPLIT, KEY, *best_param_columns, PREDICTED_PRICE)


def price_partial_least_squares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 2,
    features_dir: str | None = None,
) -> DataFrame:
    """Predict prices with partial least squares regression on the one-hot features."""
    with JobOutput(spark, "price_partial_least_squares", output_dir) as output:
        study = _onehot_study(spark, data_dir, features_dir)
        predictions = study.models(PartialLeastSquares(components), output).publish(
            output
        )
    return predictions.select(SPLIT, KEY, PREDICTED_PRICE)


def price_four_column_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices with a baseline lasso on neighborhood, sale date and quality."""
    with JobOutput(spark, "price_four_column_baseline", output_dir) as output:
        study = LinearStudy.of(
            read_houses(spark, data_dir), recipes.baseline_recipe(), LOG
        )
        lasso = study.tune(BASELINE_PATHS, output)
        predictions = study.models(lasso, output).publish(output)
    return predictions.select(
        SPLIT, KEY, lit(lasso.alpha).alias("alpha"), PREDICTED_PRICE
    )


def lasso_coefficient_report(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Return the sorted :func:`price_lasso` coefficients and the number of selected features."""
    study = _onehot_study(spark, data_dir, features_dir)
    lasso, _ = search_penalties(spark, study.cells, LASSO_PATHS, "search_fold")
    total_moments = study.cells.total()
    model = lasso.solve(total_moments)
    rows = sorted_coefficients(model, study.matrix.names, total_moments.varying)
    selected_count = sum(row["kept"] for row in rows)
    return create_df_from_dicts(spark, rows).withColumns(
        {
            "place": col("place").cast("int"),
            "alpha": lit(lasso.alpha),
            "intercept": lit(model.intercept),
            "kept_count": lit(selected_count),
            "dropped_count": lit(len(rows) - selected_count),
        }
    )


def price_pca_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_share: float = 0.95,
    alpha: float = 100.0,
) -> DataFrame:
    """Predict training set prices with PCA and ridge on the ``spread_recipe`` features."""
    matrix = house_matrix(spark, data_dir, recipes.spread_recipe())
    train_df = add_holdout_split(matrix.training())
    stages = [PrincipalComponents(variance_share), Ridge(alpha)]
    pipeline_model = Pipeline(stages=stages).fit(train_df.filter("NOT held_out"))
    predictions = materialize(pipeline_model.transform(train_df).drop("features"))
    with JobOutput(spark, "price_pca_ridge", output_dir) as output:
        output.report("scores", score(predictions, PRICE, "prediction", groups=[SPLIT]))
    components = lit(len(pipeline_model.stages[0].axes)).alias("components")
    return predictions.select(
        KEY, SPLIT, components, col("prediction").alias(PREDICTED_PRICE)
    )


def price_support_vectors(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Predict training set prices with SVR on four features, using each of three kernels."""
    matrix = HouseMatrix.prepare(
        read_houses(spark, data_dir), recipes.main_recipe("ranked"), SVR_FEATURES
    )
    train_df = add_holdout_split(matrix.training(LOG))

    def fit_and_predict(kernel: str) -> DataFrame:
        regressor = SupportVectorRegressor(
            kernel, cost=1000.0, epsilon=0.1, gamma=0.1, seed=seed
        )
        predictions = regressor.fit(train_df.filter("NOT held_out")).transform(train_df)
        return predictions.select(
            KEY, SPLIT, LOG.undo("prediction").alias(PREDICTED_PRICE)
        )

    return union_with_source_tag(
        dict(zip(KERNELS, map_concurrently(fit_and_predict, KERNELS))), "kernel"
    )
