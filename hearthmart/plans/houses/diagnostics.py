"""Validation and error analysis of a regressor on the 35 numeric features.

Every job accepts any ``regressor``; the default is a lightly regularized ridge on ln(1 + price).
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expm1

from hearthmart.features.columns import Assemble
from hearthmart.models.ensembles import mean_of
from hearthmart.models.linear import Ridge
from hearthmart.models.subsets import add_predictions, cross_fit
from hearthmart.models.target import (
    IDENTITY,
    LOG1P,
    LabelTransform,
    TransformedTargetRegressor,
)
from hearthmart.operators.distributions import normality_test, qq_table
from hearthmart.operators.metrics import Metric, add_residual, mae, r2, rmse, score
from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.operators.splits import add_consecutive_fold
from hearthmart.parallel import run_concurrently
from hearthmart.plans.houses.matrix import add_label
from hearthmart.plans.houses.pricing import (
    PREDICTED_PRICE,
    REPORT_FOLDS,
    add_holdout_split,
)
from hearthmart.plans.houses.tables import (
    KEY,
    NUMERIC_FEATURES,
    PRICE,
    SPLIT,
    read_test,
    read_train,
)
from hearthmart.validation.cross_validation import cross_validate, sweep_fold_counts
from hearthmart.workspace import materialize

MILD_RIDGE = Ridge(alpha=1.0)


def dollar_mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error in dollars for inputs on the ln(1 + price) scale."""
    return mae(expm1(actual), expm1(predicted))


def unexplained_share(actual: Column, predicted: Column) -> Column:
    """Return the fraction of variance unexplained (1 - R-squared)."""
    return 1 - r2(actual, predicted)


LOG_PRICE_METRICS: Mapping[str, Metric] = {
    "rmse": rmse,
    "r2": r2,
    "dollar_mae": dollar_mae,
}


def _load_training_data(
    spark: SparkSession, data_dir: str, scale: LabelTransform = LOG1P
) -> DataFrame:
    assembled = Assemble(NUMERIC_FEATURES).transform(read_train(spark, data_dir))
    return add_label(assembled.select(KEY, PRICE, "features"), scale)


def _holdout_predictions(
    spark: SparkSession, data_dir: str, regressor: Estimator
) -> DataFrame:
    """Train on the ``fit`` split; return all training rows with split, prediction and residual."""
    train = add_holdout_split(_load_training_data(spark, data_dir))
    model = regressor.fit(train.filter("NOT held_out"))
    return add_residual(model.transform(train), "label", "prediction")


def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    regressor: Estimator = MILD_RIDGE,
    scale: LabelTransform = LOG1P,
    folds: int = 3,
) -> DataFrame:
    """Return out-of-fold price predictions in dollars, for stacking without target leakage.

    Test rows get the mean prediction of the fold models, plus ``refit_price`` from a model
    refit on the full training set.
    """
    train = add_consecutive_fold(
        _load_training_data(spark, data_dir, IDENTITY), KEY, folds
    )
    price_regressor = TransformedTargetRegressor(regressor, scale)
    (oof_model,), refit_model = run_concurrently(
        lambda: cross_fit(price_regressor, train, "fold"),
        lambda: price_regressor.fit(train),
    )
    test_models = {
        PREDICTED_PRICE: mean_of(list(oof_model.models.values())),
        "refit_price": refit_model,
    }
    test = (
        Assemble(NUMERIC_FEATURES)
        .transform(read_test(spark, data_dir))
        .select(KEY, "features")
    )
    predictions = {
        "train": add_predictions(train, {PREDICTED_PRICE: oof_model}),
        "test": add_predictions(test, test_models),
    }
    return union_with_source_tag(predictions, SPLIT).select(
        SPLIT, KEY, "fold", *test_models
    )


def cross_validation_scores(
    spark: SparkSession,
    data_dir: str,
    regressor: Estimator = MILD_RIDGE,
    metrics: Mapping[str, Metric] = LOG_PRICE_METRICS,
    folds: int = REPORT_FOLDS,
) -> DataFrame:
    """Return ``metrics`` per contiguous fold, with their mean, standard deviation and pooled value."""
    train = add_consecutive_fold(_load_training_data(spark, data_dir), KEY, folds)
    return cross_validate(regressor, train, metrics).withColumnRenamed("rows", "houses")


def fold_count_sweep(
    spark: SparkSession,
    data_dir: str,
    regressor: Estimator = MILD_RIDGE,
    fold_counts: Sequence[int] = range(3, 10),
) -> DataFrame:
    """Return the mean and standard deviation of the CV error (1 - R-squared) per fold count."""
    train = _load_training_data(spark, data_dir)
    errors = sweep_fold_counts(regressor, train, KEY, fold_counts, unexplained_share)
    return errors.withColumnsRenamed({"mean": "mean_error", "std": "std_error"})


def regression_metrics(
    spark: SparkSession, data_dir: str, regressor: Estimator = MILD_RIDGE
) -> DataFrame:
    """Compute MSE, RMSE, MAE, RMSLE and R-squared on dollar prices for fit and holdout splits."""
    log_predictions = _holdout_predictions(spark, data_dir, regressor)
    predictions = log_predictions.withColumn(PREDICTED_PRICE, LOG1P.undo("prediction"))
    return score(predictions, PRICE, PREDICTED_PRICE, groups=[SPLIT]).withColumnRenamed(
        "rows", "houses"
    )


def residual_table(
    spark: SparkSession, data_dir: str, regressor: Estimator = MILD_RIDGE
) -> DataFrame:
    """Return the log price, prediction and residual for each training house."""
    return _holdout_predictions(spark, data_dir, regressor).select(
        KEY, SPLIT, col("label").alias("actual"), "prediction", "residual"
    )


def residual_normality_test(
    spark: SparkSession, data_dir: str, regressor: Estimator = MILD_RIDGE
) -> DataFrame:
    """Fit on all training rows and run a Kolmogorov-Smirnov normality test on the residuals."""
    train = _load_training_data(spark, data_dir)
    residuals = add_residual(
        regressor.fit(train).transform(train), "label", "prediction"
    )
    ks_result = normality_test(materialize(residuals.select("residual")), "residual")
    return ks_result.withColumnRenamed("value_count", "houses")


def residual_qq_table(
    spark: SparkSession, data_dir: str, regressor: Estimator = MILD_RIDGE
) -> DataFrame:
    """Build a normal Q-Q table of holdout residuals; heavy tails deviate from the reference line."""
    residuals = _holdout_predictions(spark, data_dir, regressor).filter("held_out")
    return qq_table(residuals, "residual").withColumnRenamed(
        "quantile", "residual_quantile"
    )
