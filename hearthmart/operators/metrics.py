"""Model evaluation metrics.

A metric maps the actual and predicted columns to an aggregate expression, so any number of
metrics, including custom ones, can be computed per group in a single pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hearthmart.functions.numeric import sum_or_zero, varies
from hearthmart.functions.sql_text import column
from hearthmart.operators.ordering import add_running_total
from hearthmart.operators.reshape import stack_cells

Metric = Callable[[Column, Column], Column]


def mse(actual: Column, predicted: Column) -> Column:
    """Mean squared error."""
    return avg((actual - predicted) * (actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error."""
    return sqrt(mse(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Mean absolute error."""
    return avg(F.abs(actual - predicted))


def rmsle(actual: Column, predicted: Column) -> Column:
    """Root mean squared error of ln(1 + value), over rows where both logarithms are defined."""
    return rmse(log1p(actual), log1p(predicted))


def log_rmse(actual: Column, predicted: Column) -> Column:
    """Root mean squared error of ln(value), over rows where both logarithms are defined."""
    return rmse(log(actual), log(predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Coefficient of determination (R-squared); null if ``actual`` is constant."""
    return when(varies(actual), 1 - try_divide(mse(actual, predicted), var_pop(actual)))


REGRESSION_METRICS: Mapping[str, Metric] = {
    "mse": mse,
    "rmse": rmse,
    "mae": mae,
    "rmsle": rmsle,
    "r2": r2,
}


def metric_columns(
    actual: str, predicted: str, metrics: Mapping[str, Metric]
) -> list[Column]:
    """Build aggregate expressions for the row count (``rows``) and each named metric."""
    inputs = column(actual).cast("double"), column(predicted).cast("double")
    return [
        count("*").alias("rows"),
        *(f(*inputs).alias(name) for name, f in metrics.items()),
    ]


def score(
    df: DataFrame,
    actual: str,
    predicted: str,
    metrics: Mapping[str, Metric] = REGRESSION_METRICS,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute the row count (``rows``) and each named metric per group."""
    return df.groupBy(*groups).agg(*metric_columns(actual, predicted, metrics))


def add_residual(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Add ``residual`` (actual minus predicted), which is positive for underpredictions."""
    return df.withColumn("residual", column(actual) - column(predicted))


def classification_scores(
    df: DataFrame, label: str, predicted: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion matrix counts and derived metrics per group from 0/1 columns."""
    actual_pos = column(label) == 1
    predicted_pos = column(predicted) == 1
    tp = count_if(actual_pos & predicted_pos)
    fn = count_if(actual_pos & ~predicted_pos)
    fp = count_if(~actual_pos & predicted_pos)
    tn = count_if(~actual_pos & ~predicted_pos)
    recall = try_divide(tp, tp + fn)
    return df.groupBy(*groups).agg(
        tn.alias("true_negatives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tp.alias("true_positives"),
        try_divide(tp + tn, tp + fn + fp + tn).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision"),
        recall.alias("recall"),
        ((recall + try_divide(tn, tn + fp)) / 2).alias("balanced_accuracy"),
    )


def confusion_matrix(
    df: DataFrame, label: str, predicted: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`classification_scores` with one row per matrix cell, including zero counts."""
    classes = {"label": [0, 0, 1, 1], "predicted": [0, 1, 0, 1]}
    counts = {
        "rows": [
            "true_negatives",
            "false_positives",
            "false_negatives",
            "true_positives",
        ]
    }
    metric_cols = ["accuracy", "precision", "recall", "balanced_accuracy"]
    scores = classification_scores(df, label, predicted, groups)
    cells = stack_cells(scores, classes, counts, [*groups, *metric_cols])
    return cells.select(*groups, *classes, *counts, *metric_cols)


def roc_auc(
    df: DataFrame, label: str, score_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact area under the ROC curve per group.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counted as half.
    It is computed from a running count over the distinct scores. Null scores are ignored.
    """
    has_score = column(score_col).isNotNull()
    threshold_counts = df.groupBy(*groups, column(score_col).alias("threshold")).agg(
        count_if(has_score & (column(label) == 1)).alias("positives"),
        count_if(has_score & (column(label) == 0)).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(positives * (col("before") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        add_running_total(threshold_counts, ["threshold"], negatives, groups)
        .groupBy(*groups)
        .agg(
            sum_or_zero(positives).alias("positives"),
            sum_or_zero(negatives).alias("negatives"),
            try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )
