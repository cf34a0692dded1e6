import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthmart.operators.metrics import confusion_matrix, r2, roc_auc, score
from tests.brute_force import pairwise_auc
from tests.helpers import rows


def test_regression_metrics(spark):
    actual = np.array([10.0, 20, 40])
    predicted = np.array([12.0, 19, 30])
    df = spark.createDataFrame(
        zip(actual.tolist(), predicted.tolist()), ["the.price", "guess"]
    )
    mse = np.mean((actual - predicted) ** 2)
    assert score(df, "the.price", "guess").first().asDict() == pytest.approx(
        {
            "rows": 3,
            "mse": mse,
            "rmse": mse**0.5,
            "mae": 13 / 3,
            "rmsle": np.mean((np.log1p(actual) - np.log1p(predicted)) ** 2) ** 0.5,
            "r2": 1 - mse / actual.var(),
        }
    )


def test_custom_metrics_per_group_and_null_r2_for_constant_label(spark):
    df = spark.createDataFrame(
        [("a", 1, 4), ("a", 1, 0), ("b", 2, 2)], ["group", "y", "guess"]
    )
    metrics = {
        "worst": lambda actual, predicted: F.max(F.abs(actual - predicted)),
        "r2": r2,
    }
    assert rows(score(df, "y", "guess", metrics, ["group"])) == [
        ("a", 2, 3, None),
        ("b", 1, 0, None),
    ]


def test_confusion_matrix_includes_zero_counts_and_null_ratios(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], ["truth", "guess"])
    ratios = (pytest.approx(2 / 3), None, 0, 0.5)
    assert rows(confusion_matrix(df, "truth", "guess")) == [
        (0, 0, 2, *ratios),
        (0, 1, 0, *ratios),
        (1, 0, 1, *ratios),
        (1, 1, 0, *ratios),
    ]


def test_auc_matches_pairwise_reference(spark, any_layout):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    scores = (rng.normal(size=300) + labels).round(1)
    data = [("noisy", *pair) for pair in zip(labels.tolist(), scores.tolist())]
    data += [("hard", 0, 0.0), ("hard", 0, 1.0), ("hard", 1, 1.0), ("hard", 1, 1.0)]
    data += [("hard", 1, None), ("one class", 1, 0.3), ("unscored", 0, None)]
    df = spark.createDataFrame(data, "group string, y int, s double")
    assert rows(roc_auc(df, "y", "s", ["group"])) == [
        ("hard", 2, 2, 0.75),
        (
            "noisy",
            labels.sum(),
            300 - labels.sum(),
            pytest.approx(pairwise_auc(labels, scores)),
        ),
        ("one class", 1, 0, None),
        ("unscored", 0, 0, None),
    ]
