from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline

from hearthmart.features.columns import DeriveColumns
from hearthmart.models.linear import Ridge
from hearthmart.models.subsets import RoutedModel, SegmentedRegressor, cross_fit
from hearthmart.models.target import LabelTransform, TransformedTargetRegressor
from tests import brute_force
from tests.helpers import frame, values

# The Pipeline is not a moment-based regressor, so it exercises the generic fitting path.
RIDGES = [Ridge(2.0), Pipeline(stages=[Ridge(2.0)])]
ridge = partial(brute_force.ridge, alpha=2.0)


def predictions(model, problem) -> np.ndarray:
    return np.array(values(model.transform(problem.table), "prediction"), dtype=float)


def make_log_target_fitter(alpha: float):
    def fit(x, y):
        predict = brute_force.ridge(x, np.log(y), alpha)
        return lambda x_new: np.exp(predict(x_new))

    return fit


def test_supports_custom_target_transform(problem):
    model = TransformedTargetRegressor(
        Ridge(2.0), LabelTransform("sqrt({})", "{} * {}")
    ).fit(problem.table)
    expected = ridge(problem.x, np.sqrt(problem.y))(problem.x) ** 2
    np.testing.assert_allclose(predictions(model, problem), expected)


@pytest.mark.parametrize("regressor", RIDGES, ids=["shared scan", "one fit per fold"])
def test_cross_fit_produces_out_of_fold_predictions(problem, regressor):
    (model,) = cross_fit(regressor, problem.table, "fold")
    expected = brute_force.predict_out_of_fold(
        ridge, problem.x, problem.y, problem.folds
    )
    np.testing.assert_allclose(predictions(model, problem), expected)
    assert model.transform(problem.table).columns == [
        *problem.table.columns,
        "prediction",
    ]


@pytest.mark.parametrize(
    "regressor", RIDGES, ids=["shared scan", "one fit per segment"]
)
def test_fits_one_model_per_non_null_segment(problem, regressor):
    expected = np.full(len(problem.y), np.nan)
    for segment in "ab":
        mask = problem.segments == segment
        expected[mask] = ridge(problem.x[mask], problem.y[mask])(problem.x[mask])
    model = SegmentedRegressor(regressor, "segment").fit(problem.table)
    np.testing.assert_allclose(predictions(model, problem), expected)


def test_routed_row_is_evaluated_only_by_its_own_model(problem):
    models = {
        fold: DeriveColumns(
            {"prediction": f"if(fold = {fold}, label, raise_error('wrong model'))"}
        )
        for fold in range(3)
    }
    np.testing.assert_array_equal(
        predictions(RoutedModel("fold", models), problem), problem.y
    )
