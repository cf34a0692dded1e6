"""House features for brute-force checks, computed from the reference SQL without Spark."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from hearthmart.plans.houses.tables import NUMERIC_FEATURES
from hearthmart.plans.houses.tables_sql import HOUSES_CTE, unpivot_numeric_sql
from tests.brute_force import r_squared
from tests.helpers import run_sql

NUMERIC_FEATURES_SQL = (
    f"WITH {HOUSES_CTE} FROM {unpivot_numeric_sql('houses', NUMERIC_FEATURES)}"
)


@dataclass(frozen=True)
class HouseDataset:
    """Training features ``x``, target ``price`` and test features ``new``, sorted by house ID."""

    names: list[str]
    keys: np.ndarray
    x: np.ndarray
    price: np.ndarray
    new: np.ndarray

    @property
    def held_out(self) -> np.ndarray:
        return self.keys % 5 == 0

    def holdout_and_test(self, fit, label: np.ndarray) -> np.ndarray:
        """Return holdout predictions followed by test predictions.

        The holdout model is fitted without the holdout rows; the test model uses all training rows.
        """
        predict_holdout = fit(self.x[~self.held_out], label[~self.held_out])
        return np.append(
            predict_holdout(self.x[self.held_out]), fit(self.x, label)(self.new)
        )

    def holdout_r2(self, prices: pd.DataFrame, transform=np.log) -> float:
        predicted = (
            prices[prices.split == "holdout"].sort_values("house_id").predicted_price
        )
        return r_squared(
            transform(self.price[self.held_out]), transform(predicted.to_numpy(float))
        )


@cache
def load_houses(features_sql: str, data_dir: str) -> HouseDataset:
    long_pdf = run_sql(features_sql, data_dir).to_pandas()
    wide_pdf = long_pdf.pivot(
        index=["split", "house_id"], columns="feature", values="value"
    ).fillna(0)
    train_pdf = wide_pdf.loc["train"]
    price = run_sql("SELECT sale_price FROM house_train ORDER BY house_id", data_dir)[
        0
    ].to_numpy()
    return HouseDataset(
        list(wide_pdf),
        train_pdf.index.values,
        train_pdf.values,
        price,
        wide_pdf.loc["test"].values,
    )


def get_verified_prices(run) -> pd.DataFrame:
    """Return a job's predicted prices after checking its test export and holdout row counts."""
    prices = run.frame("split", "house_id")
    exported = run.export("predictions")
    test_prices = prices[prices.split == "test"]
    assert list(exported) == ["Id", "SalePrice"]
    assert exported.Id.tolist() == test_prices.house_id.tolist()
    np.testing.assert_allclose(exported.SalePrice, test_prices.predicted_price)
    assert run.report("holdout_scores")["rows"].tolist() == [
        len(prices) - len(test_prices)
    ]
    assert len(run.table("holdout_residuals")) == len(prices) - len(test_prices)
    return prices
