"""Test jobs on tables with a high-cardinality string column that is unique in nearly every row."""

import numpy as np
import pytest

from hearthmart.plans.houses import features_sql, linear_prices
from tests import brute_force
from tests.helpers import run_sql
from tests.messy_tables import TABLES, write_tables
from tests.plans.houses import load_houses

pytestmark = pytest.mark.slow


def write_high_cardinality_tables(source_dir: str, output_dir, copies: int) -> str:
    tables = {name: run_sql(f"FROM {name}", source_dir) for name in TABLES}
    key_expr = f"house_id * {copies} + range"
    replace_exprs = f"{key_expr} AS house_id, 'remark ' || {key_expr} AS misc_feature"
    for name in ("house_train", "house_test"):
        sql = f"SELECT h.* REPLACE ({replace_exprs}) FROM {name} h, range({copies})"
        tables[name] = run_sql(sql, source_dir)
    order_lines_sql = (
        "SELECT * REPLACE ('region ' || row_id AS region_name) FROM order_lines"
    )
    return write_tables(
        output_dir, tables | {"order_lines": run_sql(order_lines_sql, source_dir)}
    )


@pytest.fixture(scope="module")
def wide_dir(small_dir, tmp_path_factory):
    return write_high_cardinality_tables(
        small_dir, tmp_path_factory.mktemp("wide"), copies=3
    )


@pytest.fixture(scope="module")
def wider_dir(small_dir, tmp_path_factory):
    return write_high_cardinality_tables(
        small_dir, tmp_path_factory.mktemp("wider"), copies=19
    )


@pytest.mark.job(linear_prices.price_ridge, "wide_dir")
def test_ridge_matches_reference_with_high_cardinality(run, wide_dir):
    houses = load_houses(features_sql.HOUSE_FEATURES_ONEHOT_SQL, wide_dir)
    prices = run.frame("split", "house_id")
    expected = houses.holdout_and_test(
        lambda x, y: brute_force.ridge(x, y, prices.alpha[0], True),
        np.log1p(houses.price),
    )
    assert len(houses.names) > 1_500
    np.testing.assert_allclose(prices.predicted_price, np.expm1(expected), 1e-5)


@pytest.mark.job(linear_prices.price_lasso, "wide_dir")
def test_lasso_predictions_stay_in_range_with_high_cardinality(run):
    assert run.frame("house_id").predicted_price.between(1e3, 1e8).all()
