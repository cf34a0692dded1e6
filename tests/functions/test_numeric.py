from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from hearthmart.functions.numeric import box_cox_sql, normal_cdf, truncate
from hearthmart.functions.randomness import uniform_draw
from tests.helpers import create_single_column_df, values


def evaluate_expression(spark, numbers, expression) -> list:
    return values(
        create_single_column_df(spark, numbers, "double").withColumn("y", expression),
        "y",
    )


def test_normal_cdf(spark):
    points = [*np.linspace(-9, 9, 181).tolist(), -1e200, 1e200]
    expected = [NormalDist().cdf(point) for point in points]
    actual = evaluate_expression(spark, points, normal_cdf(col("x")))
    assert actual == pytest.approx(expected, abs=1e-14, rel=0)
    assert evaluate_expression(spark, [None], normal_cdf(col("x"))) == [None]


@pytest.mark.parametrize("power", [0, 0.15])
def test_box_cox_preserves_zero_and_returns_null_at_or_below_minus_one(spark, power):
    expected_at_nine = (10**power - 1) / power if power else np.log(10)
    actual = evaluate_expression(
        spark, [0.0, 9.0, -1.0, -5.0, None], expr(box_cox_sql("x", power))
    )
    assert actual == [0.0, pytest.approx(expected_at_nine), None, None, None]


def test_truncate_rounds_towards_zero_without_overflow(spark):
    actual = evaluate_expression(
        spark, [2.7, -2.7, float("inf"), None], truncate(col("x"))
    )
    assert actual == [2, -2, 9 * 10**18, None]


def test_uniform_draw_is_uniform_and_uncorrelated_across_seeds(spark):
    draws_df = spark.range(20_000).select(uniform_draw("id", 1), uniform_draw("id", 2))
    first, second = np.array(draws_df.collect()).T
    assert np.histogram(first, 10, (0, 1))[0] == pytest.approx(2_000, abs=170)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
