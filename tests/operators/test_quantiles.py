import numpy as np
import pytest

from hearthmart.operators.quantiles import QUARTILES, quantiles
from tests.helpers import create_single_column_df, rows

QUANTILE_PROBABILITIES = {"least": 0.0, "p07": 0.07, **QUARTILES, "greatest": 1.0}


def test_exact_quantiles_match_numpy(spark, any_layout):
    rng = np.random.default_rng(1)
    groups = {
        "continuous": rng.normal(size=700).tolist(),
        "tied": rng.integers(0, 3, 101).astype(float).tolist(),
        "single": [4.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    data = [(name, x) for name, xs in groups.items() for x in [*xs, None]] + [
        ("empty", None)
    ]
    df = spark.createDataFrame(data, "group string, x double")

    result = {
        row[0]: row[1:]
        for row in quantiles(df, "x", QUANTILE_PROBABILITIES, ["group"]).collect()
    }

    assert result.keys() == groups.keys()
    for name, xs in groups.items():
        assert result[name] == pytest.approx(
            (len(xs), *np.quantile(xs, list(QUANTILE_PROBABILITIES.values())))
        )


def test_integers_are_interpolated(spark):
    df = create_single_column_df(spark, [1, 2, 3, 10], "int")
    assert rows(quantiles(df, "x", QUARTILES)) == [(4, 1.75, 2.5, 4.75)]


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(0, 50_000, numPartitions=5)
    ((count, *estimates),) = rows(quantiles(df, "id", QUARTILES, accuracy=1_000))
    assert count == 50_000
    assert estimates == pytest.approx([12_500, 25_000, 37_500], abs=51)
