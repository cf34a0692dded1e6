import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array, xxhash64

from hearthmart.functions.randomness import (
    uniform_draws_numpy,
    uniform_draw,
    uniform_draws,
)
from tests.helpers import get_executed_plan


def test_uniform_draws_evaluates_key_once_for_all_seeds(spark):
    keyed_df = spark.range(50).select(F.hash("id").alias("key"))
    actual_df = keyed_df.select(uniform_draws("key", range(3)).alias("draws"))
    expected_df = keyed_df.select(
        array(*[uniform_draw("key", seed) for seed in range(3)])
    )
    assert actual_df.collect() == expected_df.collect()
    before_lambda, _, after_lambda = get_executed_plan(actual_df).partition(
        "lambdafunction"
    )
    assert "hash(id" in before_lambda and "hash(id" not in after_lambda


def test_numpy_draws_match_spark_draws(spark):
    seeds = [-1, 0, 1, 2_000]
    keyed_df = spark.range(50).select(xxhash64("id").alias("key"))
    keys, draws = map(
        np.array, zip(*keyed_df.select("key", uniform_draws("key", seeds)).collect())
    )
    np.testing.assert_array_equal(
        [uniform_draws_numpy(keys, seed) for seed in seeds], draws.T
    )
