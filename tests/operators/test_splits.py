import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthmart.operators.splits import (
    KeyRangeSplitter,
    add_balanced_weight,
    add_consecutive_fold,
    assign_folds,
    fold_for_position,
    stratified_fold,
)
from tests.brute_force import assign_consecutive_folds
from tests.helpers import get_executed_plan, create_single_column_df, values


@pytest.fixture
def keys(spark):
    return spark.range(47).select((col("id") * col("id") * 2**28 - 99).alias("id"))


def test_larger_folds_come_first_for_every_size(spark):
    cases = [(n, k, i) for n in range(1, 14) for k in range(1, 7) for i in range(n)]
    df = spark.createDataFrame(cases, "n long, k int, i long")
    folds = df.select(fold_for_position(col("i"), col("n"), col("k"))).collect()
    assert [row[0] for row in folds] == [
        assign_consecutive_folds(n, k)[i] for n, k, i in cases
    ]


@pytest.mark.parametrize("seed", [None, 5])
def test_key_range_folds_match_row_number_folds(keys, any_layout, seed):
    (fold_expr,) = KeyRangeSplitter(keys, "id", seed).folds(5)
    row_number_folds = values(
        assign_folds(keys.repartition(3), "id", 5, seed=seed), "fold"
    )
    assert values(keys.withColumn("fold", fold_expr), "fold") == row_number_folds
    assert sorted(row_number_folds) == assign_consecutive_folds(47, 5).tolist()
    assert (row_number_folds == sorted(row_number_folds)) == (seed is None)


def test_consecutive_folds_do_not_shuffle_the_table(keys):
    assert "Exchange" not in get_executed_plan(add_consecutive_fold(keys, "id", 3))


def test_more_folds_than_rows(spark):
    assert values(add_consecutive_fold(spark.range(3), "id", 5), "fold") == [0, 1, 2]


def test_inner_folds_split_only_the_outer_training_rows(keys):
    outer_expr, inner_exprs = KeyRangeSplitter(keys, "id").nested_folds(4, 3)
    assignments = np.array(
        keys.orderBy("id").select(outer_expr, *inner_exprs).collect()
    )
    assert assignments[:, 0].tolist() == assign_consecutive_folds(47, 4).tolist()
    for fold in range(4):
        train_mask = assignments[:, 0] != fold
        assert (
            assignments[train_mask, fold + 1].tolist()
            == assign_consecutive_folds(train_mask.sum(), 3).tolist()
        )
        assert set(assignments[~train_mask, fold + 1]) == {None}


def test_folds_are_assigned_independently_per_stratum(spark):
    df = create_single_column_df(spark, [0, 1, 0, 0, 1, 0, 0], "int", "label")
    expected = [0, 0, 0, 0, 1, 1, 1]
    assert values(assign_folds(df, "id", 2, ["label"]), "fold") == expected
    assert (
        values(df.withColumn("fold", stratified_fold(df, "id", 2)), "fold") == expected
    )


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 0, 0, 1], [2 / 3, 2 / 3, 2 / 3, 2]), ([0, 0], [1, 1])]
)
def test_balanced_weights(spark, labels, weights):
    weighted_df = add_balanced_weight(
        create_single_column_df(spark, labels, "int", "label")
    )
    assert values(weighted_df, "weight") == pytest.approx(weights)
