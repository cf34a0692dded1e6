"""Holdout splits and k-fold assignments for the house training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from hearthmart.operators.ordering import add_row_number
from hearthmart.operators.splits import fold_for_position, is_holdout, key_order
from hearthmart.plans.houses.tables import KEY, SPLIT, read_train


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (20, 30),
    seed: int = 0,
) -> DataFrame:
    """Assign each house to the ``fit`` or ``holdout`` split for each holdout percentage."""
    houses = read_train(spark, data_dir).select(
        explode(lit(list(percents))).alias("test_percent"), KEY
    )
    in_holdout = is_holdout(KEY, col("test_percent") / 100, seed)
    return houses.withColumn(SPLIT, when(in_holdout, "holdout").otherwise("fit"))


def kfold_assign(
    spark: SparkSession,
    data_dir: str,
    fold_counts: Sequence[int] = (3, 5, 10),
    seed: int = 0,
) -> DataFrame:
    """For each fold count, assign houses to folds both in key order and after a seeded shuffle."""
    keys = read_train(spark, data_dir).select(KEY)
    numbered_df = add_row_number(keys, key_order(KEY), size="rows")
    shuffled_df = add_row_number(
        numbered_df, key_order(KEY, seed), name="shuffled_position"
    )
    row_count = col("rows")
    fold_count = col("folds")
    return shuffled_df.withColumn("folds", explode(lit(list(fold_counts)))).select(
        "folds",
        KEY,
        fold_for_position(col("position"), row_count, fold_count).alias("fold"),
        fold_for_position(col("shuffled_position"), row_count, fold_count).alias(
            "shuffled_fold"
        ),
    )
