"""Holdout splits, cross-validation folds and class weights, independent of input partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from hearthmart.functions.randomness import shuffle_key, shuffle_key_sql, uniform_draw
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.ordering import Order, add_row_number
from hearthmart.parallel import map_concurrently, run_concurrently
from hearthmart.workspace import materialize


def is_holdout(key: str, fraction: float | Column, seed: int) -> Column:
    """Return a boolean column that is true for a random ``fraction`` of the keys."""
    return uniform_draw(key, seed) < fraction


def compute_fold_boundaries(row_count: int, num_folds: int) -> list[int]:
    """Return each contiguous fold's start position, then ``row_count``. Larger folds come first."""
    base_size, remainder = divmod(row_count, num_folds)
    return [fold * base_size + min(fold, remainder) for fold in range(num_folds + 1)]


def fold_for_position(
    position: Column, row_count: Column, num_folds: Column | int
) -> Column:
    """Map a zero-based position to its fold, as defined by :func:`compute_fold_boundaries`."""

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    base_size = int_div(row_count, lit(num_folds))
    remainder = row_count % num_folds
    in_larger_fold = position < remainder * (base_size + 1)
    smaller_fold_index = int_div(position - remainder, greatest(base_size, lit(1)))
    return (
        when(in_larger_fold, int_div(position, base_size + 1))
        .otherwise(smaller_fold_index)
        .cast("int")
    )


def key_order(key: str, seed: int | None = None) -> Order:
    """Return the sort order for a unique key: by value, or random if a seed is given."""
    return [key] if seed is None else [shuffle_key(key, seed), key]


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    strata: Sequence[str] = (),
    seed: int | None = None,
    output_col: str = "fold",
) -> DataFrame:
    """Add a fold number. Within each stratum, fold sizes differ by at most one.

    Folds are contiguous ranges of rows ordered by the unique ``key``, or randomly if seeded.
    """
    numbered = add_row_number(
        df, key_order(key, seed), strata, output_col, size="_rows"
    )
    fold = fold_for_position(col(output_col), col("_rows"), num_folds)
    return numbered.withColumn(output_col, fold).drop("_rows")


class KeyRangeSplitter:
    """Splits a table into contiguous ranges of its unique key without shuffling the full rows.

    Only the key column is sorted: by value, or randomly if a seed is given. The few boundary keys
    are collected to the driver, so any scan can assign folds by comparing keys against them.
    """

    def __init__(self, df: DataFrame, key: str, seed: int | None = None):
        self._key, self._seed = key, seed
        self._key_type = df.schema[key].dataType.simpleString()
        self._rows, self._positions = run_concurrently(
            df.count, lambda: add_row_number(df.select(key), key_order(key, seed))
        )

    def folds(self, *fold_counts: int) -> list[Column]:
        """Return one fold-number expression for each of ``fold_counts``."""
        return self._runs(
            [
                compute_fold_boundaries(self._rows, num_folds)[1:-1]
                for num_folds in fold_counts
            ]
        )

    def nested_folds(
        self, num_outer: int, num_inner: int
    ) -> tuple[Column, list[Column]]:
        """Return the outer fold number and, per outer fold, the inner fold of its training rows."""
        outer_boundaries = compute_fold_boundaries(self._rows, num_outer)
        boundary_lists = [outer_boundaries[1:-1]]
        for holdout_start, holdout_end in zip(outer_boundaries, outer_boundaries[1:]):
            holdout_size = holdout_end - holdout_start
            inner_boundaries = compute_fold_boundaries(
                self._rows - holdout_size, num_inner
            )[1:-1]
            boundary_lists.append(
                [
                    start if start < holdout_start else start + holdout_size
                    for start in inner_boundaries
                ]
            )
        outer_fold, *inner_folds = self._runs(boundary_lists)
        return outer_fold, [
            when(outer_fold != i, fold) for i, fold in enumerate(inner_folds)
        ]

    def _runs(self, boundary_lists: Sequence[Sequence[int]]) -> list[Column]:
        boundary_positions = sorted(
            {position for boundaries in boundary_lists for position in boundaries}
        )
        keys = self._positions.select("position", col(self._key).cast("string"))
        indicator_sql = {
            position: self._reaches(f"CAST({literal(key_str)} AS {self._key_type})")
            for position, key_str in keys.filter(
                col("position").isin(boundary_positions)
            ).collect()
        }
        return [
            expr(" + ".join(indicator_sql.get(p, "0") for p in boundaries) or "0")
            for boundaries in boundary_lists
        ]

    def _reaches(self, boundary: str) -> str:
        """Return SQL that evaluates to 1 for keys ordered at or after ``boundary``, otherwise 0."""
        key_sql = identifier(self._key)
        if self._seed is None:
            return f"int({key_sql} >= {boundary})"
        key_hash = shuffle_key_sql(key_sql, self._seed)
        boundary_hash = shuffle_key_sql(boundary, self._seed)
        return f"int(if({key_hash} = {boundary_hash}, {key_sql} >= {boundary}, {key_hash} > {boundary_hash}))"


def add_consecutive_fold(df: DataFrame, key: str, num_folds: int) -> DataFrame:
    """Add the same ``fold`` column as :func:`assign_folds` without shuffling a wide table."""
    (fold,) = KeyRangeSplitter(df, key).folds(num_folds)
    return df.withColumn("fold", fold)


def stratified_fold(
    labels: DataFrame, key: str, num_folds: int, label_col: str = "label"
) -> Column:
    """Return a fold expression matching :func:`assign_folds` stratified by a 0/1 label."""
    materialized = materialize(labels.select(key, label_col))
    is_positive = col(label_col) == 1
    (positive_fold,), (negative_fold,) = map_concurrently(
        lambda class_filter: KeyRangeSplitter(
            materialized.filter(class_filter), key
        ).folds(num_folds),
        [is_positive, ~is_positive],
    )
    return when(is_positive, positive_fold).otherwise(negative_fold)


def add_balanced_weight(
    df: DataFrame, label_col: str = "label", output_col: str = "weight"
) -> DataFrame:
    """Add the class weight ``total rows / (classes present * rows in class)`` for a 0/1 label."""
    is_positive = col(label_col) == 1
    positive_count, negative_count = df.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    mean_class_size = (positive_count + negative_count) / (
        2 if positive_count and negative_count else 1
    )
    class_size = when(is_positive, positive_count).otherwise(negative_count)
    return df.withColumn(output_col, try_divide(lit(mean_class_size), class_size))
