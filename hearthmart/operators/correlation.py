"""Pairwise correlations and simple linear regression."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from hearthmart.functions.numeric import varies
from hearthmart.functions.sql_text import column, identifier, literal
from hearthmart.operators.reshape import melt, append_null_row

_PAIR_SUMS = ["rows", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]
_PAIR_MINS = ["low_a", "low_b"]
_PAIR_MAXES = ["high_a", "high_b"]
_PAIR_FIELDS = ["a", "b", *_PAIR_SUMS, *_PAIR_MINS, *_PAIR_MAXES]


def compute_regression_moments(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, means and centred cross-products per group, skipping null x or y.

    ``sxx``, ``sxy`` and ``syy`` are exactly 0 where a variable is constant.
    """
    both_present = column(x).isNotNull() & column(y).isNotNull()
    pairs_df = df.select(
        *group_cols,
        when(both_present, column(x)).cast("double").alias("x"),
        when(both_present, column(y)).cast("double").alias("y"),
    )
    row_count = count("x")
    return pairs_df.groupBy(*group_cols).agg(
        row_count.alias("rows"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        when(varies("x"), var_pop("x") * row_count).otherwise(0.0).alias("sxx"),
        when(varies("x") & varies("y"), covar_pop("x", "y") * row_count)
        .otherwise(0.0)
        .alias("sxy"),
        when(varies("y"), var_pop("y") * row_count).otherwise(0.0).alias("syy"),
    )


def fit_trend_lines(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit y on x by OLS per group, returning ``rows``, ``slope``, ``intercept`` and ``r2``."""
    slope = try_divide("sxy", "sxx")
    return compute_regression_moments(df, x, y, group_cols).select(
        *group_cols,
        "rows",
        slope.alias("slope"),
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        (slope * try_divide("sxy", "syy")).alias("r2"),
    )


def _pair_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's sums, minima and maxima per column pair, where both are non-null."""
    sums, mins, maxes = None, np.inf, -np.inf
    for batch in batches:
        values = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        present = ~np.isnan(values)
        mask = present.astype(float)
        filled = np.where(present, values, 0.0)
        batch_sums = np.stack(
            [mask.T @ mask, filled.T @ mask, filled.T**2 @ mask, filled.T @ filled]
        )
        sums = batch_sums if sums is None else sums + batch_sums
        batch_mins, batch_maxes = [], []
        for other_present in present.T:
            paired_values = values[other_present]
            batch_mins.append(np.fmin.reduce(paired_values, initial=np.inf))
            batch_maxes.append(np.fmax.reduce(paired_values, initial=-np.inf))
        mins = np.minimum(mins, np.column_stack(batch_mins))
        maxes = np.maximum(maxes, np.column_stack(batch_maxes))
    if sums is not None:
        counts, totals, squares, products = sums
        matrices = [
            *np.indices(counts.shape, float),
            counts,
            totals,
            totals.T,
            squares,
            squares.T,
        ]
        matrices += [products, mins, mins.T, maxes, maxes.T]
        yield pa.record_batch([matrix.ravel() for matrix in matrices], _PAIR_FIELDS)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, where both are non-null.

    Each task aggregates its partition into a few matrices by matrix multiplication, so rows are
    never exploded into column pairs. An initial scan computes the column means, which are
    subtracted from the values for numerical stability.
    """
    means = dict(melt(df, columns).groupBy("feature").avg("value").collect())
    centred_exprs = [
        f"double({identifier(name)}) - {literal(means.get(name))}" for name in columns
    ]
    centred_df = df.selectExpr(
        *[f"{expr} AS c{i}" for i, expr in enumerate(centred_exprs)]
    )
    pair_stats_df = (
        append_null_row(centred_df)
        .mapInArrow(
            _pair_statistics, ", ".join(f"{name} double" for name in _PAIR_FIELDS)
        )
        .groupBy("a", "b")
        .agg(
            *[F.sum(name).alias(name) for name in _PAIR_SUMS],
            *[F.min(name).alias(name) for name in _PAIR_MINS],
            *[F.max(name).alias(name) for name in _PAIR_MAXES],
        )
    )
    pearson_expr = """try_divide(
        sum_ab - sum_a * sum_b / rows,
        sqrt((sum_aa - sum_a * sum_a / rows) * (sum_bb - sum_b * sum_b / rows)))"""
    return pair_stats_df.selectExpr(
        f"{literal(columns)}[int(a)] AS column_a",
        f"{literal(columns)}[int(b)] AS column_b",
        "bigint(rows) AS pair_count",
        f"if(low_a < high_a AND low_b < high_b, greatest(-1D, least(1D, {pearson_expr})), NULL)"
        " AS correlation",
    )
