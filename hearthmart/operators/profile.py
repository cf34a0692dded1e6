"""Column profiling. Each function handles any number of columns in a fixed number of scans."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from hearthmart.functions.numeric import box_cox_sql, varies
from hearthmart.functions.sql_text import identifier
from hearthmart.operators.joins import lookup_join
from hearthmart.operators.levels import melt_levels
from hearthmart.operators.quantiles import QUARTILES, quantiles
from hearthmart.operators.reshape import (
    melt,
    get_numeric_columns,
    stack_cells,
    append_null_row,
)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``null_count`` of each ``feature``."""
    null_checks = [f"{identifier(name)} IS NULL" for name in columns]
    null_flags = stack_cells(df, {"feature": columns}, {"is_null": null_checks})
    return null_flags.groupBy("feature").agg(count_if("is_null").alias("null_count"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, distinct count, mode and range of each column.

    The mode is ``mode_number`` for numeric columns and ``mode_text`` otherwise. Ties resolve to
    the smallest value.
    """
    numeric_cols = get_numeric_columns(df)
    value_exprs = {
        "text": [
            f"string({'NULL' if c in numeric_cols else identifier(c)})" for c in columns
        ],
        "number": [
            f"double({identifier(c) if c in numeric_cols else 'NULL'})" for c in columns
        ],
    }
    melted = stack_cells(append_null_row(df), {"feature": columns}, value_exprs)
    counts = melted.groupBy(melted.columns).count()
    has_value = col("text").isNotNull() | col("number").isNotNull()
    mode = F.min(when(has_value, struct(-col("count"), "text", "number")))
    num_padding_rows = 1
    return counts.groupBy("feature").agg(
        (F.sum("count") - num_padding_rows).alias("row_count"),
        (F.sum(when(~has_value, col("count"))) - num_padding_rows).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        mode["text"].alias("mode_text"),
        mode["number"].alias("mode_number"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feature."""
    melted = melt(append_null_row(df), columns)
    stats = melted.groupBy("feature").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = quantiles(melted, "value", QUARTILES, ["feature"]).drop("value_count")
    return lookup_join(stats, quartiles, ["feature"]).select(
        "feature", "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def skewness(values: Column | str) -> Column:
    """Return a population skewness aggregate that is null for a constant or empty group."""
    return when(varies(values), F.skewness(values))


def skew_profile(
    df: DataFrame, columns: Sequence[str], settings: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Compute feature skewness before and after Box-Cox for named (threshold, power) settings."""
    powers = [power for _, power in settings.values()]
    stats = (
        melt(append_null_row(df), columns)
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            skewness("value").alias("skew_before"),
            array(*[skewness(expr(box_cox_sql("value", p))) for p in powers]).alias(
                "after"
            ),
        )
    )
    skew_before = col("skew_before")
    results = []
    for index, (setting, (threshold, _)) in enumerate(settings.items()):
        is_skewed = coalesce(F.abs(skew_before) > threshold, lit(False))
        results.append(
            struct(
                lit(setting).alias("setting"),
                is_skewed.alias("corrected"),
                when(is_skewed, col("after")[index])
                .otherwise(skew_before)
                .alias("skew_after"),
            )
        )
    return stats.select("*", inline(array(*results))).select(
        "setting", "feature", "value_count", "skew_before", "corrected", "skew_after"
    )


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Compute each feature's exact ``value_count`` and approximate distinct count (``levels``).

    ``rsd`` is the relative standard deviation of the estimate.
    """
    return (
        melt_levels(append_null_row(df), columns)
        .groupBy("feature")
        .agg(
            count("level").alias("value_count"),
            approx_count_distinct("level", rsd).alias("levels"),
        )
    )
