"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` buffers a group's values in one task's memory. The exact operators
here compute value counts first and then locate the target positions with a distributed running
total, so a group may be as large as the table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, percentile_approx, when

from hearthmart.functions.sql_text import column, literal
from hearthmart.operators.ordering import add_running_total

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SKETCH_ACCURACY = 10_000


def value_counts(
    df: DataFrame, value_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per group and non-null ``value``, with values cast to double."""
    values = df.select(*groups, column(value_col).cast("double").alias("value"))
    non_null = values.filter(col("value").isNotNull())
    return non_null.groupBy(*groups, "value").agg(count("*").alias("rows"))


def quantile_rows(
    counts: DataFrame, probabilities: Sequence[float], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute one ``quantile`` row per group and ``probability`` from :func:`value_counts` output.

    The quantile lies at position p*(n-1) of the n sorted values and is interpolated linearly.
    """

    def position(probability: Column) -> Column:
        return probability * (col("total") - 1)

    def is_interpolation_bound(probability: Column) -> Column:
        first = col("before")
        last = col("before") + col("rows") - 1
        return (position(probability) > first - 1) & (position(probability) < last + 1)

    probability_array = expr(literal([float(p) for p in probabilities]))
    bounds = add_running_total(counts, ["value"], col("rows"), groups).withColumn(
        "probability", explode(F.filter(probability_array, is_interpolation_bound))
    )
    low, high = F.min("value"), F.max("value")
    quantile = low + (high - low) * (position(col("probability")) % 1)
    result = bounds.groupBy(*groups, "total", "probability").agg(
        quantile.alias("quantile")
    )
    return result.withColumnRenamed("total", "value_count")


def quantiles_from_counts(
    counts: DataFrame, probabilities: Mapping[str, float], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_count`` and named quantile columns per group from :func:`value_counts`."""
    quantile_exprs = [
        F.max(when(col("probability") == probability, col("quantile"))).alias(name)
        for name, probability in probabilities.items()
    ]
    long_df = quantile_rows(counts, list(probabilities.values()), groups)
    return long_df.groupBy(*groups, "value_count").agg(*quantile_exprs)


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    groups: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the requested quantiles for each group with a non-null value.

    Quantiles are exact by default. If ``accuracy`` is set, a single-pass sketch approximates them
    with a rank error of at most ``value_count / accuracy``.
    """
    if accuracy is None:
        return quantiles_from_counts(
            value_counts(df, value_col, groups), probabilities, groups
        )
    values = column(value_col).cast("double")
    approx_df = df.groupBy(*groups).agg(
        count(values).alias("value_count"),
        percentile_approx(values, list(probabilities.values()), accuracy).alias(
            "estimates"
        ),
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return approx_df.filter(col("value_count") > 0).select(
        *groups, "value_count", *estimates
    )
