"""Summary tables for histograms, box plots, density curves and normality tests."""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from hearthmart.functions.numeric import normal_cdf, normal_density, sum_or_zero, varies
from hearthmart.functions.sql_text import column, literal
from hearthmart.operators.joins import lookup_join, measured
from hearthmart.operators.ordering import add_running_total
from hearthmart.operators.quantiles import (
    QUARTILES,
    quantile_rows,
    quantiles_from_counts,
    value_counts,
)
from hearthmart.operators.reshape import melt, stack_cells
from hearthmart.sources.tables import create_df_from_tuples
from hearthmart.workspace import materialize

# Prevents floating-point error from assigning a value on a bin edge to the previous bin.
_EDGE_TOLERANCE = 1e-9
_STANDARD_NORMAL = NormalDist()
_WHISKER_IQR_MULTIPLIER = 1.5
_KDE_MARGIN_BANDWIDTHS = 3
_KOLMOGOROV_TERMS = 100
_KOLMOGOROV_MIN_Z = 0.1


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of each listed column on the ``raw`` and ``log`` scales.

    Empty bins are included, and the last bin includes its upper edge. The log scale treats 0 as 1
    and excludes negative values.
    """
    scales = {"raw": "value", "log": "ln(if(value = 0, 1, value))"}
    melted = melt(df, list(bins))
    scaled = stack_cells(
        melted, {"scale": scales}, {"x": scales.values()}, ["feature"]
    ).dropna()
    padding = when(varies("x"), 0.0).otherwise(0.5)
    bounds = (
        scaled.groupBy("feature", "scale")
        .agg((F.min("x") - padding).alias("low"), (F.max("x") + padding).alias("high"))
        .withColumn("bins", expr(literal(bins))[col("feature")])
    )
    low = col("low")
    span = col("high") - col("low")
    num_bins = col("bins")
    index = least(
        floor(num_bins * (col("x") - low) / span + _EDGE_TOLERANCE), num_bins - 1
    )
    # The bounds are safe to broadcast: there are only two rows per column.
    joined = scaled.join(broadcast(bounds), ["feature", "scale"])
    bin_counts = joined.groupBy(
        "feature", "scale", index.cast("int").alias("bin")
    ).count()
    all_bins = bounds.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return lookup_join(all_bins, bin_counts, ["feature", "scale", "bin"]).select(
        "feature",
        "scale",
        "bin",
        (low + col("bin") * span / num_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * span / num_bins).alias("upper_edge"),
        coalesce("count", lit(0)).alias("rows"),
    )


def box_summary(df: DataFrame, value_col: str, groups: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers within 1.5 * IQR and the outlier count per group."""
    counts = materialize(value_counts(df, value_col, groups))
    quartiles = measured(quantiles_from_counts(counts, QUARTILES, groups))
    margin = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    return (
        lookup_join(counts, quartiles, groups)
        .groupBy(*groups, "value_count", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            sum_or_zero(when(~is_inlier, col("rows"))).alias("outliers"),
        )
    )


def mean_with_confidence_interval(
    df: DataFrame, value_col: str, groups: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and a normal CI (``ci_low``, ``ci_high``) per group."""
    values = column(value_col).cast("double")
    margin = z * try_divide(stddev_samp(values), sqrt(count(values)))
    return df.groupBy(*groups).agg(
        count(values).alias("value_count"),
        avg(values).alias("mean"),
        (avg(values) - margin).alias("ci_low"),
        (avg(values) + margin).alias("ci_high"),
    )


def estimate_kernel_density(
    df: DataFrame, value_col: str, num_points: int = 100
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, along with the fitted normal density.

    The result is empty if the column has fewer than two distinct values.
    """
    values = column(value_col)
    stats = df.agg(
        varies(values).alias("varies"),
        F.min(values).alias("low"),
        F.max(values).alias("high"),
        avg(values).alias("mean"),
        stddev_pop(values).alias("deviation"),
        (stddev_samp(values) * F.pow(count(values), -1 / 5)).alias("bandwidth"),
    ).first()
    if not stats.varies:
        double_cols = ["x", "density", "fit_mean", "fit_sd", "normal_density"]
        schema = ", ".join(["point int", *(f"{name} double" for name in double_cols)])
        return create_df_from_tuples(df.sparkSession, [], schema)
    margin = _KDE_MARGIN_BANDWIDTHS * stats.bandwidth
    step = (stats.high - stats.low + 2 * margin) / (num_points - 1)
    x = stats.low - margin + col("point") * step
    kernel = normal_density(x, col("value"), stats.bandwidth)
    return (
        value_counts(df, value_col)
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .groupBy("point")
        .agg((F.sum(kernel * col("rows")) / F.sum("rows")).alias("density"))
        .select(
            "point",
            x.alias("x"),
            "density",
            lit(stats.mean).alias("fit_mean"),
            lit(stats.deviation).alias("fit_sd"),
            normal_density(x, stats.mean, stats.deviation).alias("normal_density"),
        )
    )


def _kolmogorov_p_value(z: Column) -> Column:
    def add_term(acc: Column, k: Column) -> Column:
        return acc + 2 * F.pow(lit(-1.0), k - 1) * exp(-2 * k * k * z * z)

    series = aggregate(sequence(lit(1), lit(_KOLMOGOROV_TERMS)), lit(0.0), add_term)
    return when(z < _KOLMOGOROV_MIN_Z, 1.0).when(series > 1, 1.0).otherwise(series)


def normality_test(
    df: DataFrame, value_col: str, against: NormalDist = _STANDARD_NORMAL
) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov normality statistics with asymptotic p-values.

    ``scaling`` is ``raw`` for the reference distribution ``against`` and ``standardized`` for a
    normal with the data's mean and standard deviation. Both tests share one distributed sort.
    """
    values = column(value_col)
    fitted_params = df.agg(
        avg(values), when(varies(values), stddev_pop(values))
    ).first()
    normal_params = {
        "raw": (against.mean, against.stdev),
        "standardized": fitted_params,
    }
    z_exprs = {
        name: f"(value - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in normal_params.items()
    }
    counts = add_running_total(value_counts(df, value_col), ["value"], col("rows"))
    count_below = col("before")
    cumulative_count = col("before") + col("rows")
    expected = col("expected")
    total = col("total")
    distance = greatest(
        cumulative_count / total - expected, expected - count_below / total
    )
    return (
        stack_cells(
            counts, {"scaling": z_exprs}, {"z": z_exprs.values()}, counts.columns
        )
        .withColumn("expected", normal_cdf(col("z")))
        .groupBy("scaling", total.alias("value_count"))
        .agg(F.max(distance).alias("statistic"))
        .withColumn(
            "p_value", _kolmogorov_p_value(col("statistic") * sqrt("value_count"))
        )
    )


def qq_table(df: DataFrame, value_col: str) -> DataFrame:
    """Build normal Q-Q data for exact percentiles 1 to 99, with a line through the quartiles."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    normal_quantiles = expr(
        literal([_STANDARD_NORMAL.inv_cdf(p) for p in probabilities])
    )
    global_window = Window.partitionBy()

    def quartile(probability: float) -> Column:
        matching_quantile = when(col("probability") == probability, col("quantile"))
        return F.max(matching_quantile).over(global_window)

    percent = rint(col("probability") * 100).cast("int")
    z = element_at(normal_quantiles, percent)
    z1 = _STANDARD_NORMAL.inv_cdf(0.25)
    z3 = _STANDARD_NORMAL.inv_cdf(0.75)
    line = quartile(0.25) + (quartile(0.75) - quartile(0.25)) * ((z - z1) / (z3 - z1))
    return quantile_rows(value_counts(df, value_col), probabilities).select(
        percent.alias("percent"),
        z.alias("normal_quantile"),
        "quantile",
        line.alias("line_value"),
    )
