"""Exploratory analysis of house features and prices: distributions and relationships."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    log1p,
    lower,
    when,
)

from hearthmart.functions.periods import month_start, year_month
from hearthmart.operators.correlation import pairwise_correlations, fit_trend_lines
from hearthmart.operators.distributions import (
    box_summary,
    estimate_kernel_density,
    histograms,
)
from hearthmart.operators.joins import lookup_join
from hearthmart.operators.levels import melt_levels
from hearthmart.operators.ordering import add_rank, add_row_number
from hearthmart.operators.profile import skew_profile
from hearthmart.operators.quantiles import MEDIAN, QUARTILES, quantiles
from hearthmart.operators.reshape import (
    sum_aligned_tables,
    melt,
    pivot_sum,
    stack_cells,
    append_null_row,
    explode_with_overall,
)
from hearthmart.plans.houses.recipes import OPTIONAL_PARTS, SKEW_SETTINGS
from hearthmart.plans.houses.tables import (
    BASEMENT_AREAS,
    BASEMENT_BATHS,
    BASEMENT_TYPES,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PORCH_AREAS,
    PRICE,
    SPLIT,
    read_houses,
    read_train,
)

FEATURE_BINS, PRICE_BINS = 10, 50

# Size features that are 0 when the amenity is absent, and outlier thresholds for two of them.
OPTIONAL_SIZES = (
    "bsmt_fin_sf1",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "low_qual_fin_sf",
    "garage_area",
    "wood_deck_sf",
    *PORCH_AREAS,
    "pool_area",
    "misc_val",
)
OUTLIER_THRESHOLDS = {"bsmt_fin_sf1": 3000, "total_bsmt_sf": 5000}

# Low-cardinality integer features: ratings, counts and years.
DISCRETE_NUMBERS = (
    "overall_qual",
    "overall_cond",
    *BASEMENT_BATHS,
    "full_bath",
    "half_bath",
    "bedroom_abv_gr",
    "kitchen_abv_gr",
    "tot_rms_abv_grd",
    "fireplaces",
    "garage_cars",
    "year_built",
    "year_remod_add",
    "garage_yr_blt",
)
OPTIONAL_CATEGORIES = tuple(
    name for name in CATEGORICAL_FEATURES if name in OPTIONAL_PARTS
)
ABSENT = "(absent)"

# Basement finish types, ordered from good living quarters to unfinished.
BASEMENT_FINISHES = ("GLQ", "ALQ", "BLQ", "Rec", "LwQ", "Unf")


def skew_correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric feature's skewness and the effect of both recipe Box-Cox settings."""
    return skew_profile(read_houses(spark, data_dir), NUMERIC_FEATURES, SKEW_SETTINGS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and price, tolerating nulls."""
    return pairwise_correlations(
        read_train(spark, data_dir), [*NUMERIC_FEATURES, PRICE]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and log-transformed histograms of the numeric features and price."""
    bins = {**dict.fromkeys(NUMERIC_FEATURES, FEATURE_BINS), PRICE: PRICE_BINS}
    bin_counts = histograms(read_train(spark, data_dir), bins)
    return bin_counts.withColumnRenamed("rows", "houses")


def summarise_price_boxplots(houses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute price box plot statistics per level of ``columns``, ranked by median per column."""
    unpivoted = melt_levels(houses, columns, [PRICE]).filter(col("level").isNotNull())
    boxplot_stats = box_summary(unpivoted, PRICE, ["feature", "level"])
    ranked = add_rank(boxplot_stats, ["median", "level"], ["feature"])
    return ranked.withColumnRenamed("value_count", "houses")


def price_boxes_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics per categorical level and per sale month by neighborhood."""
    interaction_col = "mo_sold|neighborhood"
    level = concat(col("mo_sold").cast("string"), lit("|"), "neighborhood")
    return summarise_price_boxplots(
        read_train(spark, data_dir).withColumn(interaction_col, level),
        [*CATEGORICAL_FEATURES, interaction_col],
    )


def price_boxes_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics per rating, count and year; a trend line hides this detail."""
    return summarise_price_boxplots(read_train(spark, data_dir), DISCRETE_NUMBERS)


def price_boxes_by_optional_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics for amenities (garage, pool, etc.); null is ``(absent)``."""
    houses = read_train(spark, data_dir).fillna(
        ABSENT, subset=list(OPTIONAL_CATEGORIES)
    )
    return summarise_price_boxplots(houses, OPTIONAL_CATEGORIES)


def price_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of price on each numeric feature.

    The ``in_range`` scope refits the optional size features, excluding zeros and outliers.
    """
    in_range_exprs = []
    for name in OPTIONAL_SIZES:
        below_threshold = (
            f"{name} < {OUTLIER_THRESHOLDS[name]}"
            if name in OUTLIER_THRESHOLDS
            else "true"
        )
        in_range_exprs.append(f"if({name} > 0 AND {below_threshold}, {name}, NULL)")
    labels = {
        "feature": [*NUMERIC_FEATURES, *OPTIONAL_SIZES],
        "scope": ["all"] * len(NUMERIC_FEATURES) + ["in_range"] * len(OPTIONAL_SIZES),
    }
    houses = append_null_row(read_train(spark, data_dir))
    unpivoted = stack_cells(
        houses, labels, {"value": [*NUMERIC_FEATURES, *in_range_exprs]}, [PRICE]
    )
    trend_lines = fit_trend_lines(unpivoted, "value", PRICE, ["feature", "scope"])
    return trend_lines.withColumnRenamed("rows", "houses")


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the kernel density of log prices with a normal density to assess the log transform."""
    log_prices = read_train(spark, data_dir).select(log1p(PRICE).alias("log_price"))
    return estimate_kernel_density(log_prices, "log_price")


def monthly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales counts and price quartiles, per neighborhood and for ``(all)``."""
    sales = read_train(spark, data_dir).select(
        month_start(col("yr_sold"), col("mo_sold")).alias("month_start"),
        explode_with_overall("neighborhood").alias("neighborhood"),
        PRICE,
    )
    dated_sales = sales.filter(col("month_start").isNotNull())
    return quantiles(
        dated_sales, PRICE, QUARTILES, ["month_start", "neighborhood"]
    ).select(
        year_month("month_start").alias("year_month"),
        "neighborhood",
        "month_start",
        col("value_count").alias("houses"),
        *QUARTILES,
    )


def neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each neighborhood: counts per split, median frontage and quality, frequency rank."""
    houses = read_houses(spark, data_dir).filter(col("neighborhood").isNotNull())
    is_train = col(SPLIT) == "train"
    measures = {
        "median_frontage": col("lot_frontage"),
        "median_quality": when(is_train, col("overall_qual")),
    }
    unpivoted = melt(houses.withColumns(measures), list(measures), ["neighborhood"])
    medians = (
        quantiles(unpivoted, "value", MEDIAN, ["neighborhood", "feature"])
        .groupBy("neighborhood")
        .pivot("feature", list(measures))
        .max("median")
    )
    counts = houses.groupBy("neighborhood").agg(
        count_if(is_train).alias("train_houses"),
        count_if(~is_train).alias("test_houses"),
        count("lot_frontage").alias("frontage_count"),
    )
    summary = lookup_join(counts, medians, ["neighborhood"])
    numbered = add_row_number(summary, [desc("train_houses"), "neighborhood"])
    frequency_index = when(col("train_houses") > 0, col("position").cast("int"))
    return numbered.withColumn("frequency_index", frequency_index).drop("position")


def basement_area_by_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum basement area by neighborhood and finish type across both basement sections.

    ``other`` holds areas with a null or unlisted finish type; a type with no houses is null.
    """
    houses = read_houses(spark, data_dir).filter(col("neighborhood").isNotNull())
    pivot_values = [*map(str.lower, BASEMENT_FINISHES), "other"]
    pivot_tables = []
    for type_col, area_col in zip(BASEMENT_TYPES, BASEMENT_AREAS):
        finish_type = when(
            col(type_col).isin(*BASEMENT_FINISHES), lower(type_col)
        ).otherwise("other")
        with_finish_type = houses.withColumn("heading", finish_type)
        pivot_tables.append(
            pivot_sum(
                with_finish_type, ["neighborhood"], "heading", pivot_values, area_col
            )
        )
    return sum_aligned_tables(pivot_tables, ["neighborhood"])
