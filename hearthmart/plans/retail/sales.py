"""Retail sales reports: volumes, seasonality and profitability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    dayofyear,
    explode,
    lit,
    lower,
    month,
    trunc,
    when,
)

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.functions.parsing import parse_date
from hearthmart.functions.periods import year_month
from hearthmart.operators.correlation import fit_trend_lines
from hearthmart.operators.distributions import mean_with_confidence_interval
from hearthmart.operators.profile import describe, estimate_cardinality
from hearthmart.operators.quantiles import QUARTILES, SKETCH_ACCURACY, quantiles
from hearthmart.operators.reshape import (
    melt,
    pivot_sum,
    stack_cells,
    explode_with_overall,
)
from hearthmart.plans.retail.lines import clean, read_order_lines

MEASURES = ("sales", "profit", "quantity", "discount", "shipping_cost")
MONEY_MEASURES = ("sales", "profit", "shipping_cost")
PRODUCT_CATEGORIES = ("Devices", "Interiors", "Stationery")
CATEGORICAL_COLUMNS = (
    "order_id",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "postal_code",
    "city",
    "state_name",
    "country",
    "region_name",
    "market",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "order_priority",
)


def _aggregate_daily_quantity(
    lines: DataFrame, date_columns: dict[str, str]
) -> DataFrame:
    """Sum quantity per ``basis``, ``day`` and category, dropping unparseable dates.

    Date strings are parsed after aggregation, once per group rather than once per row.
    """
    value_columns = {"date_text": date_columns.values()}
    return (
        stack_cells(
            lines, {"basis": date_columns}, value_columns, ["category", "quantity"]
        )
        .groupBy("basis", "date_text", "category")
        .agg(sum_or_zero("quantity").alias("quantity"))
        # Drop nulls with explode: a filter on the parsed date would be pushed down below the
        # aggregate and parse every row.
        .withColumn("day", explode(array_compact(array(parse_date(col("date_text"))))))
    )


def seasonal_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units ordered and shipped per year-month, calendar month and day of the year.

    Intended for inventory planning. Includes per-category rows and an ``(all)`` rollup.
    """
    date_columns = {"Order": "order_date", "Ship": "ship_date"}
    grains = {
        "year_month": year_month("day"),
        "month": month("day"),
        "day_of_year": dayofyear("day"),
    }
    daily_df = _aggregate_daily_quantity(
        read_order_lines(spark, data_dir), date_columns
    ).withColumns(grains)
    return (
        melt(
            daily_df,
            list(grains),
            ["basis", "category", "quantity"],
            "grain",
            "period",
            "int",
        )
        .withColumn("category", explode_with_overall("category"))
        .groupBy("basis", "grain", "period", "category")
        .agg(F.sum("quantity").alias("quantity"))
    )


def month_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot units ordered into one row per calendar month and one column per product category."""
    lines = read_order_lines(spark, data_dir).filter(col("category").isNotNull())
    is_known = col("category").isin(*PRODUCT_CATEGORIES)
    daily_df = _aggregate_daily_quantity(lines, {"Order": "order_date"}).select(
        month("day").alias("order_month"),
        when(is_known, lower("category"))
        .otherwise("other_categories")
        .alias("heading"),
        "quantity",
    )
    pivot_values = [*map(str.lower, PRODUCT_CATEGORIES), "other_categories"]
    return pivot_sum(daily_df, ["order_month"], "heading", pivot_values, "quantity")


def monthly_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean sales per order line, with a 95% confidence interval."""
    lines = clean(read_order_lines(spark, data_dir)).filter(
        col("ordered_on").isNotNull()
    )
    monthly_df = lines.withColumn("month_start", trunc("ordered_on", "month"))
    return mean_with_confidence_interval(
        monthly_df, "sales", ["month_start"]
    ).withColumnsRenamed({"value_count": "line_count", "mean": "mean_sales"})


def losses_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals for order lines with negative profit. Monetary sums are exact."""
    lines = clean(read_order_lines(spark, data_dir))
    measures = ("sales", "profit", "quantity", "shipping_cost")
    # Pre-filter on the raw string: negatives need a minus sign, and this is cheaper than parsing.
    loss_candidates = lines.filter(col("profit_amount").contains("-"))
    return (
        loss_candidates.filter((col("profit") < 0) & col("ordered_on").isNotNull())
        .groupBy("order_year")
        .agg(
            count("*").alias("line_count"),
            *[sum_or_zero(name).alias(name) for name in measures]
        )
    )


def profit_on_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order line's profit from a least-squares regression of profit on sales."""
    amounts = clean(read_order_lines(spark, data_dir)).select(
        "row_id", "sales", "profit"
    )
    fit = fit_trend_lines(amounts, "sales", "profit").first()
    slope = lit(fit.slope).cast("double")
    intercept = lit(fit.intercept).cast("double")
    return amounts.withColumns(
        {
            "slope": slope,
            "intercept": intercept,
            "expected_profit": intercept + slope * col("sales"),
        }
    )


def describe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each measure."""
    summary = describe(clean(read_order_lines(spark, data_dir)), MEASURES)
    return summary.withColumnRenamed("feature", "measure")


def approx_order_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate quartiles of the monetary columns per sub-category and for ``(all)`` in one pass."""
    lines = clean(read_order_lines(spark, data_dir))
    long_df = melt(lines, MONEY_MEASURES, ["sub_category"], name="measure")
    exploded_df = long_df.withColumn(
        "sub_category", explode_with_overall("sub_category")
    )
    return quantiles(
        exploded_df, "value", QUARTILES, ["measure", "sub_category"], accuracy
    )


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column to guide the choice of encoding."""
    estimates = estimate_cardinality(
        read_order_lines(spark, data_dir), CATEGORICAL_COLUMNS
    )
    return estimates.withColumnRenamed("feature", "column_name")
