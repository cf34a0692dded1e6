"""Retail return reports: volumes, repeat returners, lost profit and predictors of returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.operators.joins import semi_join, lookup_join
from hearthmart.operators.levels import level_counts
from hearthmart.operators.metrics import confusion_matrix, roc_auc
from hearthmart.operators.ordering import add_rank
from hearthmart.operators.reshape import (
    melt,
    stack_cells,
    union_tables,
    append_null_row,
)
from hearthmart.plans.retail.lines import (
    add_product_returns,
    clean,
    filter_confirmed_returns,
    read_labelled_lines,
    read_order_lines,
    read_returns,
)
from hearthmart.workspace import materialize

REPEAT_THRESHOLDS = (1, 5)
RATE_DIMENSIONS = ("region_name", "category", "sub_category")
RETURN_SCORES = (
    "sales",
    "profit",
    "discount",
    "shipping_cost",
    "process_days",
    "prior_returns",
    "product_returns",
)


def _aggregate_by_section(df: DataFrame, section_columns: dict[str, str]) -> DataFrame:
    """Sum line counts and profit per section and non-null item.

    ``section_columns`` maps each section name to its item column.
    """
    item_exprs = [f"string({name})" for name in section_columns.values()]
    return (
        stack_cells(
            df, {"section": section_columns}, {"item": item_exprs}, ["lines", "profit"]
        )
        .filter(col("item").isNotNull())
        .groupBy("section", "item")
        .agg(
            F.sum("lines").alias("tally"),
            sum_or_zero("profit").cast("decimal(28,2)").alias("profit"),
        )
    )


def _aggregate_by_return_region(
    returned_lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Sum lines and profit per order and return region, aggregating before the join fans out."""
    order_totals = returned_lines.groupBy("order_id").agg(
        F.sum("lines").alias("lines"), F.sum("profit").alias("profit")
    )
    return_regions = returns.select("order_id", "region_name").distinct()
    return lookup_join(return_regions, order_totals, ["order_id"], "inner")


def _aggregate_repeat_returners(returned_df: DataFrame) -> DataFrame:
    customers = (
        returned_df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .count()
    )
    count_exprs = {f"over_{n}": count_if(col("count") > n) for n in REPEAT_THRESHOLDS}
    counts = customers.agg(*[expr.alias(item) for item, expr in count_exprs.items()])
    long_df = melt(
        counts, list(count_exprs), name="item", value="tally", value_type="bigint"
    )
    return long_df.withColumn("section", lit("customers"))


def summarise_returns(order_lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Build the returns report from raw order lines and returns; see :func:`returns_report`."""
    line_sections = {
        "year": "order_year",
        "order_region": "region_name",
        "category": "category",
        "sub_category": "sub_category",
    }
    lines = order_lines.withColumn("lines", lit(1))
    confirmed_returns = filter_confirmed_returns(returns)
    returned_lines = materialize(
        clean(semi_join(lines, confirmed_returns, ["order_id"])).select(
            "order_id", "customer_id", "lines", "profit", *line_sections.values()
        )
    )
    sections = [
        _aggregate_by_section(returned_lines, line_sections),
        _aggregate_by_section(
            _aggregate_by_return_region(returned_lines, confirmed_returns),
            {"return_region": "region_name"},
        ),
        _aggregate_by_section(clean(lines), {"year_all": "order_year"}),
        _aggregate_repeat_returners(returned_lines),
    ]
    return add_rank(union_tables(sections), [desc("tally"), "item"], ["section"])


def returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned line counts and lost profit, ranked by count within each ``section``.

    The sections are ``year``, ``order_region``, ``return_region``, ``category`` and
    ``sub_category``. ``year_all`` covers all lines as a baseline, and ``customers`` counts
    customers with more than one, and more than five, returned lines.
    """
    return summarise_returns(
        read_order_lines(spark, data_dir), read_returns(spark, data_dir)
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-level and order-level return rates per region, category and sub-category.

    Raw counts are biased by sales volume; rates show where returns are more likely.
    """
    labelled_lines = read_labelled_lines(spark, data_dir)
    orders = level_counts(labelled_lines, RATE_DIMENSIONS, by=["order_id", "label"])
    line_count = F.sum("rows")
    returned_line_count = F.sum(col("rows") * col("label"))
    rates = orders.groupBy(col("feature").alias("dimension"), "level").agg(
        line_count.alias("line_count"),
        returned_line_count.alias("returned_lines"),
        count("*").alias("order_count"),
        F.sum("label").alias("returned_orders"),
        (returned_line_count / line_count).alias("line_rate"),
        (F.sum("label") / count("*")).alias("order_rate"),
    )
    return add_rank(rates, [desc("order_rate"), "level"], ["dimension"])


def product_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order line with its product's return counts, overall and on earlier dates only."""
    return add_product_returns(read_labelled_lines(spark, data_dir)).select(
        "row_id",
        "product_id",
        "ordered_on",
        "label",
        "product_returns",
        "prior_returns",
    )


def return_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for predicting a return when the product has prior returns."""
    lines = add_product_returns(read_labelled_lines(spark, data_dir))
    predictions = lines.withColumn("predicted", (col("prior_returns") > 0).cast("int"))
    return confusion_matrix(predictions, "label", "predicted").withColumnRenamed(
        "rows", "line_count"
    )


def return_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each feature as a univariate predictor of returns.

    Any advantage of ``product_returns`` over ``prior_returns`` is due to label leakage.
    """
    lines = add_product_returns(read_labelled_lines(spark, data_dir))
    scores = melt(append_null_row(lines), RETURN_SCORES, ["label"], name="score_name")
    return roc_auc(scores, "label", "value", ["score_name"])
