"""Streaming aggregations and joins over order lines and returns.

These queries have no watermark: a line must count toward its order month however late it arrives,
and a return may arrive before its lines or months after them. State therefore grows with the
number of orders, which is why ``build_session`` configures Spark's RocksDB state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.parallel import run_concurrently
from hearthmart.plans.retail.lines import (
    clean,
    filter_confirmed_returns,
    read_order_lines,
    read_returns,
)
from hearthmart.sources.schemas import ORDER_LINES_LAYOUT, ORDER_RETURNS_LAYOUT
from hearthmart.streaming.sinks import append_rows, upsert_rows
from hearthmart.streaming.sources import backfill_stream
from hearthmart.workspace import materialize, new_run_folder

# AQE skew handling does not apply to streaming joins, so each order's lines are salted across this
# many state keys. The salt is part of the stored state: do not change it for an existing checkpoint.
ORDER_SALT_BUCKETS = 16


def _join_returned_orders(
    df: DataFrame, returns: DataFrame, salt_by: str, salt_buckets: int
) -> DataFrame:
    """Filter ``df`` to returned orders using a salted join against deduplicated returns."""
    returned_orders = (
        filter_confirmed_returns(returns).select("order_id").dropDuplicates()
    )
    all_salts = explode(sequence(lit(0), lit(salt_buckets - 1)))
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(salt_buckets)))
    joined_df = salted_df.join(
        returned_orders.withColumn("salt", all_salts), ["order_id", "salt"]
    )
    return joined_df.select(df.columns)


def _backfill_returns(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return backfill_stream(
        read_returns(spark, data_dir), f"{folder}/returns", ORDER_RETURNS_LAYOUT
    )


def update_monthly_quantity(lines: DataFrame, folder: str) -> DataFrame:
    """Upsert and return the line count and total quantity per month and category."""
    totals = (
        clean(lines)
        .filter(col("ordered_on").isNotNull() & col("category").isNotNull())
        .groupBy(col("order_year_month").alias("year_month"), "category")
        .agg(count("*").alias("line_count"), sum_or_zero("quantity").alias("quantity"))
    )
    return upsert_rows(totals, folder, ["year_month", "category"])


def append_returned_lines(
    lines: DataFrame,
    returns: DataFrame,
    folder: str,
    salt_buckets: int = ORDER_SALT_BUCKETS,
) -> DataFrame:
    """Append each order line to the output table once it and a matching return have arrived."""
    columns = [
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        "ordered_on",
        "profit",
    ]
    matched_df = _join_returned_orders(
        clean(lines).select(columns), returns, "row_id", salt_buckets
    )
    return append_rows(matched_df, folder)


def update_repeat_returners(
    returns: DataFrame,
    order_lines: DataFrame,
    folder: str,
    salt_buckets: int = ORDER_SALT_BUCKETS,
) -> DataFrame:
    """Upsert return counts for customers with more than one returned line, and return the table.

    ``order_lines`` is a static DataFrame, aggregated once to one row per order and customer.
    """
    grouped = order_lines.filter(col("customer_id").isNotNull()).groupBy(
        "order_id", "customer_id"
    )
    returned_line_count = F.sum("count")
    customer_totals = (
        _join_returned_orders(
            materialize(grouped.count()), returns, "customer_id", salt_buckets
        )
        .groupBy("customer_id")
        .agg(
            returned_line_count.alias("returned_lines"),
            count("*").alias("returned_orders"),
            (returned_line_count > 5).alias("over_5"),
        )
    )
    return upsert_rows(
        customer_totals.filter(col("returned_lines") > 1), folder, ["customer_id"]
    )


def stream_monthly_quantity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the order line stream into monthly line counts and quantities per category."""
    folder = output_dir or new_run_folder(spark, "stream_monthly_quantity")
    source_df = read_order_lines(spark, data_dir).select(
        "order_date", "category", "quantity"
    )
    return update_monthly_quantity(
        backfill_stream(source_df, f"{folder}/lines", ORDER_LINES_LAYOUT), folder
    )


def stream_returned_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Output each returned order line once, with its profit, using a stream-stream join."""
    folder = output_dir or new_run_folder(spark, "stream_returned_lines")
    source_df = read_order_lines(spark, data_dir).select(
        "row_id", "order_id", "customer_id", "product_id", "order_date", "profit_amount"
    )
    lines, returns = run_concurrently(
        lambda: backfill_stream(source_df, f"{folder}/lines", ORDER_LINES_LAYOUT),
        lambda: _backfill_returns(spark, data_dir, folder),
    )
    return append_returned_lines(lines, returns, folder)


def stream_repeat_returners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track customers with more than one returned line incrementally from the returns stream."""
    folder = output_dir or new_run_folder(spark, "stream_repeat_returners")
    returns = _backfill_returns(spark, data_dir, folder)
    return update_repeat_returners(returns, read_order_lines(spark, data_dir), folder)
