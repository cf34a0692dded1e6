"""Order line parsing, labelling and product return history shared by all retail jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    dayofyear,
    greatest,
    lit,
    month,
    year,
)

from hearthmart.functions.parsing import parse_date, parse_money, required, unreadable
from hearthmart.functions.periods import year_month
from hearthmart.operators.history import add_history
from hearthmart.operators.joins import lookup_join
from hearthmart.sources.tables import read_table

# (raw string column, parsed column, parser)
PARSED_COLUMNS = (
    ("sales_amount", "sales", parse_money),
    ("profit_amount", "profit", parse_money),
    ("order_date", "ordered_on", parse_date),
    ("ship_date", "shipped_on", parse_date),
)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw order lines: one row per product in an order, with dates and amounts as strings."""
    return read_table(spark, data_dir, "order_lines")


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read return records, which may include duplicates, non-returns and unknown order ids."""
    return read_table(spark, data_dir, "order_returns")


def parse_failure_flags() -> dict[str, Column]:
    """Return a parse failure flag for each raw column, for use on the output of :func:`clean`."""
    return {
        raw_col: unreadable(col(raw_col), col(parsed_col))
        for raw_col, parsed_col, _ in PARSED_COLUMNS
    }


def clean(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add parsed amounts and dates, calendar fields, days to ship and ``has_bad_text``.

    Unparseable values become null, or fail the job if ``strict``. Columns that a job does not use
    are never parsed.
    """
    parse_exprs = {
        parsed_col: (
            required(col(raw_col), parse(col(raw_col)), raw_col)
            if strict
            else parse(col(raw_col))
        )
        for raw_col, parsed_col, parse in PARSED_COLUMNS
    }
    return lines.withColumns(parse_exprs).withColumns(
        {
            "order_year": year("ordered_on"),
            "order_month": month("ordered_on"),
            "order_day": dayofmonth("ordered_on"),
            "order_day_of_year": dayofyear("ordered_on"),
            "order_year_month": year_month("ordered_on"),
            "ship_year_month": year_month("shipped_on"),
            "process_days": datediff("shipped_on", "ordered_on"),
            "has_bad_text": greatest(*parse_failure_flags().values()),
        }
    )


def filter_confirmed_returns(returns: DataFrame) -> DataFrame:
    """Keep only the records where ``returned`` is exactly ``Yes``."""
    return returns.filter(col("returned") == "Yes")


def add_label(df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the row's order has at least one confirmed return, otherwise 0."""
    returned_orders = (
        filter_confirmed_returns(returns)
        .select("order_id")
        .distinct()
        .withColumn("label", lit(1))
    )
    return lookup_join(df, returned_orders, ["order_id"]).fillna({"label": 0})


def read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order lines and add their ``label``."""
    return clean(
        add_label(read_order_lines(spark, data_dir), read_returns(spark, data_dir))
    )


def add_product_returns(lines: DataFrame) -> DataFrame:
    """Add ``product_returns``, which leaks the label, and the leak-free ``prior_returns``."""
    history = add_history(lines, "product_id", "ordered_on", {"returns": col("label")})
    return history.withColumnRenamed("total_returns", "product_returns")
