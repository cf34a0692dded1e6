"""Ingestion jobs that load, upsert and clean order lines and join them with returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from hearthmart.operators.joins import semi_join, full_outer_join
from hearthmart.operators.reshape import melt
from hearthmart.parallel import run_concurrently
from hearthmart.plans.retail.lines import (
    clean,
    read_order_lines,
    read_returns,
    parse_failure_flags,
)
from hearthmart.sources import archive, csv_files
from hearthmart.sources.delivered_table import MergeOnReadTable
from hearthmart.sources.outputs import JobOutput, table_path
from hearthmart.sources.schemas import ORDER_LINES_LAYOUT
from hearthmart.sources.tables import read_table, create_df_from_tuples
from hearthmart.workspace import new_run_folder, store


def load_order_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the archived order files into typed records and quarantine malformed lines.

    Every non-empty line after a header produces one row. See :func:`archive.load_files` for the
    outputs written.
    """
    archive_df = read_table(spark, data_dir, "order_csv")
    with JobOutput(spark, "load_order_files", output_dir) as output:
        return archive.load_files(
            archive_df, ORDER_LINES_LAYOUT, output, "order_lines", strict
        )


def upsert_order_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the delivered files into the order table by ``row_id`` and return the stored table.

    A rerun with the same ``output_dir`` skips processed files, so it can resume an interrupted run
    or ingest new deliveries and late-arriving files from earlier ones. An unexpected header emits
    a warning or, if ``strict``, fails the job before anything is merged.
    """
    table_dir = output_dir or new_run_folder(spark, "upsert_order_deliveries")
    table = MergeOnReadTable(spark, table_dir, key="row_id")
    lines = archive.archive_to_lines(read_table(spark, data_dir, "order_csv"))
    files = lines.select("delivery_no", "file_name")
    new_files = sorted(set(map(tuple, files.distinct().collect())) - table.files_done())
    pending_lines = semi_join(
        lines, create_df_from_tuples(spark, new_files, files.schema), files.columns
    )
    csv_files.validate_headers(pending_lines, ORDER_LINES_LAYOUT, strict)
    parsed_df = csv_files.parse_records(pending_lines, ORDER_LINES_LAYOUT)
    _, records = run_concurrently(
        lambda: table.start(read_order_lines(spark, data_dir)),
        lambda: store(parsed_df, "delivered_records", "delivery_no"),
    )
    for delivery_no in dict(new_files):
        file_names = [
            name
            for file_delivery_no, name in new_files
            if file_delivery_no == delivery_no
        ]
        delivery_df = records.filter(col("delivery_no") == delivery_no)
        valid_df = csv_files.filter_valid_records(delivery_df).select(
            *ORDER_LINES_LAYOUT.columns, "line_id"
        )
        table.merge(
            delivery_no,
            file_names,
            valid_df,
            "line_id",
            csv_files.rejected(delivery_df),
        )
    return table.read()


def clean_order_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each order line's parsed amounts and dates, calendar fields and days to ship.

    Writes the ``order_lines`` table, which also includes all original columns, and a report of
    parse failures per column. If ``strict``, an unparseable value fails the job.
    """
    raw_df = read_order_lines(spark, data_dir)
    with JobOutput(spark, "clean_order_lines", output_dir) as output:
        output.table("order_lines", clean(raw_df, strict))
    cleaned_df = spark.read.parquet(table_path(output.folder, "order_lines"))
    with output:
        output.report("unreadable_values", count_parse_failures(cleaned_df))
    return cleaned_df.select(
        "row_id", "order_id", *cleaned_df.columns[len(raw_df.columns) :]
    )


def count_parse_failures(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per parsed ``column_name`` with its parse failure count in ``unreadable``."""
    flags = parse_failure_flags()
    counts = cleaned_df.agg(
        *[count_if(flag).alias(name) for name, flag in flags.items()]
    )
    return melt(
        counts, list(flags), name="column_name", value="unreadable", value_type="bigint"
    )


def merge_orders_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of order lines and returns on ``order_id``."""
    joined_df = full_outer_join(
        read_order_lines(spark, data_dir),
        read_returns(spark, data_dir),
        keys=["order_id"],
        suffixes=("_ordered", "_returned"),
        sides=("both", "line_only", "return_only"),
    )
    return joined_df.select(
        "side",
        "order_id",
        "row_id",
        "customer_id",
        "product_id",
        "quantity",
        col("region_name_ordered").alias("order_region"),
        "returned",
        col("region_name_returned").alias("return_region"),
    )
