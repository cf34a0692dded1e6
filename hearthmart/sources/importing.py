"""Ingest CSV files with headers into the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.parallel import run_concurrently
from hearthmart.sources import csv_files
from hearthmart.sources.schemas import TABLE_LAYOUTS
from hearthmart.sources.tables import input_path
from hearthmart.workspace import materialize


def import_csv(
    spark: SparkSession, table: str, csv_path: str, data_dir: str
) -> DataFrame:
    """Load the files under ``csv_path`` into input table ``table``; return row counts by status.

    Malformed lines go to the table ``<table>_quarantine``. Nothing is written if any file's
    header does not match the table's layout.
    """
    layout = TABLE_LAYOUTS[table]
    lines = csv_files.read_lines(spark, csv_path)
    if (
        mismatch := csv_files.check_headers(lines, layout)
        .filter("NOT header_ok")
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} should start with {','.join(layout.headers)}."
        )
    records = materialize(csv_files.parse_records(lines, layout))
    valid_df = csv_files.filter_valid_records(records).drop("file_name")
    rejected_df = csv_files.rejected(records)
    run_concurrently(
        lambda: valid_df.write.parquet(input_path(data_dir, table)),
        lambda: rejected_df.write.parquet(input_path(data_dir, f"{table}_quarantine")),
    )
    return records.groupBy("status").count()
