"""Archive tables, which store text files as ``file_name``, ``line_no`` and ``line_text`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, substr

from hearthmart.operators.joins import lookup_join
from hearthmart.parallel import run_concurrently
from hearthmart.sources import csv_files
from hearthmart.sources.outputs import JobOutput
from hearthmart.sources.schemas import Layout
from hearthmart.workspace import materialize

LINES_PER_CHUNK = 500_000

# Prefix for file names used as partition values, so Spark never infers them as numeric or null.
_FILE_NAME_MARKER = "_"


def archive_to_lines(archive: DataFrame) -> DataFrame:
    """Convert archive rows to the schema expected by CSV validation, without writing files."""
    return archive.withColumn("is_header", col("line_no") == 1).drop("line_no")


def restore_files(
    archive: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write the archived files under ``folder``, gzipping those whose name ends in ``.gz``.

    Large files are split into chunks that each start with the header, so that no task has to
    write, or later decompress, more than ``lines_per_piece`` lines.
    """
    lines = archive.select(
        concat(lit(_FILE_NAME_MARKER), "file_name").alias("source"),
        floor((col("line_no") - 1) / lines_per_piece).alias("piece"),
        "line_no",
        "line_text",
    )
    is_header = col("line_no") == 1
    headers = (
        lines.filter(is_header)
        .groupBy("source")
        .agg(F.min("line_text").alias("line_text"))
    )
    chunk_headers = (
        lookup_join(lines.select("source", "piece").distinct(), headers, ["source"])
        .withColumn("line_no", lit(1))
        .fillna({"line_text": ""})
    )
    chunks = lines.filter(~is_header).unionByName(chunk_headers)

    def write(df: DataFrame, compression: str) -> None:
        sorted_df = df.repartition("source", "piece").sortWithinPartitions(
            "source", "piece", "line_no"
        )
        writer = sorted_df.drop("line_no").write.partitionBy("source", "piece")
        writer.text(f"{folder}/compression={compression}", compression=compression)

    is_gzip = col("source").endswith(".gz")
    run_concurrently(
        lambda: write(chunks.filter(~is_gzip), "none"),
        lambda: write(chunks.filter(is_gzip), "gzip"),
    )


def read_restored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by :func:`restore_files`, with their original file names."""
    text_df = spark.read.text(folder)
    source = col("source") if "source" in text_df.columns else lit(_FILE_NAME_MARKER)
    return csv_files.flag_headers(
        text_df, substr(source, lit(len(_FILE_NAME_MARKER) + 1))
    )


def load_files(
    archive: DataFrame,
    layout: Layout,
    output: JobOutput,
    name: str,
    strict: bool = False,
) -> DataFrame:
    """Restore archived CSV files to the job output and return the records with their status.

    Valid records go to the table ``name`` and malformed lines to ``<name>_quarantine``. The
    ``<name>_headers`` report shows whether each file's header matches the layout. A mismatch
    emits a warning or, if ``strict``, raises before any table is written.
    """
    folder = f"{output.folder}/files/{name}"
    restore_files(archive, folder)
    lines = read_restored_lines(output.spark, folder)
    csv_files.validate_headers(archive_to_lines(archive), layout, strict)
    records = materialize(csv_files.parse_records(lines, layout))
    output.report(f"{name}_headers", csv_files.check_headers(lines, layout))
    output.table(name, csv_files.filter_valid_records(records))
    output.table(f"{name}_quarantine", csv_files.rejected(records))
    return records
