"""Parquet file sources for Structured Streaming."""

import json
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, unix_millis

from hearthmart.sources import folders
from hearthmart.sources.schemas import Layout

BACKFILL_BATCHES = 3

_MIN_ROWS_PER_FILE = 10_000
_SOURCE_MANIFEST_FILE = "_sources.json"


def read_file_stream(
    spark: SparkSession, folder: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with an explicit schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(layout.schema).options(**options).parquet(folder)


def backfill_stream(
    source_df: DataFrame, folder: str, layout: Layout, batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Stage a Parquet table in ``folder`` and stream it in about ``batches`` micro-batches.

    Only the columns of ``source_df`` are written, so select what the stream needs. Each call writes
    only rows not already staged, so a resumed stream picks up rows added since the last run.
    """
    spark = source_df.sparkSession
    landing_dirs = [
        f"{folder}/{name}" for name in folders.list_visible_names(spark, folder)
    ]
    sources = {row[0] for row in source_df.select(_file_version()).distinct().collect()}
    staged_sources = _read_source_manifest(spark, landing_dirs)
    if not landing_dirs or sources != staged_sources:
        if staged_sources <= sources:
            new_rows = source_df.filter(~_file_version().isin(sorted(staged_sources)))
        else:
            new_rows = _find_new_rows(source_df, spark.read.parquet(*landing_dirs))
        landing_dirs.append(f"{folder}/landing-{len(landing_dirs):09d}")
        folders.write_folder_atomically(
            spark,
            landing_dirs[-1],
            partial(_write_landing_files, new_rows, sources, batches),
        )
    num_files = len(folders.list_visible_names(spark, landing_dirs[-1]))
    return read_file_stream(
        spark, f"{folder}/landing-*", layout, math.ceil(num_files / batches)
    )


def _file_version() -> Column:
    modified_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)


def _read_source_manifest(spark: SparkSession, landing_dirs: Sequence[str]) -> set[str]:
    if not landing_dirs:
        return set()
    return set(
        json.loads(
            folders.read_text(spark, f"{landing_dirs[-1]}/{_SOURCE_MANIFEST_FILE}")
        )
    )


def _find_new_rows(source_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Find new rows with a row-level diff, which is required when source files were rewritten."""
    if not staged_df.exceptAll(source_df).isEmpty():
        raise ValueError(
            "Rows that were streamed have changed; start again in a new folder."
        )
    return source_df.exceptAll(staged_df)


def _write_landing_files(
    rows: DataFrame, sources: set[str], batches: int, path: str
) -> None:
    spark = rows.sparkSession
    batch_size = math.ceil(rows.count() / batches)
    num_tasks = (
        min(batch_size // _MIN_ROWS_PER_FILE, spark.sparkContext.defaultParallelism)
        or 1
    )
    rows.write.option("maxRecordsPerFile", math.ceil(batch_size / num_tasks)).parquet(
        path
    )
    folders.write_text(
        spark, f"{path}/{_SOURCE_MANIFEST_FILE}", json.dumps(sorted(sources))
    )
