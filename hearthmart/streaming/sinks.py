"""Idempotent streaming sinks: replaying a micro-batch leaves the output table unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from hearthmart.sources import folders
from hearthmart.sources.tables import create_df_from_tuples

SNAPSHOT_BATCHES = 32

_BATCH = "batch_id"


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all available data, then stop the query."""
    checkpointed_writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not folders.list_visible_names(spark, path):
        return create_df_from_tuples(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append all available rows to a Parquet table exactly once, and return the table."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/table")
    _run_available_now(writer, folder)
    return _read(stream_df.sparkSession, f"{folder}/table", stream_df.schema)


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with the updated rows and ID of each available micro-batch."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_available_now(writer, folder)


class UpsertTable:
    """A merge-on-read table to which each micro-batch appends new versions of its changed rows.

    Reads return the row with the highest batch ID for each key. A replayed batch only appends
    duplicate versions, so writes are idempotent and files never need to be overwritten.

    Every ``SNAPSHOT_BATCHES`` batches, a new *generation* starts from a snapshot of the current
    rows. Reads scan only one generation, so their cost does not grow with the stream's history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: StructType
    ):
        self._spark = spark
        self._folder = folder
        self._keys = keys
        self._schema = schema

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's row versions, starting a new generation if a snapshot is due."""
        start = self._generation(batch_id)
        if batch_id - start >= SNAPSHOT_BATCHES:
            start = batch_id
            snapshot = _add_batch_id(self.current(batch_id), batch_id - 1)
            folders.write_folder_atomically(
                self._spark, self._path(start), snapshot.write.parquet
            )
        _add_batch_id(rows, batch_id).write.mode("append").parquet(self._path(start))

    def current(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally only from batches before ``before_batch``."""
        storage_schema = StructType([*self._schema, StructField(_BATCH, LongType())])
        versions = _read(
            self._spark, self._path(self._generation(before_batch)), storage_schema
        )
        if before_batch is not None:
            versions = versions.filter(col(_BATCH) < before_batch)
        latest = [
            max_by(c, _BATCH).alias(c)
            for c in self._schema.names
            if c not in self._keys
        ]
        return versions.groupBy(*self._keys).agg(*latest).select(*self._schema.names)

    def _generation(self, batch_id: int | None) -> int:
        """Return the first batch ID of the generation containing ``batch_id`` (latest if None)."""
        starts = map(
            int, folders.list_visible_names(self._spark, f"{self._folder}/generations")
        )
        return max(
            (start for start in starts if batch_id is None or start <= batch_id),
            default=0,
        )

    def _path(self, start: int) -> str:
        return (
            f"{self._folder}/generations/{start}" if start else f"{self._folder}/table"
        )


def _add_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn(_BATCH, lit(batch_id).cast("long"))


def upsert_rows(
    aggregated_df: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into an :class:`UpsertTable` and return its current rows."""
    table = UpsertTable(aggregated_df.sparkSession, folder, keys, aggregated_df.schema)
    for_each_batch(aggregated_df, folder, table.put)
    return table.current()
