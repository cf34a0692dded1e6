"""Write a job's tables, reports, exports and models to its output directory."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from hearthmart.parallel import MAX_CONCURRENT_ACTIONS, submit
from hearthmart.sources.csv_files import write_csv
from hearthmart.sources.tables import create_df_from_dicts
from hearthmart.workspace import new_run_folder


class JobOutput:
    """Context manager that runs a job's writes asynchronously and waits for them on exit.

    Output goes to ``tables/`` (Parquet), ``reports/`` and ``exports/`` (CSV) and ``models/``.
    ``folder`` defaults to a new run directory under the shared directory.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_run_folder(spark, job)

    def __enter__(self) -> "JobOutput":
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
        self._writes: list[Future] = []
        return self

    def __exit__(self, exc_type: type | None, *_: Any) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        if exc_type is None:
            for future in self._writes:
                future.result()

    def start(self, write_fn: Callable[[], None]) -> None:
        """Submit a write function to the thread pool."""
        self._writes.append(submit(self._pool, write_fn))

    def table(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a Parquet table."""
        self.start(lambda: df.write.parquet(table_path(self.folder, name)))

    def report(self, name: str, rows: DataFrame | Sequence[Mapping[str, Any]]) -> None:
        """Write a human-readable CSV report; an empty list writes nothing."""
        if isinstance(rows, DataFrame):
            self.start(lambda: write_csv(rows, report_path(self.folder, name)))
        elif rows:
            self.report(name, create_df_from_dicts(self.spark, rows))

    def export(self, name: str, df: DataFrame, header: bool = True) -> None:
        """Export a DataFrame as CSV for a downstream system."""
        self.start(lambda: write_csv(df, export_path(self.folder, name), header))

    def model(self, name: str, model: MLWritable) -> None:
        """Save a fitted model."""
        self.start(lambda: model.save(model_path(self.folder, name)))


def table_path(folder: str, name: str) -> str:
    """Return the output path used by :meth:`JobOutput.table`."""
    return f"{folder}/tables/{name}"


def report_path(folder: str, name: str) -> str:
    """Return the output path used by :meth:`JobOutput.report`."""
    return f"{folder}/reports/{name}"


def export_path(folder: str, name: str) -> str:
    """Return the output path used by :meth:`JobOutput.export`."""
    return f"{folder}/exports/{name}"


def model_path(folder: str, name: str) -> str:
    """Return the output path used by :meth:`JobOutput.model`."""
    return f"{folder}/models/{name}"
