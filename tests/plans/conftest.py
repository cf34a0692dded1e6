"""Run the jobs under test concurrently, since small jobs spend most of their time waiting.

A test declares its job with ``@pytest.mark.job(function, "<data directory fixture>", **options)``
and receives the result through the ``run`` fixture.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import read_csv_folder

CONCURRENT_JOBS = 4


@dataclass(frozen=True)
class Run:
    """The result table and output directory of a completed job."""

    result: pa.Table
    folder: Path

    def frame(self, *sort_columns: str) -> pd.DataFrame:
        return self.result.to_pandas().sort_values(
            list(sort_columns), ignore_index=True
        )

    def report(self, name: str) -> pd.DataFrame:
        return read_csv_folder(self.folder / "reports" / name)

    def export(self, name: str, **options) -> pd.DataFrame:
        return read_csv_folder(self.folder / "exports" / name, **options)

    def table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / "tables" / name)


def _execute(job, spark, data_dir: str, folder: Path, options: dict) -> Run:
    if "output_dir" in inspect.signature(job).parameters:
        options = {**options, "output_dir": str(folder)}
    return Run(job(spark, data_dir, **options).toArrow(), folder)


@pytest.fixture(scope="module")
def started_runs(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit jobs for the module's selected tests and yield their futures keyed by node ID."""
    executor = ThreadPoolExecutor(CONCURRENT_JOBS)
    futures = {}
    for item in request.session.items:
        marker = item.get_closest_marker("job")
        if marker and item.module is request.module:
            job = marker.args[0]
            data_dir = request.getfixturevalue(marker.args[1])
            output_dir = tmp_path_factory.mktemp(job.__name__)
            futures[item.nodeid] = executor.submit(
                _execute, job, spark, data_dir, output_dir, marker.kwargs
            )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    return started_runs[request.node.nodeid].result()
