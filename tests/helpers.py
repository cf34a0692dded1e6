"""Test helpers for comparing DataFrames and reading job output."""

import glob
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from hearthmart.workspace import materialize


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_canonically(table: pa.Table) -> pa.Table:
    non_float_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    keys = [repr(row) for row in table.select(non_float_cols).to_pylist()]
    float_sort_keys = [
        (name, "ascending") for name in table.column_names if name not in non_float_cols
    ]
    keyed_table = table.append_column("_key", pa.array(keys, pa.string()))
    return keyed_table.sort_by([("_key", "ascending"), *float_sort_keys]).drop_columns(
        "_key"
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    actual, expected = map(_sort_canonically, tables)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``order_by`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def values(df: DataFrame, col_name: str, order_by: str = "id") -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [row[col_name] for row in df.orderBy(order_by).collect()]


def create_single_column_df(
    spark: SparkSession, items: list, sql_type: str, col_name: str = "x"
) -> DataFrame:
    """Create a DataFrame with ``items`` in one column and their indices as ``id``."""
    return spark.createDataFrame(
        list(enumerate(items)), f"id long, `{col_name}` {sql_type}"
    )


def frame(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame, sorted by ``order_by``."""
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def read_csv_folder(folder: str | os.PathLike, **options) -> pd.DataFrame:
    """Read and concatenate the CSV files in ``folder`` in filename order."""
    paths = [
        path for path in sorted(glob.glob(f"{folder}/*.csv")) if os.path.getsize(path)
    ]
    parts = [pd.read_csv(path, **options) for path in paths]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def create_labelled_vectors_df(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, **extra_cols
) -> DataFrame:
    """Create a three-partition DataFrame of ``id``, ``features``, ``label`` and any extra columns."""
    columns = {
        "id": np.arange(len(y)),
        "features": x.tolist(),
        "label": y,
        **extra_cols,
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3, "id")
    return materialize(df.withColumn("features", array_to_vector(df.features)))
