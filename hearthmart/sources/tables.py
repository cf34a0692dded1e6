"""Helpers for reading input tables and creating small DataFrames from Python values."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table_name))


def create_df_from_columns(
    spark: SparkSession, columns: Mapping[str, Any]
) -> DataFrame:
    """Create a small, single-partition DataFrame from equal-length lists or NumPy arrays."""
    return spark.createDataFrame(pa.table(dict(columns))).coalesce(1)


def create_df_from_dicts(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a small, single-partition DataFrame from dictionaries.

    Missing keys become nulls, and columns that mix strings and numbers are cast to string.
    """
    columns = {}
    for name in dict.fromkeys(name for row in rows for name in row):
        columns[name] = values = [row.get(name) for row in rows]
        if any(isinstance(value, str) for value in values):
            columns[name] = [None if value is None else str(value) for value in values]
    return create_df_from_columns(spark, columns)


def create_df_from_tuples(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, single-partition DataFrame with an explicit schema; ``rows`` may be empty."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(1)
