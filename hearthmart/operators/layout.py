"""Partitioning strategies for distributing rows across tasks."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 250_000


def repartition_deterministically(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Deterministically repartition and sort a table of about ``num_rows`` rows by its unique key.

    MLlib seeds its sampling by partition index and samples in row order. With this layout, the same
    seed produces the same model regardless of input partitioning or task retries.

    Iterative training incurs per-task overhead on every pass, so small tables get few partitions.
    Their number grows with the square root of the row count until they are full, then linearly.
    """
    num_partitions = max(
        math.sqrt(num_rows / _MIN_ROWS_PER_TASK), num_rows / _MAX_ROWS_PER_TASK, 1
    )
    return df.repartition(math.ceil(num_partitions), key).sortWithinPartitions(key)


def aggregate_in_bounded_tasks(
    df: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    key: str,
    key_count_col: str,
    num_rows: int,
    max_rows_per_key: int,
    task_rows: int = 100_000,
) -> DataFrame:
    """Apply an aggregation with many sums per ``key``, targeting ``task_rows`` rows per task.

    Spark sizes tasks by their compressed input, but the aggregation state can be many times larger.
    ``df`` has ``num_rows`` rows, and ``key_count_col`` holds each key's row count, which is at most
    ``max_rows_per_key``. Keys exceeding ``task_rows`` are few, so they skip the repartition.
    """
    num_partitions = max(math.ceil(num_rows / task_rows), 1)
    if max_rows_per_key <= task_rows:
        return agg_fn(df.repartition(num_partitions, key))
    is_hot = df[key_count_col] > task_rows
    return agg_fn(df.filter(~is_hot).repartition(num_partitions, key)).unionByName(
        agg_fn(df.filter(is_hot))
    )
