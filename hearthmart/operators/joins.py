"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.functions.sql_text import column, identifier
from hearthmart.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_MATCHED = "_matched"


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df``, erring on the high side."""
    row_json = to_json(struct(*map(column, df.columns)))
    return sum_or_zero(octet_length(row_json) + _ROW_OVERHEAD_BYTES)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the broadcast threshold."""
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def measured(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size and add a broadcast hint if it is small.

    Spark assumes that an aggregate of a large table is also large, and would shuffle the other side
    of the join before runtime statistics are available.
    """
    materialized = materialize(df)
    return broadcast_if_small(
        materialized, materialized.agg(estimate_size_bytes(materialized)).first()[0]
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys`` using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts ``lookup`` if
    it is known to be small (see :func:`measured`). Otherwise, adaptive query execution (AQE) splits
    the partitions skewed by hot keys in ``df``.

    AQE can split them only if both inputs come directly from a shuffle. A lookup table is usually
    an aggregate on the same keys, whose partitioning a plain equi-join would reuse, leaving the
    hot key in one task. The null-safe comparison hashes differently, which forces the shuffle.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``lookup``."""
    return lookup_join(df, _distinct_keys(lookup, keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key does not exist in ``lookup``."""
    return lookup_join(df, _distinct_keys(lookup, keys), keys, "left_anti")


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*map(column, keys)).distinct()


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    sides: tuple[str, str, str] = ("both", "left_only", "right_only"),
) -> DataFrame:
    """Perform a full outer join, adding a ``side`` column that indicates each row's source.

    Overlapping non-key columns get ``suffixes``. Spark supports neither broadcast nor skew handling
    for full outer joins, so this unions a left join with the unmatched right rows. Pass the table
    with the hot keys as ``left``.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    both, left_only, right_only = sides
    left_joined = (
        lookup_join(left, right.withColumn(_MATCHED, lit(True)), keys)
        .withColumn("side", when(col(_MATCHED), both).otherwise(left_only))
        .drop(_MATCHED)
    )
    unmatched_right = anti_join(right, left, keys).withColumn("side", lit(right_only))
    return left_joined.unionByName(unmatched_right, allowMissingColumns=True)
