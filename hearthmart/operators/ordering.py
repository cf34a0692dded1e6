"""Scalable row numbering, running totals, slicing and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from hearthmart.functions.randomness import shuffle_key
from hearthmart.workspace import materialize

Order = Sequence[Column | str]

_WEIGHT = "_weight"
_SLICE = "_slice"
_BEFORE = "_before"
_TOTAL = "_total"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def add_running_total(
    df: DataFrame,
    order_by: Order,
    weight: Column,
    groups: Sequence[str] = (),
    before: str = "before",
    total: str = "total",
) -> DataFrame:
    """Add per-group sums of ``weight`` over preceding rows (``before``) and all rows (``total``).

    A plain window would sort each group in one task. Instead, the table is range-partitioned into
    roughly equal sizes regardless of group skew. Each partition is summed independently and offset
    by the total of the preceding ones. Range boundaries are sampled, so the data is checkpointed
    before being read twice. ``weight`` must not be null, and ``order_by`` should have no ties.
    """
    partitioned = df.withColumn(_WEIGHT, weight).repartitionByRange(*groups, *order_by)
    checkpointed = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    summed = _add_partition_offsets(checkpointed, order_by, groups)
    return summed.drop(_WEIGHT, _SLICE).withColumnsRenamed(
        {_BEFORE: before, _TOTAL: total}
    )


def _add_partition_offsets(
    df: DataFrame, order_by: Order, groups: Sequence[str]
) -> DataFrame:
    """Compute running totals, prepending an offset row per group and partition to avoid a join."""
    group_window = Window.partitionBy(*groups)
    offset = F.sum(_WEIGHT).over(
        group_window.orderBy(_SLICE).rowsBetween(*_PRECEDING_ROWS)
    )
    offset_rows = (
        df.groupBy(*groups, _SLICE)
        .agg(F.sum(_WEIGHT).alias(_WEIGHT))
        .withColumns(
            {
                _TOTAL: F.sum(_WEIGHT).over(group_window),
                _WEIGHT: coalesce(offset, lit(0)),
            }
        )
    )
    is_data_row = col(_TOTAL).isNull()
    preceding = (
        Window.partitionBy(*groups, _SLICE)
        .orderBy(is_data_row, *order_by)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    sums = {
        _BEFORE: F.sum(_WEIGHT).over(preceding),
        _TOTAL: F.max(_TOTAL).over(preceding),
    }
    with_offsets = df.unionByName(offset_rows, allowMissingColumns=True)
    return with_offsets.withColumns(sums).filter(col(_BEFORE).isNotNull())


def add_row_number(
    df: DataFrame,
    order_by: Order,
    groups: Sequence[str] = (),
    name: str = "position",
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``; ``size`` names a row count column."""
    numbered = add_running_total(
        df, order_by, lit(1), groups, before=name, total=size or _TOTAL
    )
    return numbered.withColumn(name, col(name) + start).drop(_TOTAL)


def add_rank(df: DataFrame, order_by: Order, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``place``, a 1-based integer rank within each group."""
    ranked = add_row_number(df, order_by, groups, name="place", start=1)
    return ranked.withColumn("place", col("place").cast("int"))


def slice_positions(
    df: DataFrame, start: int, stop: int | None = None, position_col: str = "position"
) -> DataFrame:
    """Return rows with positions in ``[start, stop)``, with no upper bound if ``stop`` is None."""
    tail = df.filter(col(position_col) >= start)
    return tail if stop is None else tail.filter(col(position_col) < stop)


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank as ``place``; each task keeps at most ``n``."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer."""
    return df.orderBy(shuffle_key(key, seed), key).limit(n)
