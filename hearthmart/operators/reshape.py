"""Operators to union, melt, pivot and align tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when
from pyspark.sql.types import NumericType, StringType

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.functions.sql_text import column, identifier, literal

OVERALL = "(all)"


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def get_string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType, exclude)


def _columns_of_type(df: DataFrame, dtype: type, exclude: Sequence[str]) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_tag(
    tables: Mapping[str | int, DataFrame], tag_col: str
) -> DataFrame:
    """Like :func:`union_tables`, with each table's key in a leading ``tag_col`` column."""
    return union_tables(
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so aggregates that ignore nulls still produce rows for empty input."""
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def stack_cells(
    df: DataFrame,
    labels: Mapping[str, Iterable[Any]],
    values: Mapping[str, Iterable[str]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each input row into one row per cell, with ``id_cols``, ``labels`` and ``values``.

    ``labels`` maps output columns to one constant per cell, and ``values`` to one SQL expression.
    Exploding an array stays within codegen regardless of the number of cells, making it two to
    three times as fast as ``unpivot`` or ``stack``. ``posexplode_outer`` prevents the optimizer
    from building the array a second time just to check that it is non-empty.
    """
    id_exprs = [identifier(name) for name in id_cols]
    arrays = [
        f"array({', '.join(exprs)}) AS _cells_{i}"
        for i, exprs in enumerate(values.values())
    ]
    value_exprs = ["_first", *(f"_cells_{i}[_index]" for i in range(1, len(values)))]
    return (
        df.selectExpr(*id_exprs, *arrays)
        .selectExpr("*", "posexplode_outer(_cells_0) AS (_index, _first)")
        .selectExpr(
            *id_exprs,
            *[
                f"{literal(list(items))}[_index] AS {name}"
                for name, items in labels.items()
            ],
            *[f"{expr} AS {name}" for expr, name in zip(value_exprs, values)],
        )
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "feature",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to long format: one row per input row and column, including nulls.

    A statistic can then be computed for any number of columns with one scan and one small
    aggregation grouped by ``name``.
    """
    value_exprs = [f"CAST({identifier(c)} AS {value_type})" for c in columns]
    return stack_cells(df, {name: columns}, {value: value_exprs}, id_cols)


def explode_with_overall(level: Column | str) -> Column:
    """Explode each row into one row for its level, if non-null, and one for ``(all)``."""
    level = column(level) if isinstance(level, str) else level
    overall = lit(OVERALL)
    return explode(
        when(level != overall, array(level, overall)).otherwise(array(overall))
    )


def pivot_sum(
    df: DataFrame,
    groups: Sequence[str],
    pivot_col: str,
    levels: Sequence[str],
    value: str,
) -> DataFrame:
    """Pivot to one column per listed level, summing ``value``; missing combinations are null."""
    return df.groupBy(*groups).pivot(pivot_col, list(levels)).agg(sum_or_zero(value))


def sum_aligned_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum tables element-wise, aligning rows by key and columns by name.

    A value missing from some tables is treated as 0; a value missing from all of them stays null.
    """
    unioned = union_tables(tables)
    sums = [
        F.sum(column(name)).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*map(column, keys)).agg(*sums)
