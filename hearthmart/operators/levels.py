"""Encoding dictionaries for categorical levels, kept distributed to support any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, min_by, struct, when
from pyspark.sql.types import DoubleType, FloatType

from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.ordering import add_row_number
from hearthmart.operators.reshape import stack_cells


def level_sql(df: DataFrame, name: str) -> str:
    """Return SQL that casts a column to a string level, normalizing -0.0 to 0.0."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"CAST({identifier(name)} + 0 AS string)"
    return f"CAST({identifier(name)} AS string)"


def melt_levels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``level``, preserving ``id_cols`` and nulls."""
    level_exprs = [level_sql(df, name) for name in columns]
    return stack_cells(df, {"feature": columns}, {"level": level_exprs}, id_cols)


def level_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``by`` group, ``feature`` and non-null ``level``."""
    melted = melt_levels(df, columns, by).filter(col("level").isNotNull())
    return melted.groupBy(*by, "feature", "level").agg(count("*").alias("rows"))


def level_order(numeric_cols: Sequence[str] = ()) -> list[Column]:
    """Return ascending level sort keys: by value for ``numeric_cols``, otherwise by code point."""
    if not numeric_cols:
        return [col("level")]
    value = when(
        col("feature").isin(list(numeric_cols)), col("level").try_cast("double")
    )
    return [value, col("level")]


def add_rank_code(
    counts: DataFrame,
    numeric_cols: Sequence[str] = (),
    by: Sequence[str] = (),
    name: str = "code",
) -> DataFrame:
    """Encode k levels from k (most frequent) down to 1, breaking ties by smallest level first."""
    order_by = [col("rows"), *(key.desc() for key in level_order(numeric_cols))]
    return add_row_number(counts, order_by, [*by, "feature"], name, start=1)


def add_frequency_index(counts: DataFrame, name: str = "code") -> DataFrame:
    """Encode levels from 0 by descending frequency, breaking ties by smallest level first."""
    return add_row_number(counts, [col("rows").desc(), "level"], ["feature"], name)


def add_alphabetical_code(levels: DataFrame, name: str = "code") -> DataFrame:
    """Encode levels from 0 in lexicographic order, so ``10`` precedes ``2``."""
    return add_row_number(levels, ["level"], ["feature"], name)


def build_first_seen_dictionary(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Encode levels from 0, ordered by the minimum ``key`` at which each occurs."""
    melted = melt_levels(df, columns, [key]).filter(col("level").isNotNull())
    first_seen = melted.groupBy("feature", "level").agg(F.min(key).alias("debut"))
    return add_row_number(first_seen, ["debut", "level"], ["feature"], "code").drop(
        "debut"
    )


def build_out_of_fold_rank_dictionary(
    df: DataFrame, columns: Sequence[str], fold_col: str, num_folds: int
) -> DataFrame:
    """Build out-of-fold rank codes for each fold, plus codes from all data under a null fold.

    Counts are computed once per fold and level, then combined across folds.
    """
    held_out = explode(expr(literal([*range(num_folds), None])))
    out_of_fold_counts = (
        level_counts(df, columns, [fold_col])
        .withColumn("held_out", held_out)
        .filter(~col("held_out").eqNullSafe(col(fold_col)))
        .groupBy(col("held_out").alias(fold_col), "feature", "level")
        .agg(F.sum("rows").alias("rows"))
    )
    return add_rank_code(out_of_fold_counts, by=[fold_col]).drop("rows")


def modes(
    df: DataFrame, columns: Sequence[str], numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's mode as ``level`` (smallest on ties), omitting all-null features."""
    sort_key = struct(-col("rows"), *level_order(numeric_cols))
    counts = level_counts(df, columns)
    return counts.groupBy("feature").agg(min_by("level", sort_key).alias("level"))
