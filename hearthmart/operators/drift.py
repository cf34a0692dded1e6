"""Drift detection between a baseline and incoming data, and between related columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
)

from hearthmart.functions.numeric import sum_or_zero
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.joins import lookup_join
from hearthmart.operators.levels import level_sql, melt_levels
from hearthmart.operators.profile import null_counts
from hearthmart.operators.reshape import melt, stack_cells, union_tables
from hearthmart.parallel import map_concurrently
from hearthmart.sources.tables import create_df_from_columns
from hearthmart.workspace import materialize


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the sorted names of the ``columns`` that contain nulls."""
    with_nulls = null_counts(df, columns).filter(col("null_count") > 0)
    return sorted(row.feature for row in with_nulls.collect())


def drift_columns(
    baseline: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the sorted names of columns that have nulls in ``batch`` but not in ``baseline``."""
    baseline_nulls, batch_nulls = map_concurrently(
        lambda df: find_columns_with_nulls(df, columns), [baseline, batch]
    )
    return [name for name in batch_nulls if name not in baseline_nulls]


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array of the names of the ``columns`` that are null in each row."""
    names = ", ".join(
        f"if({identifier(c)} IS NULL, {literal(c)}, NULL)" for c in columns
    )
    return expr(f"array_compact(CAST(array({names}) AS array<string>))")


def flag_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each row's null ``columns`` in ``gap_columns`` and set ``affected`` if there are any."""
    annotated = df.withColumn("gap_columns", null_column_names(columns))
    return annotated.withColumn("affected", size("gap_columns") > 0)


def find_unmatched_levels(
    df: DataFrame, pairs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find levels present in only one column of each named pair; these are often misspellings."""
    members = [(pair, name) for pair, columns in pairs.items() for name in columns]
    labels = {
        "pair": [pair for pair, _ in members],
        "sibling": [name for _, name in members],
    }
    return (
        stack_cells(
            df, labels, {"level": [level_sql(df, name) for name in labels["sibling"]]}
        )
        .filter(col("level").isNotNull())
        .groupBy("pair", "level", "sibling")
        .count()
        .groupBy("pair", "level")
        .agg(
            count("*").alias("siblings"),
            F.min("sibling").alias("only_in"),
            F.sum("count").alias("rows"),
        )
        .filter(col("siblings") == 1)
        .drop("siblings")
    )


@dataclass(frozen=True)
class Coverage:
    """Baseline profile of numeric ranges, categorical levels and the presence of nulls."""

    numbers: Sequence[str]
    categories: Sequence[str]
    ranges: DataFrame
    levels: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> "Coverage":
        """Profile ``df`` once for comparison with any number of later batches."""
        ranges = (
            melt(df, numeric_cols)
            .groupBy("feature")
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                bool_or(col("value").isNull()).alias("has_gap"),
            )
        )
        levels = (
            melt_levels(df, categorical_cols)
            .distinct()
            .withColumn("covered", lit(True))
        )
        return cls(
            numeric_cols,
            categorical_cols,
            *map_concurrently(materialize, [ranges, levels]),
        )

    def compare(self, batch: DataFrame) -> DataFrame:
        """Return ``arrived``, ``null_count``, ``outside_count`` and ``new_gap`` per feature."""
        value = col("value")
        in_range = value.between(col("low"), col("high"))
        # The ranges are safe to broadcast: there is only one row per column.
        numeric = melt(batch, self.numbers).join(
            broadcast(self.ranges), "feature", "left"
        )
        numeric = numeric.select(
            "feature",
            value.isNull().alias("is_null"),
            when(value.isNull(), col("has_gap")).otherwise(in_range).alias("covered"),
            lit(1).alias("count"),
        )
        levels = melt_levels(batch, self.categories).groupBy("feature", "level").count()
        levels = lookup_join(levels, self.levels, ["feature", "level"]).select(
            "feature", col("level").isNull().alias("is_null"), "covered", "count"
        )
        is_null = col("is_null")
        is_new = ~coalesce("covered", lit(False))
        features = {"feature": [*self.numbers, *self.categories]}
        return (
            union_tables(
                [numeric, levels, create_df_from_columns(batch.sparkSession, features)]
            )
            .groupBy("feature")
            .agg(
                sum_or_zero("count").alias("arrived"),
                sum_or_zero(when(is_null, col("count"))).alias("null_count"),
                sum_or_zero(when(is_new & ~is_null, col("count"))).alias(
                    "outside_count"
                ),
                (count_if(is_new & is_null) > 0).alias("new_gap"),
            )
        )
