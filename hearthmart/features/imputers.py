"""Stages that impute or flag missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType

from hearthmart.features.columns import DeriveColumns, Projection
from hearthmart.features.level_table import LevelTable
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.drift import find_columns_with_nulls
from hearthmart.operators.levels import level_sql, modes
from hearthmart.operators.quantiles import MEDIAN, quantiles
from hearthmart.operators.reshape import melt, get_numeric_columns
from hearthmart.stage import Stage


@dataclass
class FillConstant(Projection):
    """Fill nulls with a constant per column. A float value widens an integer column to double."""

    values: Mapping[str, str | float]

    def expressions(self) -> Mapping[str, str]:
        return {
            c: f"coalesce({identifier(c)}, {literal(v)})"
            for c, v in self.values.items()
        }


@dataclass
class FillMedian(Stage, Estimator):
    """Fill nulls with the column's interpolated median, or ``otherwise`` if it has no values.

    Medians are exact by default; set ``accuracy`` to approximate them with a quantile sketch.
    """

    columns: Sequence[str]
    otherwise: float | None = None
    accuracy: int | None = None

    def _fit(self, dataset: DataFrame) -> FillConstant:
        medians_df = quantiles(
            melt(dataset, self.columns), "value", MEDIAN, ["feature"], self.accuracy
        )
        medians = {row.feature: row.median for row in medians_df.collect()}
        return FillConstant(
            {name: medians.get(name, self.otherwise) for name in self.columns}
        )


@dataclass
class FillMode(Stage, Estimator):
    """Fill nulls with the column's mode, choosing the smallest value on a tie."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> FillConstant:
        numeric_cols = get_numeric_columns(
            dataset.selectExpr(*map(identifier, self.columns))
        )
        fill_values = dict(modes(dataset, self.columns, numeric_cols).collect())
        for name in fill_values.keys() & numeric_cols:
            is_integral = isinstance(dataset.schema[name].dataType, IntegralType)
            fill_values[name] = (
                int(fill_values[name]) if is_integral else float(fill_values[name])
            )
        return FillConstant(fill_values)


@dataclass
class GroupFill(Stage, Model):
    """Fill nulls in ``column`` with the fitted value for the row's group, if one exists."""

    column: str
    table: LevelTable

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.table.apply(
            dataset,
            lambda _, fill: {
                self.column: f"coalesce({identifier(self.column)}, {fill})"
            },
        )


@dataclass
class FillGroupMedian(Stage, Estimator):
    """Fill nulls in ``column`` with its median per ``group``, skipping rows with a null group.

    Medians are exact by default; set ``accuracy`` to approximate them with a quantile sketch.
    """

    column: str
    group: str
    accuracy: int | None = None

    def _fit(self, dataset: DataFrame) -> GroupFill:
        values_df = dataset.selectExpr(
            f"{level_sql(dataset, self.group)} AS level",
            f"{identifier(self.column)} AS value",
        ).filter(col("level").isNotNull())
        medians_df = quantiles(
            values_df, "value", {"value": 0.5}, ["level"], self.accuracy
        )
        table = LevelTable.of(
            medians_df.withColumn("feature", lit(self.group)), [self.group]
        )
        return GroupFill(self.column, table)


@dataclass
class UnexpectedNullDetector(Stage, Estimator):
    """Add a ``new_gap`` flag for rows with a null in any column that had no nulls at fit time."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> DeriveColumns:
        null_cols = find_columns_with_nulls(dataset, self.columns)
        checks = [
            f"{identifier(name)} IS NULL"
            for name in self.columns
            if name not in null_cols
        ]
        return DeriveColumns({"new_gap": " OR ".join(checks) or "false"})
