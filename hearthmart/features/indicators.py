"""One-hot, multi-hot and pivot encoders that create one feature per categorical level.

:class:`SparseOneHotEncoder` handles any cardinality. The other encoders create one column per
level, for tables that are exported or whose encoded columns need further processing.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from hearthmart.features.columns import INDICATORS, Projection
from hearthmart.functions.names import MISSING_LEVEL, level_columns
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.operators.levels import level_sql, melt_levels
from hearthmart.operators.reshape import get_numeric_columns
from hearthmart.stage import Stage


def _sorted_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's distinct non-null levels in ascending order."""
    level_rows = (
        melt_levels(df, columns).filter(F.col("level").isNotNull()).distinct().collect()
    )
    levels = defaultdict(list)
    for feature, level in level_rows:
        levels[feature].append(level)
    numeric_cols = get_numeric_columns(df)
    return {
        c: sorted(levels[c], key=float if c in numeric_cols else None) for c in columns
    }


def _min_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's minimum value as a string.

    String columns are pre-aggregated per Arrow batch because Spark copies the running minimum of
    every string column for every row.
    """

    def min_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [pa.repeat(pc.min(col), 1) for col in batch.columns], string_cols
            )

    def collect_mins(
        input_df: DataFrame, names: Sequence[str]
    ) -> dict[str, str | None]:
        min_exprs = [f"string(min({identifier(name)}))" for name in names]
        return (
            dict(zip(names, input_df.selectExpr(*min_exprs).first())) if names else {}
        )

    string_cols = [name for name in columns if df.schema[name].dataType == StringType()]
    schema = StructType([StructField(name, StringType()) for name in string_cols])
    batch_mins_df = df.selectExpr(*map(identifier, string_cols)).mapInArrow(
        min_per_batch, schema
    )
    return collect_mins(batch_mins_df, string_cols) | collect_mins(
        df, [c for c in columns if c not in string_cols]
    )


def _shared_levels(
    level_lists: Iterable[Sequence[str]], flag_missing: bool
) -> list[str | None]:
    distinct_levels = list(
        dict.fromkeys(level for levels in level_lists for level in levels)
    )
    return [*distinct_levels, None] if flag_missing else distinct_levels


@dataclass
class Indicators(Stage, Model):
    """Replace each column group with 0/1 indicator columns named ``prefix=level``.

    An indicator is 1 if any column in the group matches the level, unless the level is that
    column's baseline. A level of ``None`` represents null. Unseen levels set no indicator.
    """

    groups: Mapping[str, Sequence[str]]
    levels: Mapping[str, Sequence[str | None]]
    baselines: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_exprs = []
        for prefix, columns in self.groups.items():
            level_exprs = {name: level_sql(dataset, name) for name in columns}
            for level, indicator_col in level_columns(
                prefix, self.levels[prefix]
            ).items():
                condition = " OR ".join(
                    f"{level_expr} <=> {literal(level)}"
                    for name, level_expr in level_exprs.items()
                    if level is None or self.baselines.get(name) != level
                )
                indicator_exprs.append(
                    f"int({condition}) AS {identifier(indicator_col)}"
                )
        input_cols = {name for columns in self.groups.values() for name in columns}
        passthrough_cols = [
            identifier(name) for name in dataset.columns if name not in input_cols
        ]
        return dataset.selectExpr(*passthrough_cols, *indicator_exprs)


@dataclass
class MultiHotEncoder(Stage, Estimator):
    """Multi-hot encode each named group of columns into a shared set of indicators.

    ``drop_first`` makes each column's smallest level its baseline, and ``flag_missing`` adds the
    indicator ``prefix=<null>``.
    """

    groups: Mapping[str, Sequence[str]]
    drop_first: bool = False
    flag_missing: bool = False

    def _fit(self, dataset: DataFrame) -> Indicators:
        col_levels = _sorted_levels(
            dataset, [c for cols in self.groups.values() for c in cols]
        )
        baselines = {
            c: levels.pop(0)
            for c, levels in col_levels.items()
            if levels and self.drop_first
        }
        group_levels = {
            prefix: _shared_levels((col_levels[c] for c in cols), self.flag_missing)
            for prefix, cols in self.groups.items()
        }
        return Indicators(self.groups, group_levels, baselines)


@dataclass
class OneHotEncoder(Stage, Estimator):
    """One-hot encode columns as ``column=level``; see :class:`MultiHotEncoder` for the options."""

    columns: Sequence[str]
    drop_first: bool = False
    flag_missing: bool = False

    def _fit(self, dataset: DataFrame) -> Indicators:
        groups = {name: [name] for name in self.columns}
        return MultiHotEncoder(groups, self.drop_first, self.flag_missing).fit(dataset)


@dataclass
class IndicatorNames(Stage, Model):
    """Replace columns with ``indicators``, a sorted array of each row's ``column=level`` names.

    Baseline levels are omitted. Nulls are omitted unless ``flag_missing`` is set.
    """

    baselines: Mapping[str, str | None]
    flag_missing: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name_exprs = []
        missing_expr = literal(MISSING_LEVEL if self.flag_missing else None)
        # Sort by column name so each row's array is nearly sorted before sort_array runs.
        for name, baseline in sorted(self.baselines.items()):
            level = level_sql(dataset, name)
            name_expr = (
                f"concat({literal(f'{name}=')}, coalesce({level}, {missing_expr}))"
            )
            name_exprs.append(
                f"coalesce(if({level} = {literal(baseline)}, NULL, {name_expr}), '')"
            )
        # Unlike array_compact, array_remove supports codegen for itself and its child expressions.
        indicators = expr(
            f"sort_array(array_remove(array({', '.join(name_exprs)}), ''))"
        )
        return dataset.withColumn(INDICATORS, indicators).drop(*self.baselines)


@dataclass
class SparseOneHotEncoder(Stage, Estimator):
    """Produce the features of :class:`OneHotEncoder` as an array of indicator names per row.

    Only the baselines are fitted, so the cost does not depend on cardinality.
    """

    columns: Sequence[str]
    drop_first: bool = False
    flag_missing: bool = False

    def _fit(self, dataset: DataFrame) -> IndicatorNames:
        baselines = dict.fromkeys(self.columns)
        if self.drop_first:
            baselines |= _min_levels(dataset, list(baselines))
        return IndicatorNames(baselines, self.flag_missing)


@dataclass
class PivotAmounts(Projection):
    """Add ``prefix=level`` columns that sum the amounts whose type column matches the level."""

    groups: Mapping[str, Mapping[str, str]]
    levels: Mapping[str, Sequence[str | None]]
    unknown_amount: float | None

    def expressions(self) -> Mapping[str, str]:
        expressions = {}
        for prefix, amount_cols in self.groups.items():
            for level, name in level_columns(prefix, self.levels[prefix]).items():
                sum_expr = " + ".join(
                    f"if({identifier(type_col)} <=> {literal(level)}, {identifier(amount_col)}, 0D)"
                    for type_col, amount_col in amount_cols.items()
                )
                expressions[name] = (
                    f"coalesce({sum_expr}, {literal(self.unknown_amount)})"
                )
        return expressions


@dataclass
class AmountPivotEncoder(Stage, Estimator):
    """Pivot amount columns by their type columns, keeping the original columns.

    Each named group maps type columns, which must be strings, to their amount columns.
    ``flag_missing`` treats a null type as the level ``<null>``. A sum that includes a null amount
    falls back to ``unknown_amount``.
    """

    groups: Mapping[str, Mapping[str, str]]
    flag_missing: bool = False
    unknown_amount: float | None = None

    def _fit(self, dataset: DataFrame) -> PivotAmounts:
        col_levels = _sorted_levels(
            dataset, [c for group in self.groups.values() for c in group]
        )
        group_levels = {
            prefix: _shared_levels((col_levels[c] for c in group), self.flag_missing)
            for prefix, group in self.groups.items()
        }
        return PivotAmounts(self.groups, group_levels, self.unknown_amount)
