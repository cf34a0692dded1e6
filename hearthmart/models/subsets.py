"""Fit a regressor to several subsets of a table: per segment, or leaving out each fold."""

import itertools
import operator
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthmart.functions.sql_text import column, identifier, literal
from hearthmart.models.linear import MomentRegressor
from hearthmart.models.moments import collect_moments
from hearthmart.models.shared_rows import Subset, shared_subsets
from hearthmart.models.target import TransformedTargetModel, TransformedTargetRegressor
from hearthmart.parallel import map_concurrently
from hearthmart.stage import Stage

MAX_SUBSETS = 256


def add_predictions(
    df: DataFrame, models: Mapping[str, Transformer], output_col: str = "prediction"
) -> DataFrame:
    """Add each model's ``output_col`` as a column named after the model, in a single scan."""
    # A pipeline may overwrite the features column, so restore it from a backup after each model.
    backup_col = f"_spare_features_{len(df.columns)}"
    select_exprs = [
        f"{backup_col} AS features" if c == "features" else identifier(c)
        for c in df.columns
    ]
    df = df.withColumn(backup_col, col("features"))
    for name, model in models.items():
        df = model.transform(df).selectExpr(
            backup_col, *select_exprs, f"{output_col} AS {identifier(name)}"
        )
        select_exprs.append(identifier(name))
    return df.drop(backup_col)


@dataclass
class RoutedModel(Stage, Model):
    """Scores each row with the model for its ``route`` value, or predicts null if none matches.

    Catalyst inlines each model into its own CASE branch, so a row is scored by one model only.
    """

    route: str
    models: Mapping[Any, Transformer]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {
            value: f"_{self.uid}_{index}" for index, value in enumerate(self.models)
        }
        scored_df = add_predictions(
            dataset, {output_cols[v]: model for v, model in self.models.items()}
        )
        cases = " ".join(
            f"WHEN {literal(value)} THEN {name}" for value, name in output_cols.items()
        )
        case_expr = (
            f"CASE {identifier(self.route)} {cases} END" if cases else "double(NULL)"
        )
        return scored_df.withColumn("prediction", expr(case_expr)).drop(
            *output_cols.values()
        )


def distinct_values(df: DataFrame, col_name: str) -> list[Any]:
    """Return a column's sorted distinct non-null values; raise if they exceed ``MAX_SUBSETS``."""
    rows = (
        df.select(column(col_name)).dropna().distinct().limit(MAX_SUBSETS + 1).collect()
    )
    if len(rows) > MAX_SUBSETS:
        raise ValueError(
            f"Column {col_name} would need more than {MAX_SUBSETS} separate models."
        )
    return sorted(row[0] for row in rows)


@contextmanager
def shared_folds(df: DataFrame, fold: str) -> Iterator[list[tuple[Subset, Subset]]]:
    """Provide a (training, validation) pair of shared subsets per value of column ``fold``."""
    fold_filters = [col(fold) == value for value in distinct_values(df, fold)]
    with shared_subsets(
        df, *[cond for in_fold in fold_filters for cond in (~in_fold, in_fold)]
    ) as subsets:
        yield list(itertools.batched(subsets, 2))


def _fit_subsets(
    regressor: Estimator, df: DataFrame, group_cols: Sequence[str], leave_out: bool
) -> list[dict[Any, Transformer]]:
    """Fit a model per column and value, on the matching rows or, if ``leave_out``, the others."""
    if isinstance(regressor, TransformedTargetRegressor):
        fitted = _fit_subsets(
            regressor.regressor, regressor.rescale(df), group_cols, leave_out
        )
        return [
            {v: TransformedTargetModel(m, regressor.scale) for v, m in f.items()}
            for f in fitted
        ]
    if isinstance(regressor, MomentRegressor):
        grouped = collect_moments(df, group_cols)
        get_moments = grouped.outside if leave_out else grouped.within
        return [
            {v: regressor.solve(get_moments(name, v)) for v in grouped.values(name)}
            for name in group_cols
        ]
    compare = operator.ne if leave_out else operator.eq

    def fit_column(name: str) -> dict[Any, Transformer]:
        values = distinct_values(df, name)
        with shared_subsets(
            df, *[compare(column(name), value) for value in values]
        ) as subsets:
            return dict(
                zip(
                    values,
                    map_concurrently(lambda subset: subset.fit(regressor), subsets),
                )
            )

    return [fit_column(name) for name in group_cols]


def cross_fit(
    regressor: Estimator, df: DataFrame, *fold_columns: str
) -> list[RoutedModel]:
    """Fit leave-one-fold-out models for each fold column.

    Each returned model makes out-of-fold predictions. Linear regressors share one scan for all
    folds of all columns; other regressors are fitted concurrently.
    """
    fitted = _fit_subsets(regressor, df, fold_columns, leave_out=True)
    return [RoutedModel(name, models) for name, models in zip(fold_columns, fitted)]


@dataclass
class SegmentedRegressor(Stage, Estimator):
    """Fit a separate model to the rows of each value of a low-cardinality segment column."""

    regressor: Estimator
    segment: str

    def _fit(self, dataset: DataFrame) -> RoutedModel:
        (models,) = _fit_subsets(
            self.regressor, dataset, [self.segment], leave_out=False
        )
        return RoutedModel(self.segment, models)
