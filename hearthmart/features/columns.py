"""Stateless column transformers and utilities for composing pipeline stages."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from hearthmart.functions.names import feature_name
from hearthmart.functions.sql_text import identifier, literal
from hearthmart.parallel import map_concurrently
from hearthmart.stage import Stage

INDICATORS = "indicators"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


class Projection(Stage, Transformer):
    """Base class for transformers that add or replace columns with row-wise expressions."""

    @abstractmethod
    def expressions(self) -> Mapping[str, str]:
        """Return the SQL expression for each output column."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_expressions(dataset, self.expressions())


@dataclass
class DeriveColumns(Projection):
    """Compute columns from SQL formulas."""

    formulas: Mapping[str, str]

    def expressions(self) -> Mapping[str, str]:
        return self.formulas


@dataclass
class WeightedSums(Projection):
    """Add weighted sums of existing columns; a sum is null if any of its inputs is null."""

    sums: Mapping[str, Mapping[str, float]]

    def expressions(self) -> Mapping[str, str]:
        return {
            name: " + ".join(
                f"{literal(float(w))} * {identifier(c)}" for c, w in weights.items()
            )
            for name, weights in self.sums.items()
        }


@dataclass
class ReplaceSubstrings(Projection):
    """Replace literal substrings, in the order of ``spellings``."""

    columns: Sequence[str]
    spellings: Mapping[str, str]

    def expressions(self) -> Mapping[str, str]:
        return {name: self._respelt(identifier(name)) for name in self.columns}

    def _respelt(self, sql: str) -> str:
        for old, new in self.spellings.items():
            sql = f"replace({sql}, {literal(old)}, {literal(new)})"
        return sql


@dataclass
class CastToString(Projection):
    """Cast numeric columns that represent categorical codes to strings."""

    columns: Sequence[str]

    def expressions(self) -> Mapping[str, str]:
        return {name: f"string({identifier(name)})" for name in self.columns}


@dataclass
class DropColumns(Stage, Transformer):
    """Remove columns."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.columns)


@dataclass
class Assemble(Stage, Transformer):
    """Assemble numeric columns into a ``features`` vector, treating nulls as 0.

    One sparse entry is appended for each name in ``indicators``. It is 1 if the row's indicator
    array contains that name.
    """

    columns: Sequence[str]
    indicators: Sequence[str] = ()

    @classmethod
    def with_indicators(cls, df: DataFrame, columns: Sequence[str]) -> "Assemble":
        """Create an assembler for ``columns`` and any indicator names found in ``df``."""
        if INDICATORS not in df.columns:
            return cls(columns)
        names = df.select(explode_outer(INDICATORS)).dropna().distinct().collect()
        return cls(columns, sorted(name for (name,) in names))

    @property
    def names(self) -> list[str]:
        """Human-readable feature names, in vector order."""
        return [*map(feature_name, self.columns), *self.indicators]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # MLlib rejects nulls and dotted names, so use aliased, zero-filled copies of those columns.
        safe_cols = {
            f.name for f in dataset.schema if not f.nullable and "." not in f.name
        }
        aliases = {
            c: f"_entry_{i}" for i, c in enumerate(self.columns) if c not in safe_cols
        }
        fill_exprs = [
            f"coalesce({identifier(c)}, 0D) AS {alias}" for c, alias in aliases.items()
        ]
        input_cols = [aliases.get(name, name) for name in self.columns]
        if self.indicators:
            encoder = CountVectorizerModel.from_vocabulary(
                self.indicators, INDICATORS, "_levels"
            )
            dataset = encoder.transform(dataset)
            input_cols.append("_levels")
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        assembled_df = assembler.transform(dataset.selectExpr("*", *fill_exprs))
        return assembled_df.drop("_levels", *aliases.values())


@dataclass
class ParallelEstimators(Stage, Estimator):
    """Fit estimators concurrently on the same input, then apply their models in order.

    Equivalent to a sequential pipeline, provided no estimator is fitted on a column that an
    earlier one modifies.
    """

    estimators: Sequence[Estimator]

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return PipelineModel(
            map_concurrently(lambda stage: stage.fit(dataset), self.estimators)
        )


def fit_transform(pipeline: Pipeline, df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Return the fitted pipeline and transformed ``df`` without planning each wide stage twice."""
    transformers = []
    for stage in pipeline.getStages():
        transformers.append(stage.fit(df) if isinstance(stage, Estimator) else stage)
        df = transformers[-1].transform(df)
    return PipelineModel(transformers), df


def fitted_stages(model: Transformer) -> list[Transformer]:
    """Return the stages of a fitted pipeline in order, flattening nested pipelines."""
    if not isinstance(model, PipelineModel):
        return [model]
    return [substage for stage in model.stages for substage in fitted_stages(stage)]
