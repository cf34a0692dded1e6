"""Train on a transformed label and predict on the original scale."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hearthmart.functions.sql_text import identifier
from hearthmart.stage import Stage


@dataclass(frozen=True)
class LabelTransform:
    """A transform and its inverse, as serialisable SQL templates with ``{}`` for the value."""

    forward: str
    inverse: str

    def apply(self, col_name: str) -> Column:
        """Apply the forward transform to column ``col_name``."""
        return expr(self.forward.replace("{}", identifier(col_name)))

    def undo(self, col_name: str) -> Column:
        """Apply the inverse transform to column ``col_name``, restoring its original scale."""
        return expr(self.inverse.replace("{}", identifier(col_name)))


IDENTITY = LabelTransform("{}", "{}")
LOG = LabelTransform("ln({})", "exp({})")
LOG1P = LabelTransform("log1p({})", "expm1({})")


@dataclass
class TransformedTargetModel(Stage, Model):
    """Predicts with ``model`` and applies the inverse label transform to the predictions."""

    model: Transformer
    scale: LabelTransform

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(dataset).withColumn(
            "prediction", self.scale.undo("prediction")
        )


@dataclass
class TransformedTargetRegressor(Stage, Estimator):
    """Fit any regressor to a transformed label."""

    regressor: Estimator
    scale: LabelTransform

    def rescale(self, dataset: DataFrame) -> DataFrame:
        """Return ``dataset`` with the forward transform applied to its label."""
        return dataset.withColumn("label", self.scale.apply("label"))

    def _fit(self, dataset: DataFrame) -> TransformedTargetModel:
        return TransformedTargetModel(
            self.regressor.copy().fit(self.rescale(dataset)), self.scale
        )
