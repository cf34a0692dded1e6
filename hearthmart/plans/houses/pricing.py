"""Shared training, prediction, export and reporting logic for the price models.

The final model is fitted on all training rows and predicts the test set. The holdout model is
fitted without the holdout rows and evaluated on them to estimate the final model's performance.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hearthmart.features.columns import fitted_stages
from hearthmart.functions.numeric import truncate
from hearthmart.models.shared_rows import shared_subsets
from hearthmart.models.target import LabelTransform, TransformedTargetModel
from hearthmart.operators.metrics import add_residual, score
from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.parallel import map_concurrently
from hearthmart.plans.houses.matrix import HouseMatrix, select_split
from hearthmart.plans.houses.tables import KEY, PRICE, SPLIT
from hearthmart.sources.outputs import JobOutput, model_path
from hearthmart.workspace import materialize

PREDICTED_PRICE = "predicted_price"
REPORT_FOLDS = 10


def add_holdout_split(train_df: DataFrame) -> DataFrame:
    """Add a ``split`` column that marks each training row as ``fit`` or ``holdout``."""
    return train_df.withColumn(SPLIT, when(col("held_out"), "holdout").otherwise("fit"))


def export_predictions(
    output: JobOutput, predictions: DataFrame, name: str = "predictions"
) -> None:
    """Export predictions as CSV with the header ``Id,SalePrice``, sorted by key."""
    export_df = predictions.select(
        col(KEY).alias("Id"), col(PREDICTED_PRICE).alias("SalePrice")
    )
    output.export(name, export_df.orderBy("Id"))


def report_holdout(output: JobOutput, predictions: DataFrame) -> None:
    """Write the ``holdout_scores`` report (in dollars) and the ``holdout_residuals`` table."""
    holdout_df = select_split(predictions, "holdout")
    output.report("holdout_scores", score(holdout_df, PRICE, PREDICTED_PRICE))
    residuals = add_residual(
        holdout_df.select(KEY, "label", "prediction"), "label", "prediction"
    )
    output.table("holdout_residuals", residuals)


def save_price_model(
    output: JobOutput,
    matrix: HouseMatrix,
    model: Transformer,
    scale: LabelTransform,
    name: str = "price",
) -> None:
    """Save the preprocessing stages and model as one ``PipelineModel`` that predicts in dollars."""
    stages = [*fitted_stages(matrix.preparation), TransformedTargetModel(model, scale)]
    output.model(name, PipelineModel(stages))


def predict_with_saved_model(
    houses: DataFrame, output_dir: str, name: str = "price"
) -> DataFrame:
    """Add ``predicted_price`` to raw house rows using the model saved in ``output_dir``."""
    model = PipelineModel.load(model_path(output_dir, name))
    return model.transform(houses).withColumnRenamed("prediction", PREDICTED_PRICE)


@dataclass(frozen=True)
class PriceModels:
    """The ``holdout`` and ``final`` models for a feature matrix, with label transform ``scale``."""

    matrix: HouseMatrix
    scale: LabelTransform
    holdout: Transformer
    final: Transformer

    @classmethod
    def fit(
        cls, matrix: HouseMatrix, scale: LabelTransform, regressor: Estimator
    ) -> "PriceModels":
        """Fit the holdout and final models concurrently."""
        with shared_subsets(
            matrix.training(scale), ~col("held_out"), lit(True)
        ) as subsets:
            return cls(
                matrix,
                scale,
                *map_concurrently(lambda subset: subset.fit(regressor), subsets)
            )

    def prices(self, whole_dollars: bool = False) -> DataFrame:
        """Return holdout and test rows with ``split``, ``predicted_price`` and model outputs."""
        holdout_df = self.matrix.training(self.scale).filter("held_out")
        predictions_by_split = {
            "holdout": self.holdout.transform(holdout_df),
            "test": self.final.transform(self.matrix.test),
        }
        dollars = self.scale.undo("prediction")
        predictions = union_with_source_tag(predictions_by_split, SPLIT).drop(
            "features"
        )
        return materialize(
            predictions.withColumn(
                PREDICTED_PRICE, truncate(dollars) if whole_dollars else dollars
            )
        )

    def publish(self, output: JobOutput, whole_dollars: bool = False) -> DataFrame:
        """Export test predictions, report holdout metrics and return the :meth:`prices` result."""
        predictions = self.prices(whole_dollars)
        export_predictions(output, select_split(predictions, "test"))
        report_holdout(output, predictions)
        return predictions

    def save(self, output: JobOutput) -> None:
        """Save the final model; see :func:`save_price_model`."""
        save_price_model(output, self.matrix, self.final, self.scale)
