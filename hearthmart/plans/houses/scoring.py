"""Train and save a price model, then load it to score unseen houses."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from hearthmart.features.columns import Assemble, DeriveColumns, ParallelEstimators
from hearthmart.features.encoders import FrequencyRankEncoder
from hearthmart.features.imputers import FillMedian
from hearthmart.models.linear import Ridge
from hearthmart.models.target import LOG1P, TransformedTargetRegressor
from hearthmart.plans.houses.pricing import (
    PREDICTED_PRICE,
    export_predictions,
    predict_with_saved_model,
)
from hearthmart.plans.houses.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    NUMERIC_FEATURES,
    PRICE,
    read_test,
    read_train,
)
from hearthmart.sources.outputs import JobOutput
from hearthmart.workspace import materialize


def scoring_pipeline() -> Pipeline:
    """Build a pipeline of median imputation, frequency-rank encoding and ridge regression.

    It also adds ``unseen_levels``, each row's count of categorical values not seen in training.
    """
    non_null_count_expr = " + ".join(
        f"int({name} IS NOT NULL)" for name in CATEGORICAL_FEATURES
    )
    seen_count_expr = " + ".join(f"int({name} > 0)" for name in CATEGORICAL_FEATURES)
    return Pipeline(
        stages=[
            DeriveColumns({"given_levels": non_null_count_expr}),
            ParallelEstimators(
                [
                    FillMedian(NUMERIC_FEATURES, otherwise=0.0),
                    FrequencyRankEncoder(CATEGORICAL_FEATURES),
                ]
            ),
            DeriveColumns({"unseen_levels": f"given_levels - ({seen_count_expr})"}),
            Assemble(FEATURES),
            TransformedTargetRegressor(Ridge(alpha=1.0), LOG1P),
        ]
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the pipeline on the training set only, save it, and reload it to score the test set."""
    train_df = read_train(spark, data_dir).withColumnRenamed(PRICE, "label")
    with JobOutput(spark, "saved_model_scoring", output_dir) as output:
        output.model("price", scoring_pipeline().fit(train_df))
    scored_df = predict_with_saved_model(read_test(spark, data_dir), output.folder)
    predictions = materialize(scored_df.select(KEY, PREDICTED_PRICE, "unseen_levels"))
    with output:
        export_predictions(output, predictions)
    return predictions
