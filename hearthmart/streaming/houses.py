"""Streaming price prediction and feature drift monitoring for houses."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from hearthmart.features.columns import Assemble
from hearthmart.features.imputers import UnexpectedNullDetector
from hearthmart.models.linear import Ridge
from hearthmart.models.target import LOG1P, TransformedTargetRegressor
from hearthmart.operators.drift import Coverage
from hearthmart.parallel import run_concurrently
from hearthmart.plans.houses.pricing import PREDICTED_PRICE, predict_with_saved_model
from hearthmart.plans.houses.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    NUMERIC_FEATURES,
    PRICE,
    read_test,
    read_train,
)
from hearthmart.sources import folders
from hearthmart.sources.outputs import model_path
from hearthmart.sources.schemas import HOUSE_TEST_LAYOUT
from hearthmart.sources.tables import create_df_from_tuples
from hearthmart.streaming.sinks import UpsertTable, append_rows, for_each_batch
from hearthmart.streaming.sources import backfill_stream
from hearthmart.workspace import new_run_folder


def _backfill_houses(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return backfill_stream(
        read_test(spark, data_dir), f"{folder}/houses", HOUSE_TEST_LAYOUT
    )


def train_stream_model(train: DataFrame, model_dir: str) -> None:
    """Fit and save a ridge price model on the numeric features.

    The pipeline also flags houses with unexpected nulls in the ``new_gap`` column.
    """
    ridge = TransformedTargetRegressor(Ridge(alpha=1.0), LOG1P)
    pipeline = Pipeline(
        stages=[UnexpectedNullDetector(FEATURES), Assemble(NUMERIC_FEATURES), ridge]
    )
    pipeline.fit(train.withColumnRenamed(PRICE, "label")).save(
        model_path(model_dir, "price")
    )


def append_price_predictions(
    houses: DataFrame, model_dir: str, folder: str
) -> DataFrame:
    """Append each incoming house's predicted price to the output table, and return the table."""
    predictions = predict_with_saved_model(houses, model_dir)
    return append_rows(predictions.select(KEY, PREDICTED_PRICE, "new_gap"), folder)


def update_feature_drift(
    houses: DataFrame, coverage: Coverage, folder: str
) -> DataFrame:
    """Update and return the stored per-feature drift counts, using ``coverage`` as the baseline.

    Each micro-batch is aggregated to its distinct categories before the comparison with the known
    ones, so a frequent category does not become a hot key.
    """
    spark = houses.sparkSession
    schema = coverage.compare(create_df_from_tuples(spark, [], houses.schema)).schema
    table = UpsertTable(spark, folder, ["feature"], schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = coverage.compare(batch_df).unionByName(
            table.current(before_batch=batch_id)
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("arrived", "null_count", "outside_count")
        ]
        totals = counts.groupBy("feature").agg(
            *sums, bool_or("new_gap").alias("new_gap")
        )
        table.put(totals, batch_id)

    for_each_batch(houses, folder, upsert_batch)
    return table.current()


def stream_price_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of test houses with a model that is trained once and saved beforehand."""
    folder = output_dir or new_run_folder(spark, "stream_price_scoring")
    train_and_save = partial(train_stream_model, read_train(spark, data_dir))
    model_dir, houses = run_concurrently(
        lambda: folders.write_once(spark, f"{folder}/model", train_and_save),
        lambda: _backfill_houses(spark, data_dir, folder),
    )
    return append_price_predictions(houses, model_dir, folder)


def stream_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls, unseen categories and out-of-range values per feature in the house stream."""
    folder = output_dir or new_run_folder(spark, "stream_feature_drift")
    coverage, houses = run_concurrently(
        lambda: Coverage.of(
            read_train(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_FEATURES
        ),
        lambda: _backfill_houses(spark, data_dir, folder),
    )
    return update_feature_drift(houses, coverage, folder)
