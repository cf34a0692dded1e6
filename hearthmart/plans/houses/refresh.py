"""Retrain the saved price model after new house files are delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from hearthmart.operators.joins import anti_join
from hearthmart.parallel import map_concurrently
from hearthmart.plans.houses.pricing import (
    PREDICTED_PRICE,
    export_predictions,
    predict_with_saved_model,
)
from hearthmart.plans.houses.scoring import scoring_pipeline
from hearthmart.plans.houses.tables import KEY, PRICE, read_splits
from hearthmart.sources import csv_files
from hearthmart.sources.archive import archive_to_lines
from hearthmart.sources.outputs import JobOutput, table_path
from hearthmart.sources.schemas import HOUSE_TRAIN_LAYOUT, HOUSE_TEST_LAYOUT
from hearthmart.sources.tables import read_table
from hearthmart.workspace import materialize, store

_SPLIT_SCHEMAS = {"train": HOUSE_TRAIN_LAYOUT, "test": HOUSE_TEST_LAYOUT}


def price_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the delivered files, retrain, and return each test house's old and new prediction.

    Writes the merged ``house_train`` and ``house_test`` tables and their quarantine tables, saves
    the ``old`` and ``new`` models, predicts with the saved models and exports the new predictions.
    An unexpected header emits a warning or, if ``strict``, fails the job.
    """
    splits = read_splits(spark, data_dir)
    lines = archive_to_lines(read_table(spark, data_dir, "house_csv"))
    with JobOutput(spark, "price_model_refresh", output_dir) as output:
        map_concurrently(
            lambda split: _upsert_houses(output, split, splits[split], lines, strict),
            splits,
        )
    train_df, test_df = (
        spark.read.parquet(table_path(output.folder, f"house_{s}")) for s in splits
    )
    train_unchanged = train_df.filter("delivered").isEmpty()
    models = map_concurrently(
        lambda houses: scoring_pipeline().fit(houses.withColumnRenamed(PRICE, "label")),
        [splits["train"]] if train_unchanged else [splits["train"], train_df],
    )
    with output:
        output.model("old", models[0])
        output.model("new", models[-1])
    old_predictions, new_predictions = (
        predict_with_saved_model(test_df, output.folder, name)
        for name in ("old", "new")
    )
    new_predictions = materialize(new_predictions.select(KEY, PREDICTED_PRICE))
    with output:
        export_predictions(output, new_predictions)
    old_prices = old_predictions.select(
        KEY, "delivered", col(PREDICTED_PRICE).alias("old_price")
    )
    return old_prices.join(
        new_predictions.withColumnRenamed(PREDICTED_PRICE, "new_price"), KEY
    )


def _upsert_houses(
    output: JobOutput,
    split: str,
    existing_df: DataFrame,
    lines: DataFrame,
    strict: bool,
) -> None:
    """Upsert each house's latest valid record, replacing the whole row.

    Invalid records are quarantined, including training records without a positive sale price.
    """
    split_lines = lines.filter(
        col("file_name").startswith("train") == (split == "train")
    )
    csv_files.validate_headers(split_lines, _SPLIT_SCHEMAS[split], strict)
    parsed_df = csv_files.parse_records(
        split_lines.withColumn("line", col("line_text")), _SPLIT_SCHEMAS[split]
    )
    records = store(parsed_df, "delivered_houses")
    is_valid = col("status") == "ok"
    if split == "train":
        is_valid &= coalesce(col(PRICE) > 0, lit(False))
    latest_record = max_by(struct(*existing_df.columns), "line_id").alias("last")
    updates_df = (
        records.filter(is_valid).groupBy(KEY).agg(latest_record).select("last.*")
    )
    unchanged_df = anti_join(existing_df, updates_df, [KEY]).withColumn(
        "delivered", lit(False)
    )
    merged_df = unchanged_df.unionByName(updates_df.withColumn("delivered", lit(True)))
    output.table(f"house_{split}", merged_df)
    output.table(
        f"house_{split}_quarantine",
        records.filter(~is_valid).select("file_name", "line"),
    )
