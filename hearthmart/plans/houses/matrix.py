"""Build house feature vectors from a preprocessing recipe or from saved features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthmart.features.columns import INDICATORS, Assemble, fit_transform
from hearthmart.functions.sql_text import identifier
from hearthmart.models.target import IDENTITY, LabelTransform
from hearthmart.operators.layout import repartition_deterministically
from hearthmart.operators.reshape import get_numeric_columns, union_with_source_tag
from hearthmart.operators.splits import add_consecutive_fold
from hearthmart.parallel import run_concurrently
from hearthmart.plans.houses.tables import (
    KEY,
    PRICE,
    SPLIT,
    read_houses,
    exclude_columns,
)
from hearthmart.session import compilable_methods
from hearthmart.sources import csv_files, folders
from hearthmart.sources.outputs import JobOutput, export_path, table_path
from hearthmart.workspace import materialize, store

# Every fifth house id is held out, so that all models are compared on the same houses.
HOLDOUT_INTERVAL = 5


def feature_columns(features_df: DataFrame) -> list[str]:
    """Return the names of all numeric columns except the key and price."""
    return get_numeric_columns(features_df, exclude=[KEY, PRICE])


def select_split(houses: DataFrame, split: str) -> DataFrame:
    """Filter to the given split and drop the ``split`` column."""
    return houses.filter(col(SPLIT) == split).drop(SPLIT)


def add_label(sold: DataFrame, scale: LabelTransform) -> DataFrame:
    """Add ``label`` (the price transformed by ``scale``) and the ``held_out`` flag."""
    held_out = col(KEY) % HOLDOUT_INTERVAL == 0
    return sold.withColumns({"label": scale.apply(PRICE), "held_out": held_out})


@dataclass(frozen=True)
class HouseMatrix:
    """``train`` and ``test`` DataFrames with the same named ``features``; only ``train`` has prices.

    ``preparation`` transforms rows with the original input schema into these feature vectors.
    """

    train: DataFrame
    test: DataFrame
    names: Sequence[str]
    preparation: Transformer

    @classmethod
    def prepare(
        cls,
        houses: DataFrame,
        recipe: Pipeline,
        columns: Sequence[str] | None = None,
        repeatable: bool = False,
    ) -> "HouseMatrix":
        """Fit ``recipe`` and assemble ``columns`` (all features by default) into a vector.

        Randomized models need ``repeatable``, which partitions the training data
        deterministically at the cost of one shuffle.
        """
        with compilable_methods(houses.sparkSession):
            pipeline_model, features_df = fit_transform(recipe, houses)
            numeric_columns = feature_columns(features_df)
            assembler = (
                Assemble(columns)
                if columns
                else Assemble.with_indicators(features_df, numeric_columns)
            )
            passthrough_columns = exclude_columns(
                features_df.columns, INDICATORS, *numeric_columns
            )
            vectors_df = assembler.transform(features_df).select(
                *passthrough_columns, "features"
            )
            if repeatable:
                train_df, row_count = (
                    select_split(vectors_df, "train"),
                    select_split(features_df, "train").count(),
                )
                train_df, stored_df = run_concurrently(
                    partial(
                        materialize,
                        repartition_deterministically(train_df, KEY, row_count),
                    ),
                    partial(
                        store,
                        vectors_df.filter(col(SPLIT) == "test"),
                        "house_matrix",
                        SPLIT,
                    ),
                )
            else:
                stored_df = store(vectors_df, "house_matrix", SPLIT)
                train_df = select_split(stored_df, "train")
        test_df = select_split(stored_df, "test").drop(PRICE)
        return cls(
            train_df,
            test_df,
            assembler.names,
            PipelineModel([*pipeline_model.stages, assembler]),
        )

    def training(
        self, scale: LabelTransform = IDENTITY, folds: int | None = None
    ) -> DataFrame:
        """Return the training data with ``label``, ``held_out`` and, given ``folds``, ``fold``."""
        labelled_df = add_label(self.train, scale)
        return add_consecutive_fold(labelled_df, KEY, folds) if folds else labelled_df


def house_matrix(
    spark: SparkSession,
    data_dir: str,
    recipe: Pipeline,
    saved: DataFrame | None = None,
    repeatable: bool = False,
) -> HouseMatrix:
    """Build a matrix from ``saved`` features if given, else fit ``recipe`` on train and test."""
    if saved is not None:
        return HouseMatrix.prepare(saved, Pipeline(stages=[]), repeatable=repeatable)
    return HouseMatrix.prepare(
        read_houses(spark, data_dir), recipe, repeatable=repeatable
    )


def export_feature_files(
    output: JobOutput, features_df: DataFrame, with_key: bool = True
) -> None:
    """Export ``train`` and ``test`` as CSV with headers; only ``train`` includes the price."""
    features = [identifier(name) for name in feature_columns(features_df)]
    columns = [KEY, *features] if with_key else features
    output.export(
        "train", select_split(features_df, "train").selectExpr(*columns, PRICE)
    )
    output.export("test", select_split(features_df, "test").selectExpr(*columns))


def read_feature_files(spark: SparkSession, folder: str | None) -> DataFrame | None:
    """Read the output of :func:`export_feature_files`; return ``None`` if missing or incomplete."""
    paths = (
        {split: export_path(folder, split) for split in ("train", "test")}
        if folder
        else {}
    )
    if not paths or not all(
        folders.is_complete(spark, path) for path in paths.values()
    ):
        return None
    tables = {}
    for split, path in paths.items():
        header = csv_files.read_header(spark, path)
        if KEY not in header:
            raise ValueError(f"The features in {path} were exported without {KEY}.")
        fields = (
            f"{identifier(name)} {'bigint' if name == KEY else 'double'}"
            for name in header
        )
        tables[split] = csv_files.read_csv(spark, path, ", ".join(fields))
    return union_with_source_tag(tables, SPLIT)


def save_feature_tables(
    output: JobOutput, variant: str, features_df: DataFrame
) -> None:
    """Write the typed tables ``<variant>/train``, ``<variant>/label`` and ``<variant>/test``."""
    train_df = select_split(features_df, "train")
    output.table(f"{variant}/train", train_df.drop(PRICE))
    output.table(f"{variant}/label", train_df.select(KEY, PRICE))
    output.table(f"{variant}/test", select_split(features_df, "test").drop(PRICE))


def read_feature_tables(
    spark: SparkSession, folder: str | None, variant: str, with_price: bool = True
) -> DataFrame | None:
    """Read the output of :func:`save_feature_tables`; return ``None`` if missing or incomplete."""
    table_names = ("train", "label", "test") if folder else ()
    paths = {name: table_path(folder, f"{variant}/{name}") for name in table_names}
    if not paths or not all(
        folders.is_complete(spark, path) for path in paths.values()
    ):
        return None
    train_df = spark.read.parquet(paths["train"])
    if with_price:
        train_df = train_df.join(spark.read.parquet(paths["label"]), KEY)
    return union_with_source_tag(
        {"train": train_df, "test": spark.read.parquet(paths["test"])}, SPLIT
    )
