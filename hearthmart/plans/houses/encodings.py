"""Standalone jobs that each apply one feature preprocessing step to the house tables."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when

from hearthmart.features.columns import Assemble
from hearthmart.features.components import PrincipalComponents
from hearthmart.features.encoders import FirstSeenEncoder, LevelCodes
from hearthmart.features.imputers import FillGroupMedian
from hearthmart.features.scaling import Standardizer
from hearthmart.functions.sql_text import literal
from hearthmart.operators import levels
from hearthmart.operators.joins import lookup_join, measured
from hearthmart.operators.quantiles import SKETCH_ACCURACY
from hearthmart.operators.reshape import melt
from hearthmart.operators.splits import KeyRangeSplitter
from hearthmart.plans.houses.tables import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    NUMERIC_FEATURES,
    PRICE,
    SPLIT,
    read_houses,
    read_train,
)


def level_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, frequency rank and alphabetical code of every categorical level.

    Pass the result to :func:`build_level_encoder` to encode and decode tables.
    """
    counts = levels.level_counts(read_houses(spark, data_dir), CATEGORICAL_FEATURES)
    ranked = levels.add_rank_code(counts, name="rank_code")
    return levels.add_alphabetical_code(ranked, "alphabet_code").select(
        "feature",
        "level",
        col("rows").alias("houses"),
        col("rank_code").cast("int"),
        col("alphabet_code").cast("int"),
    )


def build_level_encoder(
    dictionary: DataFrame, code_col: str = "rank_code"
) -> LevelCodes:
    """Build a stage whose ``transform`` and ``decode`` use a :func:`level_dictionary` code column."""
    missing_code = {"rank_code": 0, "alphabet_code": None}[code_col]
    return LevelCodes.of(
        dictionary.withColumnRenamed(code_col, "code"),
        CATEGORICAL_FEATURES,
        missing_code,
    )


def fold_safe_rank_codes(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Encode categorical features by frequency rank without leakage.

    Training rows use out-of-fold ranks; test rows use ranks from the full training set.
    """
    train = read_train(spark, data_dir)
    (fold,) = KeyRangeSplitter(train, KEY).folds(folds)
    dictionary = levels.build_out_of_fold_rank_dictionary(
        train.withColumn("fold", fold), CATEGORICAL_FEATURES, "fold", folds
    )
    houses = read_houses(spark, data_dir)
    with_folds = houses.withColumn("fold", when(col(SPLIT) == "train", fold))
    unpivoted = levels.melt_levels(
        with_folds, CATEGORICAL_FEATURES, [SPLIT, KEY, "fold"]
    )
    encoded = lookup_join(
        unpivoted, measured(dictionary), ["fold", "feature", "level"]
    ).fillna({"code": 0})
    return encoded.select(SPLIT, KEY, "feature", "fold", col("code").cast("int"))


def first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the training features and price in order of first appearance; nulls map to -1."""
    houses = read_train(spark, data_dir)
    columns = [*FEATURES, PRICE]
    encoded = FirstSeenEncoder(columns, KEY).fit(houses).transform(houses)
    return melt(encoded, columns, [KEY], "feature", "code", value_type="int")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric features of both splits to z-scores using training set statistics."""
    scaler = Standardizer(NUMERIC_FEATURES).fit(read_train(spark, data_dir))
    return scaler.transform(
        read_houses(spark, data_dir).select(SPLIT, KEY, *NUMERIC_FEATURES)
    )


def approx_frontage_fill(
    spark: SparkSession, data_dir: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Impute missing lot frontage with the approximate median for the neighborhood."""
    houses = read_houses(spark, data_dir).withColumn("frontage", col("lot_frontage"))
    imputed = (
        FillGroupMedian("frontage", "neighborhood", accuracy)
        .fit(houses)
        .transform(houses)
    )
    origin = (
        when(col("lot_frontage").isNotNull(), "given")
        .when(col("frontage").isNotNull(), "filled")
        .otherwise("missing")
    )
    return imputed.select(
        SPLIT, KEY, "neighborhood", origin.alias("origin"), "frontage"
    )


def principal_components(
    spark: SparkSession, data_dir: str, variance_threshold: float = 0.95
) -> DataFrame:
    """Fit PCA on standardized training features and score each house on the leading components."""
    stages = [
        Standardizer(NUMERIC_FEATURES),
        Assemble(NUMERIC_FEATURES),
        PrincipalComponents(variance_threshold),
    ]
    pipeline_model = Pipeline(stages=stages).fit(read_train(spark, data_dir))
    variance_ratios = expr(literal(pipeline_model.stages[-1].variance_shares))
    scores = pipeline_model.transform(read_houses(spark, data_dir)).select(
        SPLIT, KEY, posexplode(vector_to_array("features")).alias("index", "score")
    )
    return scores.select(
        SPLIT,
        KEY,
        (col("index") + 1).alias("component"),
        "score",
        variance_ratios[col("index")].alias("variance_share"),
    )
