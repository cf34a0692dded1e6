"""Readers and column groups for the house tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hearthmart.operators.reshape import union_with_source_tag
from hearthmart.sources.schemas import TEXT, HOUSE_TEST_LAYOUT
from hearthmart.sources.tables import read_table

KEY = "house_id"
PRICE = "sale_price"
SPLIT = "split"

FEATURES = tuple(name for name in HOUSE_TEST_LAYOUT.columns if name != KEY)
# The dwelling class (ms_sub_class) is stored as a number but is a categorical code.
CATEGORICAL_FEATURES = tuple(
    name
    for _, name, dtype in HOUSE_TEST_LAYOUT.fields
    if dtype == TEXT or name == "ms_sub_class"
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Columns that share an ordinal grade scale, and its scores from excellent to poor.
GRADE_COLUMNS = (
    "exter_qual",
    "exter_cond",
    "bsmt_qual",
    "bsmt_cond",
    "heating_qc",
    "kitchen_qual",
    "fireplace_qu",
    "garage_qual",
    "garage_cond",
    "pool_qc",
)
GRADE_SCORES = {"Ex": 5, "Gd": 4, "TA": 3, "Fa": 2, "Po": 1}

# Misspelled exterior material -> canonical spelling.
EXTERIOR_SPELLING_FIXES = {
    "Brk Cmn": "BrkComm",
    "CmentBd": "CemntBd",
    "Wd Shng": "WdShing",
}

EXTERIOR_COLUMNS = ("exterior1", "exterior2")
CONDITION_COLUMNS = ("condition1", "condition2")
BASEMENT_TYPES = ("bsmt_fin_type1", "bsmt_fin_type2")
PAIRED_COLUMNS = {
    "exterior": EXTERIOR_COLUMNS,
    "bsmt_fin_type": BASEMENT_TYPES,
    "condition": CONDITION_COLUMNS,
}

BASEMENT_AREAS = ("bsmt_fin_sf1", "bsmt_fin_sf2")
BASEMENT_BATHS = ("bsmt_full_bath", "bsmt_half_bath")
FLOOR_AREAS = ("first_flr_sf", "second_flr_sf", "total_bsmt_sf")
PORCH_AREAS = ("open_porch_sf", "enclosed_porch", "three_ssn_porch", "screen_porch")


def exclude_columns(columns: Iterable[str], *excluded: str | None) -> list[str]:
    """Return ``columns`` without the ``excluded`` names, preserving order."""
    return [name for name in columns if name not in excluded]


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training set of houses with known sale prices."""
    return read_table(spark, data_dir, "house_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set of houses whose prices are to be predicted."""
    return read_table(spark, data_dir, "house_test")


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both house tables into a dict keyed by ``train`` and ``test``."""
    return {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both house tables, with ``split`` set to ``train`` or ``test``."""
    return union_with_source_tag(read_splits(spark, data_dir), SPLIT)
