"""Preprocessing recipes that convert raw house data into numeric features.

Each recipe is an unfitted ``Pipeline``. Fit it on the training set alone if the model will score
unseen data, or on the train and test sets together so that they share one feature set. The key,
price and any extra string columns pass through unchanged.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml import Estimator, Pipeline, Transformer

from hearthmart.features.columns import (
    CastToString,
    DeriveColumns,
    DropColumns,
    ReplaceSubstrings,
    ParallelEstimators,
    WeightedSums,
)
from hearthmart.features.encoders import (
    AlphabeticalEncoder,
    FrequencyRankEncoder,
    OrdinalEncoder,
)
from hearthmart.features.imputers import (
    FillConstant,
    FillGroupMedian,
    FillMedian,
    FillMode,
)
from hearthmart.features.indicators import (
    AmountPivotEncoder,
    MultiHotEncoder,
    OneHotEncoder,
    SparseOneHotEncoder,
)
from hearthmart.features.scaling import SkewCorrector
from hearthmart.plans.houses.tables import (
    BASEMENT_AREAS,
    BASEMENT_BATHS,
    BASEMENT_TYPES,
    CATEGORICAL_FEATURES,
    EXTERIOR_SPELLING_FIXES,
    EXTERIOR_COLUMNS,
    FEATURES,
    FLOOR_AREAS,
    GRADE_SCORES,
    GRADE_COLUMNS,
    KEY,
    NUMERIC_FEATURES,
    PORCH_AREAS,
    PRICE,
    CONDITION_COLUMNS,
    exclude_columns,
)

Encoding = Literal["ranked", "onehot", "onehot_full"]

# Setting name -> (absolute skewness threshold, Box-Cox power).
SKEW_SETTINGS = {"main": (0.75, 0.15), "mild": (1.0, 0.2)}

BATH_AND_PORCH_TOTALS = {
    "bsmt_bath": {"bsmt_full_bath": 1, "bsmt_half_bath": 0.5},
    "total_porch_sf": dict.fromkeys(PORCH_AREAS, 1),
}
FLOOR_TOTAL = dict.fromkeys(FLOOR_AREAS, 1)
BASEMENT_BY_FINISH = {"bsmt": dict(zip(BASEMENT_TYPES, BASEMENT_AREAS))}
VENEER_BY_TYPE = {"mas_vnr": {"mas_vnr_type": "mas_vnr_area"}}

MERGED_CATEGORIES = (
    *EXTERIOR_COLUMNS,
    *CONDITION_COLUMNS,
    *BASEMENT_TYPES,
    "mas_vnr_type",
)
MERGED_NUMBERS = (*BASEMENT_AREAS, "bsmt_unf_sf", *BASEMENT_BATHS, "mas_vnr_area")
# Categorical columns that remain after merging related columns and ordinal-encoding grades.
PLAIN_CATEGORIES = tuple(
    exclude_columns(CATEGORICAL_FEATURES, *MERGED_CATEGORIES, *GRADE_COLUMNS)
)
SALE_DATE = ("yr_sold", "mo_sold")
GARAGE_NUMBERS = ("garage_yr_blt", "garage_area", "garage_cars")
MODE_IMPUTED_COLUMNS = ("electrical", "kitchen_qual", "sale_type")
BASELINE_CATEGORIES = ("neighborhood", *SALE_DATE)

# Columns where null means the house does not have the amenity.
OPTIONAL_PARTS = (
    "alley",
    "fence",
    "misc_feature",
    "pool_qc",
    "fireplace_qu",
    *(
        name
        for name in FEATURES
        if any(part in name for part in ("garage", "bsmt", "mas_vnr"))
    ),
)
# Typical levels used as defaults for columns where null means the value was not recorded.
DEFAULT_LEVELS = {
    "ms_zoning": "RL",
    "functional": "Typ",
    "electrical": "SBrkr",
    "exterior1": "VinylSd",
    "exterior2": "VinylSd",
    "kitchen_qual": "TA",
    "sale_type": "WD",
}
# Columns that the label encoding recipe encodes by alphabetical order of their levels.
LABEL_ENCODED_COLUMNS = (
    *GRADE_COLUMNS,
    *BASEMENT_TYPES,
    "functional",
    "fence",
    "bsmt_exposure",
    "garage_finish",
    "land_slope",
    "lot_shape",
    "paved_drive",
    "street",
    "alley",
    "central_air",
    "ms_sub_class",
    "overall_cond",
    *SALE_DATE,
)


def category_encoder(
    encoding: Encoding, columns: Sequence[str], wide: bool = False
) -> Estimator:
    """Return a frequency-rank encoder or a one-hot encoder with a null indicator.

    ``onehot`` drops the first level and ``onehot_full`` keeps it. One-hot output is a list of
    indicator names per row or, if ``wide``, one column per indicator.
    """
    one_hot_cls = OneHotEncoder if wide else SparseOneHotEncoder
    encoders = {
        "ranked": FrequencyRankEncoder(columns),
        "onehot": one_hot_cls(columns, drop_first=True, flag_missing=True),
        "onehot_full": one_hot_cls(columns, flag_missing=True),
    }
    return encoders[encoding]


def _merging_stages(
    *parallel_estimators: Estimator, unfinished_twice: bool = False
) -> list[Estimator | Transformer]:
    """Build the stages that merge related columns.

    ``parallel_estimators`` are fitted concurrently, so they must not depend on the merged output.
    """
    fill_values = {
        **dict.fromkeys(MERGED_CATEGORIES, "Unknown"),
        **dict.fromkeys(MERGED_NUMBERS + FLOOR_AREAS, 0),
    }
    # The area of an unfinished basement section is stored separately, in bsmt_unf_sf.
    unfinished_areas = {
        "bsmt_fin_sf1": "if(bsmt_fin_type1 = 'Unf', bsmt_unf_sf, bsmt_fin_sf1)",
        "bsmt_fin_sf2": f"""
            CASE WHEN bsmt_fin_type2 != 'Unf' THEN bsmt_fin_sf2
                 WHEN bsmt_fin_type1 != 'Unf' OR {unfinished_twice} THEN bsmt_unf_sf
                 ELSE 0 END""",
    }
    return [
        ReplaceSubstrings(EXTERIOR_COLUMNS, EXTERIOR_SPELLING_FIXES),
        FillConstant(fill_values),
        DeriveColumns(unfinished_areas),
        WeightedSums({"total_flr_sf": FLOOR_TOTAL, **BATH_AND_PORCH_TOTALS}),
        ParallelEstimators(
            [
                *parallel_estimators,
                AmountPivotEncoder(BASEMENT_BY_FINISH | VENEER_BY_TYPE),
                MultiHotEncoder(
                    {"exterior": EXTERIOR_COLUMNS, "condition": CONDITION_COLUMNS}
                ),
            ]
        ),
        DropColumns(MERGED_CATEGORIES + MERGED_NUMBERS),
    ]


def merging_recipe() -> Pipeline:
    """Fix spellings and merge related columns into multi-hot indicators, areas by type and totals."""
    return Pipeline(stages=_merging_stages())


def main_recipe(
    encoding: Encoding = "ranked",
    correct_skew: bool = True,
    passthrough_col: str | None = None,
    unfinished_twice: bool = False,
) -> Pipeline:
    """Merge columns, impute nulls, ordinal-encode grades, correct skew and encode categoricals.

    ``passthrough_col`` keeps its raw value. If both basement sections are unfinished, their area
    is counted once unless ``unfinished_twice`` is set.
    """
    imputers = [
        FillGroupMedian("lot_frontage", "neighborhood"),
        FillMode(MODE_IMPUTED_COLUMNS),
    ]
    final_estimators = [
        category_encoder(
            encoding, exclude_columns(PLAIN_CATEGORIES + SALE_DATE, passthrough_col)
        )
    ]
    if correct_skew:
        final_estimators.insert(
            0, SkewCorrector(*SKEW_SETTINGS["main"], exclude=[KEY, PRICE])
        )
    stages = [
        *_merging_stages(*imputers, unfinished_twice=unfinished_twice),
        FillConstant({**dict.fromkeys(GARAGE_NUMBERS, 0), "functional": "Typ"}),
        OrdinalEncoder(GRADE_COLUMNS, GRADE_SCORES),
        CastToString(["ms_sub_class", *SALE_DATE]),
        ParallelEstimators(final_estimators),
    ]
    if passthrough_col:
        backup_stage = DeriveColumns({"_raw": f"array({passthrough_col})"})
        restore_stage = DeriveColumns({passthrough_col: "_raw[0]"})
        stages = [backup_stage, *stages, restore_stage, DropColumns(["_raw"])]
    return Pipeline(stages=stages)


def median_imputation_recipe(encoding: Encoding | None = None) -> Pipeline:
    """Ordinal-encode grades, merge related columns and median-impute numeric features.

    The remaining categoricals are encoded only if ``encoding`` is given.
    """
    numeric_cols = [
        *exclude_columns(NUMERIC_FEATURES, *MERGED_NUMBERS, *FLOOR_AREAS),
        "total_porch_sf",
    ]
    encoders = [category_encoder(encoding, PLAIN_CATEGORIES)] if encoding else []
    return Pipeline(
        stages=[
            OrdinalEncoder(GRADE_COLUMNS, GRADE_SCORES),
            *_merging_stages(FillMedian(numeric_cols), *encoders),
        ]
    )


def median_ranked_recipe() -> Pipeline:
    """Pivot areas by type, encode categoricals by frequency rank and median-impute numerics."""
    cols_to_drop = (*BASEMENT_TYPES, *MERGED_NUMBERS)
    area_pivots = BASEMENT_BY_FINISH | VENEER_BY_TYPE
    return Pipeline(
        stages=[
            ReplaceSubstrings(["exterior2"], EXTERIOR_SPELLING_FIXES),
            DeriveColumns(
                {"bsmt_fin_sf2": "if(bsmt_fin_sf2 = 0, bsmt_unf_sf, bsmt_fin_sf2)"}
            ),
            WeightedSums(BATH_AND_PORCH_TOTALS),
            ParallelEstimators(
                [
                    AmountPivotEncoder(
                        area_pivots, flag_missing=True, unknown_amount=-1.0
                    ),
                    MultiHotEncoder({"exterior": EXTERIOR_COLUMNS}),
                    FrequencyRankEncoder(
                        exclude_columns(
                            CATEGORICAL_FEATURES, *EXTERIOR_COLUMNS, *cols_to_drop
                        ),
                        as_text=True,
                    ),
                    FillMedian(
                        [
                            *exclude_columns(NUMERIC_FEATURES, *cols_to_drop),
                            *BATH_AND_PORCH_TOTALS,
                        ]
                    ),
                ]
            ),
            DropColumns(cols_to_drop),
        ]
    )


def spread_recipe() -> Pipeline:
    """Pivot areas by type, ordinal-encode grades, one-hot encode the rest and fill nulls with 0."""
    cols_to_drop = (*BASEMENT_TYPES, *BASEMENT_AREAS, *BASEMENT_BATHS, *PORCH_AREAS)
    indicator_groups = {
        **{
            name: [name]
            for name in exclude_columns(
                CATEGORICAL_FEATURES, *cols_to_drop, *GRADE_COLUMNS, *EXTERIOR_COLUMNS
            )
        },
        "exterior": EXTERIOR_COLUMNS,
    }
    return Pipeline(
        stages=[
            WeightedSums(BATH_AND_PORCH_TOTALS),
            FillConstant(dict.fromkeys([*NUMERIC_FEATURES, *BATH_AND_PORCH_TOTALS], 0)),
            OrdinalEncoder(GRADE_COLUMNS, GRADE_SCORES),
            ParallelEstimators(
                [
                    AmountPivotEncoder(BASEMENT_BY_FINISH, flag_missing=True),
                    AmountPivotEncoder(VENEER_BY_TYPE),
                    MultiHotEncoder(
                        indicator_groups, drop_first=True, flag_missing=True
                    ),
                ]
            ),
            DropColumns(cols_to_drop),
        ]
    )


def constant_imputation_recipe() -> Pipeline:
    """Impute absent amenities with ``"None"`` or 0, and unrecorded values with a typical value."""
    absent_fill_values = {
        name: "None" if name in CATEGORICAL_FEATURES else 0 for name in OPTIONAL_PARTS
    }
    frontage_imputer = FillGroupMedian("lot_frontage", "neighborhood")
    return Pipeline(
        stages=[frontage_imputer, FillConstant(absent_fill_values | DEFAULT_LEVELS)]
    )


def label_encoding_recipe() -> Pipeline:
    """Apply constant imputation, label encoding, mild skew correction and full one-hot encoding."""
    return Pipeline(
        stages=[
            constant_imputation_recipe(),
            DropColumns(["utilities"]),
            WeightedSums({"total_sf": FLOOR_TOTAL}),
            AlphabeticalEncoder(LABEL_ENCODED_COLUMNS),
            ParallelEstimators(
                [
                    SkewCorrector(*SKEW_SETTINGS["mild"], exclude=[KEY, PRICE]),
                    SparseOneHotEncoder(
                        exclude_columns(
                            CATEGORICAL_FEATURES, "utilities", *LABEL_ENCODED_COLUMNS
                        )
                    ),
                ]
            ),
        ]
    )


def baseline_recipe() -> Pipeline:
    """Keep only overall quality and the one-hot encoded neighborhood, sale year and sale month."""
    cols_to_drop = exclude_columns(FEATURES, "overall_qual", *BASELINE_CATEGORIES)
    return Pipeline(
        stages=[
            DropColumns(cols_to_drop),
            category_encoder("onehot", BASELINE_CATEGORIES),
        ]
    )
