import pytest

from hearthmart.features import level_table
from hearthmart.features.imputers import (
    FillConstant,
    FillGroupMedian,
    FillMedian,
    FillMode,
    UnexpectedNullDetector,
)
from tests.helpers import create_single_column_df, values


def test_fill_constant_replaces_only_nulls(spark):
    df = create_single_column_df(spark, ["", "None", None], "string")
    assert values(FillConstant({"x": "it's"}).transform(df), "x") == [
        "",
        "None",
        "it's",
    ]


def test_fill_median_does_not_truncate_for_integer_columns(spark):
    df = create_single_column_df(spark, [1, 2, None], "int")
    assert values(FillMedian(["x"]).fit(df).transform(df), "x") == [1, 2, 1.5]


@pytest.mark.parametrize("otherwise", [None, 0.0])
def test_fill_median_uses_fallback_for_all_null_column(spark, otherwise):
    df = create_single_column_df(spark, [None], "double")
    assert values(FillMedian(["x"], otherwise).fit(df).transform(df), "x") == [
        otherwise
    ]


@pytest.mark.parametrize(
    ("items", "sql_type", "mode"), [(["b", "a"], "string", "a"), ([10, 9], "int", 9)]
)
def test_fill_mode_breaks_ties_by_smallest_value(spark, items, sql_type, mode):
    df = create_single_column_df(spark, [*items, None, None], sql_type)
    filled_df = FillMode(["x"]).fit(df).transform(df)
    assert values(filled_df, "x") == [*items, mode, mode]
    assert filled_df.dtypes == df.dtypes


@pytest.mark.parametrize("inlined_levels", [128, 0])
def test_fill_group_median_skips_all_null_groups_and_null_keys(
    spark, monkeypatch, inlined_levels
):
    monkeypatch.setattr(level_table, "MAX_INLINED_LEVELS", inlined_levels)
    data = [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 7.0), (None, None)]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(data)], ["id", "place", "x"]
    )
    filled_df = FillGroupMedian("x", "place").fit(df).transform(df)
    assert filled_df.columns == df.columns
    assert values(filled_df, "x") == [1, 2, 1.5, None, 7, None]


def test_flags_nulls_only_in_columns_without_training_nulls(spark):
    train_df = spark.createDataFrame([(0, 1, None)], "id int, full int, patchy int")
    test_df = spark.createDataFrame([(0, 1, None), (1, None, 1)], train_df.schema)
    flagged_df = (
        UnexpectedNullDetector(["full", "patchy"]).fit(train_df).transform(test_df)
    )
    assert values(flagged_df, "new_gap") == [False, True]
