from hearthmart.operators.drift import (
    Coverage,
    drift_columns,
    flag_rows_with_nulls,
    find_unmatched_levels,
)
from hearthmart.operators.joins import measured
from tests.helpers import rows, values


def test_drift_excludes_columns_with_baseline_nulls(spark):
    schema = "id int, a int, b string, c int"
    baseline_df = spark.createDataFrame([(0, 1, "NA", None)], schema)
    incoming_df = spark.createDataFrame(
        [(0, None, None, None), (1, 0, "", None)], schema
    )
    drifted_columns = drift_columns(baseline_df, incoming_df, ["c", "b", "a"])
    assert drifted_columns == ["a", "b"]
    assert values(
        flag_rows_with_nulls(incoming_df, drifted_columns), "gap_columns"
    ) == [["a", "b"], []]
    assert values(flag_rows_with_nulls(incoming_df, []), "affected") == [False, False]


def test_unmatched_levels_are_case_sensitive(spark):
    df = spark.createDataFrame(
        [("Oak", "oak"), ("Ash", "oak"), (None, "Ash")], ["one", "two"]
    )
    unmatched_df = find_unmatched_levels(df, {"wood": ["one", "two"]})
    assert rows(unmatched_df) == [("wood", "Oak", "one", 1), ("wood", "oak", "two", 2)]


def test_all_null_baseline_column_covers_no_values(spark):
    schema = "size int, blank int, roof string"
    baseline_df = spark.createDataFrame([(1, None, "flat"), (5, None, "tiled")], schema)
    incoming_df = spark.createDataFrame(
        [(5, 0, "Flat"), (6, None, None), (None, 1, "flat")], schema
    )
    counts_df = Coverage.of(baseline_df, ["size", "blank"], ["roof"]).compare(
        incoming_df
    )
    assert rows(counts_df) == [
        ("blank", 3, 1, 2, False),
        ("roof", 3, 1, 1, True),
        ("size", 3, 1, 1, True),
    ]
