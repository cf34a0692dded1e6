from hearthmart.operators.reshape import (
    sum_aligned_tables,
    melt,
    get_numeric_columns,
    pivot_sum,
    union_with_source_tag,
    get_string_columns,
    explode_with_overall,
)
from tests.helpers import create_single_column_df, rows


def test_selects_columns_by_data_type(spark):
    df = spark.createDataFrame(
        [], "id long, area double, roof string, price decimal(9,2)"
    )
    assert get_numeric_columns(df, exclude=["id"]) == ["area", "price"]
    assert get_string_columns(df) == ["roof"]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    train_df = spark.createDataFrame([(1, 5.0), (1, 5.0)], "id int, price double")
    union_df = union_with_source_tag(
        {"train": train_df, "test": train_df.select("id").distinct()}, "split"
    )
    assert rows(union_df) == [("test", 1, None), ("train", 1, 5.0), ("train", 1, 5.0)]


def test_melt_preserves_nulls_and_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(7, 1, None)], "id int, `1st.floor` int, `it's` double")
    melted_df = melt(df, df.columns[1:], ["id"])
    assert rows(melted_df) == [(7, "1st.floor", 1.0), (7, "it's", None)]


def test_overall_group_includes_each_row_once(spark):
    df = create_single_column_df(spark, ["a", None, "(all)"], "string")
    exploded_df = df.select("id", explode_with_overall("x").alias("x"))
    assert rows(exploded_df) == [(0, "(all)"), (0, "a"), (1, "(all)"), (2, "(all)")]


def test_pivot_distinguishes_missing_rows_from_null_values(spark):
    df = spark.createDataFrame(
        [(1, "a", 2), (1, "a", 3), (1, "b", None), (2, "b", 4)],
        "month int, kind string, n int",
    )
    assert rows(pivot_sum(df, ["month"], "kind", ["a", "b"], "n")) == [
        (1, 5, 0),
        (2, None, 4),
    ]


def test_aligned_sums_treat_values_missing_on_one_side_as_zero(spark):
    left_df = spark.createDataFrame([(1, 1, 2), (2, None, 3)], "id int, a int, b int")
    right_df = spark.createDataFrame([(1, 10, 5), (3, 7, None)], "id int, b int, c int")
    totals_df = sum_aligned_tables([left_df, right_df], ["id"])
    assert rows(totals_df) == [(1, 1, 12, 5), (2, None, 3, None), (3, None, 7, None)]
