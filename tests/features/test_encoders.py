import pytest
from pyspark.sql.functions import col, get, lit

from hearthmart.features.encoders import (
    AlphabeticalEncoder,
    FirstSeenEncoder,
    FrequencyIndexEncoder,
    FrequencyRankEncoder,
    LevelCodes,
    OrdinalEncoder,
)
from tests.helpers import get_executed_plan, create_single_column_df, rows, values
from tests.messy_tables import EDGE_CASE_LEVELS


def codes(spark, encoder, train_values, test_values=None, sql_type="string") -> list:
    model = encoder.fit(create_single_column_df(spark, train_values, sql_type))
    return values(
        model.transform(
            create_single_column_df(spark, test_values or train_values, sql_type)
        ),
        "x",
    )


def test_ordinal_encoder_encodes_unmapped_values_as_zero(spark):
    df = create_single_column_df(spark, ["Ex", "TA", "ex", None], "string")
    assert values(OrdinalEncoder(["x"], {"Ex": 5, "TA": 3}).transform(df), "x") == [
        5,
        3,
        0,
        0,
    ]


def test_frequency_rank_encodes_null_and_unseen_categories_as_zero(spark, any_layout):
    actual = codes(
        spark, FrequencyRankEncoder(["x"]), [*"aaabbc", None], [*"abcz", None]
    )
    assert actual == [3, 2, 1, 0, 0]


def test_frequency_rank_gives_smaller_value_higher_rank_on_tie(spark):
    assert codes(spark, FrequencyRankEncoder(["x"]), list("bacc")) == [1, 2, 3, 3]


@pytest.mark.parametrize(("as_text", "expected"), [(False, [2, 1]), (True, [1, 2])])
def test_frequency_rank_breaks_ties_numerically_unless_as_text(
    spark, as_text, expected
):
    assert (
        codes(spark, FrequencyRankEncoder(["x"], as_text), [20, 120], sql_type="int")
        == expected
    )


def test_frequency_rank_returns_zeros_when_fitted_on_all_null_column(spark):
    assert codes(spark, FrequencyRankEncoder(["x"]), [None], ["new", None]) == [0, 0]


def test_alphabetical_encoder_sorts_numbers_lexicographically(spark):
    actual = codes(spark, AlphabeticalEncoder(["x"]), [1, 2, 10, None], sql_type="int")
    assert actual == [0, 2, 1, None]


def test_encodes_in_first_seen_and_frequency_order(spark):
    categories = ["b", "a", None, "a", "c"]
    assert codes(spark, FirstSeenEncoder(["x"], key="id"), categories) == [
        0,
        1,
        -1,
        1,
        2,
    ]
    assert codes(spark, FrequencyIndexEncoder(["x"]), categories) == [1, 0, None, 0, 2]


def test_inlines_low_cardinality_joins_high_cardinality_and_round_trips(
    spark, tmp_path
):
    df = spark.range(600).select(
        "id",
        get(lit(list(EDGE_CASE_LEVELS)), (col("id") % 9).cast("int")).alias("few"),
        (col("id") % 400).cast("string").alias("many"),
    )
    model = FrequencyRankEncoder(["few", "many"]).fit(df)
    encoded_df = model.transform(df)
    assert encoded_df.columns == df.columns
    assert set(values(encoded_df, "many")) == set(range(1, 401))
    assert list(model.table.inlined) == ["few"]
    assert "Join" in get_executed_plan(encoded_df)
    model.save(str(tmp_path / "codes"))
    assert rows(LevelCodes.load(str(tmp_path / "codes")).decode(encoded_df)) == rows(df)
