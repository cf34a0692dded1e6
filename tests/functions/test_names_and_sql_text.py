import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hearthmart.functions.names import feature_name, level_columns
from hearthmart.functions.sql_text import column, literal
from tests.messy_tables import EDGE_CASE_LEVELS

LEVELS = st.lists(st.text("aAbB%41.<>=nul éÉ") | st.text(), unique=True)


@given(LEVELS)
def test_level_columns_are_unique_ignoring_case(levels):
    names = level_columns("roof", [*levels, None]).values()
    assert len({name.lower() for name in names}) == len(levels) + 1


@given(LEVELS)
def test_feature_name_decodes_level_from_column_name(levels):
    for level, name in level_columns("roof", levels).items():
        assert feature_name(name) == f"roof={level}"
        assert not set(name) & set('.`," ')


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        *EDGE_CASE_LEVELS,
        "line\nbreak\x00",
        -3,
        2**40,
        1e-300,
        -0.1,
        float("-inf"),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_literal_supports_arrays_and_maps(spark):
    row = (
        spark.range(1)
        .selectExpr(literal(np.array([0.5, -2.0])), literal({"a'": 1}))
        .first()
    )
    assert list(row) == [[0.5, -2.0], {"a'": 1}]


def test_column_resolves_names_with_special_characters(spark):
    names = ["Order.ID", "1st floor", "tick`mark"]
    df = spark.createDataFrame([(1, 2, 3)], names)
    assert list(df.select(*map(column, names)).first()) == [1, 2, 3]
