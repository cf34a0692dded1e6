from hearthmart.features.columns import Assemble
from hearthmart.features.indicators import (
    AmountPivotEncoder,
    MultiHotEncoder,
    OneHotEncoder,
    SparseOneHotEncoder,
)
from hearthmart.functions.names import feature_name
from tests.helpers import create_single_column_df, rows, values
from tests.messy_tables import EDGE_CASE_LEVELS


def collect_by_feature(df) -> dict[str, list]:
    sorted_rows = rows(df, "id")
    return {
        feature_name(name): [row[index] for row in sorted_rows]
        for index, name in enumerate(df.columns)
        if "=" in name
    }


def test_one_hot_drops_first_level_and_flags_nulls(spark):
    model = OneHotEncoder(["x"], True, True).fit(
        create_single_column_df(spark, ["b", "a"], "string")
    )
    encoded_df = model.transform(
        create_single_column_df(spark, ["a", "b", None, "unseen"], "string")
    )
    assert collect_by_feature(encoded_df) == {
        "x=b": [0, 1, 0, 0],
        "x=<null>": [0, 0, 1, 0],
    }
    assert "x" not in encoded_df.columns


def test_drop_first_drops_smallest_numeric_level(spark):
    df = create_single_column_df(spark, [120, 20], "int")
    encoded_df = OneHotEncoder(["x"], drop_first=True).fit(df).transform(df)
    assert collect_by_feature(encoded_df) == {"x=120": [1, 0]}


def test_edge_case_levels_stay_distinct_after_parquet_round_trip(spark, tmp_path):
    df = create_single_column_df(spark, list(EDGE_CASE_LEVELS), "string")
    OneHotEncoder(["x"]).fit(df).transform(df).write.parquet(str(tmp_path / "saved"))
    assert collect_by_feature(spark.read.parquet(str(tmp_path / "saved"))) == {
        f"x={level}": [int(other == level) for other in EDGE_CASE_LEVELS]
        for level in EDGE_CASE_LEVELS
    }


def test_assembled_sparse_indicators_match_dense_encoding(spark):
    train_df = create_single_column_df(spark, ["b", "a", None], "string")
    model = SparseOneHotEncoder(["x"], drop_first=True, flag_missing=True).fit(train_df)
    assembler = Assemble.with_indicators(model.transform(train_df), ["id"])
    encoded_df = model.transform(
        create_single_column_df(spark, ["a", "b", None, "unseen"], "string")
    )
    vectors = [
        list(vector) for vector in values(assembler.transform(encoded_df), "features")
    ]
    assert assembler.names == ["id", "x=<null>", "x=b"]
    assert vectors == [[0, 0, 0], [1, 0, 1], [2, 1, 0], [3, 0, 0]]


def test_multi_hot_shares_binary_indicators_across_columns(spark):
    train_df = spark.createDataFrame(
        [(0, "a", "a"), (1, "a", "b")], ["id", "one", "two"]
    )
    test_df = train_df.union(spark.createDataFrame([(2, "b", None)], train_df.schema))
    encoded_df = (
        MultiHotEncoder({"wall": ["one", "two"]}).fit(train_df).transform(test_df)
    )
    assert collect_by_feature(encoded_df) == {"wall=a": [1, 1, 0], "wall=b": [0, 1, 1]}


def test_amount_pivot_sums_amounts_by_type(spark):
    df = spark.createDataFrame(
        [
            (0, "GLQ", 300, "GLQ", 200),
            (1, "GLQ", None, "Rec", 50),
            (2, None, 70, "Rec", 0),
        ],
        "id int, type1 string, area1 int, type2 string, area2 int",
    )
    encoder = AmountPivotEncoder(
        {"cellar": {"type1": "area1", "type2": "area2"}},
        flag_missing=True,
        unknown_amount=-1.0,
    )
    assert collect_by_feature(encoder.fit(df).transform(df)) == {
        "cellar=GLQ": [500, -1, 0],
        "cellar=Rec": [0, 50, 0],
        "cellar=<null>": [0, 0, 70],
    }
