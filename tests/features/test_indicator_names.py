from hearthmart.features.indicators import SparseOneHotEncoder
from tests.helpers import get_executed_plan, settings


def test_baselines_span_arrow_batches_and_transform_avoids_higher_order_functions(
    spark,
):
    rows = [
        ("é", None, 10),
        (None, None, 2),
        ("b", None, None),
        ("B", None, 2),
        ("c", None, 3),
    ]
    df = spark.createDataFrame(rows, "text string, gaps string, number int")
    encoder = SparseOneHotEncoder(df.columns, drop_first=True)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        model = encoder.fit(df)
    assert model.baselines == {"text": "B", "gaps": None, "number": "2"}
    assert encoder.fit(df.limit(0)).baselines == dict.fromkeys(df.columns)
    assert SparseOneHotEncoder(["number"], drop_first=True).fit(df).baselines == {
        "number": "2"
    }
    encoded_df = model.transform(df)
    expected = [["number=10", "text=é"], [], ["text=b"], [], ["number=3", "text=c"]]
    assert [row.indicators for row in encoded_df.collect()] == expected
    assert "lambdafunction" not in get_executed_plan(encoded_df)
