from hearthmart.features.level_table import MAX_INLINED_LEVELS, LevelTable
from tests.helpers import rows


def test_level_table_is_computed_once_when_reused(spark):
    num_rows = 2 * MAX_INLINED_LEVELS
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    entries_df = spark.range(num_rows).selectExpr(
        "if(id < 2, 'few', 'many') AS feature",
        "string(id) AS level",
        "id * 10 AS value",
    )
    lookup = LevelTable.of(
        entries_df.mapInArrow(count_rows, entries_df.schema), ["few", "many"]
    )
    df = spark.createDataFrame([("1", "7")], "few string, many string")
    assert rows(lookup.apply(df, lambda name, value: {name: value})) == [(10, 70)]
    assert (list(lookup.inlined), list(lookup.joined)) == (["few"], ["many"])
    assert lookup.rows().count() == rows_computed.value == num_rows
