import numpy as np
import pandas as pd
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from hearthmart.operators.ordering import (
    add_row_number,
    add_running_total,
    sample_rows,
    slice_positions,
    top_rows,
)
from tests.helpers import frame, rows, settings, values


def test_running_total_matches_a_cumulative_sum(spark, any_layout):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "key": rng.permutation(500),
            "group": rng.choice(
                np.array(["hot", "a", "b", None]), 500, p=[0.7, 0.1, 0.1, 0.1]
            ),
            "weight": rng.integers(0, 4, 500),
        }
    ).sort_values("key", ascending=False)
    groups = pdf.groupby("group", dropna=False).weight
    expected = pdf.assign(
        before=groups.cumsum() - pdf.weight, total=groups.transform("sum")
    )
    df = spark.createDataFrame(pdf)

    totals_df = add_running_total(df, [desc("key")], col("weight"), ["group"])

    pd.testing.assert_frame_equal(
        frame(totals_df, "key"),
        expected.sort_values("key", ignore_index=True),
        check_like=True,
    )


def test_row_numbering_distributes_a_large_group_across_tasks(spark, like_a_cluster):
    df = spark.range(20_000).withColumn("group", lit("everything"))
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = add_row_number(df, ["id"], ["group"]).withColumn(
            "task", spark_partition_id()
        )
        result = frame(numbered_df, "id")
    assert result.position.tolist() == list(range(20_000))
    assert result.task.value_counts().max() < 20_000 / 5


def test_row_numbering_adds_offset_and_group_size_without_column_collisions(
    spark, any_layout
):
    df = spark.createDataFrame(
        [(2**40, "a"), (5, "a"), (-1, "b")], "before long, total string"
    )
    numbered_df = add_row_number(df, ["before"], ["total"], start=10, size="size")
    result = rows(numbered_df.select("before", "position", "size"))
    assert result == [(-1, 10, 1), (5, 10, 2), (2**40, 11, 2)]


def test_row_numbering_handles_empty_input(spark, any_layout):
    assert add_row_number(spark.range(9).where("id < 0"), ["id"]).collect() == []


def test_slices_are_half_open(spark):
    numbered_df = add_row_number(spark.range(0, 50, 10), ["id"])
    assert values(slice_positions(numbered_df, 1, 3), "id") == [10, 20]
    assert values(slice_positions(numbered_df, 3), "id") == [30, 40]


def test_top_rows_are_ranked(spark):
    assert rows(top_rows(spark.range(100), [desc("id")], 2), "place") == [
        (99, 1),
        (98, 2),
    ]


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(1_000)
    sample = values(sample_rows(df, "id", 10, seed=3), "id")
    assert len(set(sample)) == 10
    assert values(sample_rows(df.repartition(7), "id", 10, seed=3), "id") == sample
    assert values(sample_rows(df, "id", 10, seed=4), "id") != sample
    assert sample_rows(spark.range(4), "id", 10, seed=3).count() == 4
