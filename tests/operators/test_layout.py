from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthmart.operators.layout import aggregate_in_bounded_tasks


@pytest.mark.parametrize(("rows", "largest"), [(400, 2), (2_400, 2), (1_000, 600)])
def test_keys_per_task_are_bounded_regardless_of_table_size(spark, rows, largest):
    key_expr = f"if(id < {largest}, 0, id DIV 2) AS key"
    size_expr = f"if(id < {largest}, {largest}, 2) AS n"
    df = spark.range(rows).selectExpr("id", key_expr, size_expr)
    sums_df = aggregate_in_bounded_tasks(
        df,
        lambda part_df: part_df.groupBy("key").sum("id"),
        "key",
        "n",
        rows,
        largest,
        task_rows=200,
    )
    result = sums_df.withColumn("task", spark_partition_id()).collect()
    pair_sums = [(key, 4 * key + 1) for key in range(largest // 2, rows // 2)]
    assert sorted(row[:2] for row in result) == [(0, sum(range(largest))), *pair_sums]
    assert max(Counter(row.task for row in result).values()) < 140
