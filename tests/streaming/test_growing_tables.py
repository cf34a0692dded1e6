"""A job resumed after new input rows arrive produces the same result as a fresh run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthmart.plans.retail import ingestion, ingestion_sql
from hearthmart.sources.schemas import ORDER_RETURNS_LAYOUT
from hearthmart.streaming import houses, houses_sql, orders, orders_sql
from hearthmart.streaming.sinks import append_rows
from hearthmart.streaming.sources import backfill_stream
from tests.helpers import assert_same_rows, run_sql
from tests.messy_tables import TABLES, write_tables


def copy_tables_with_override(
    source_dir: str, target_dir: Path, table_name: str, sql: str
) -> str:
    tables = {
        table: run_sql(sql if table == table_name else f"FROM {table}", source_dir)
        for table in TABLES
    }
    return write_tables(target_dir, tables)


@pytest.mark.parametrize(
    "job, table, column, statements",
    [
        (orders.stream_monthly_quantity, "order_lines", "row_id", orders_sql),
        (orders.stream_returned_lines, "order_lines", "row_id", orders_sql),
        (orders.stream_repeat_returners, "order_returns", "order_id", orders_sql),
        (houses.stream_feature_drift, "house_test", "house_id", houses_sql),
        (houses.stream_price_scoring, "house_test", "house_id", None),
    ],
)
def test_resumed_stream_ingests_new_files(
    spark, small_dir, tmp_path, job, table, column, statements
):
    bucket_sql = f"FROM {table} WHERE hash({column}) % 2 = "
    data_dir = copy_tables_with_override(
        small_dir, tmp_path / "data", table, f"{bucket_sql} 0"
    )
    job(spark, data_dir, str(tmp_path / "out"))
    pq.write_table(
        run_sql(f"{bucket_sql} 1", small_dir),
        f"{data_dir}/{table}.parquet/late.parquet",
    )
    sql = statements and getattr(statements, f"{job.__name__.upper()}_SQL")
    expected = run_sql(sql, small_dir) if sql else job(spark, small_dir)
    assert_same_rows(job(spark, data_dir, str(tmp_path / "out")), expected)


def test_backfill_accepts_added_rows_but_raises_on_deleted_rows(
    spark, small_dir, tmp_path
):
    returns = run_sql("FROM order_returns", small_dir)
    path = str(tmp_path / "returns.parquet")

    def run_stream(num_rows: int):
        pq.write_table(returns[:num_rows], path)
        stream_df = backfill_stream(
            spark.read.parquet(path), f"{tmp_path}/in", ORDER_RETURNS_LAYOUT, 1
        )
        return append_rows(stream_df, f"{tmp_path}/out")

    for num_rows in (4, 9, 9):
        assert_same_rows(run_stream(num_rows), returns[:num_rows])
    with pytest.raises(ValueError, match="have changed"):
        run_stream(8)


def test_late_file_for_merged_delivery_is_ingested(spark, small_dir, tmp_path):
    early_sql = "FROM order_csv WHERE line_no % 2 = 1"
    late_sql = """SELECT * REPLACE ('late_' || file_name AS file_name)
        FROM order_csv WHERE line_no = 1 OR line_no % 2 = 0"""
    data_dir = copy_tables_with_override(
        small_dir, tmp_path / "data", "order_csv", f"{early_sql} AND delivery_no < 3"
    )
    ingestion.upsert_order_deliveries(spark, data_dir, str(tmp_path / "out"))
    late_lines = run_sql(f"FROM ({late_sql}) WHERE delivery_no = 1", small_dir)
    pq.write_table(late_lines, f"{data_dir}/order_csv.parquet/late.parquet")
    resumed_df = ingestion.upsert_order_deliveries(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(
        resumed_df, run_sql(ingestion_sql.UPSERT_ORDER_DELIVERIES_SQL, data_dir)
    )


@pytest.mark.parametrize(
    "job", [ingestion.load_order_files, ingestion.upsert_order_deliveries]
)
def test_unexpected_header_warns_or_raises_in_strict_mode(
    spark, small_dir, tmp_path, job
):
    bad_header_sql = """SELECT * REPLACE (replace(line_text, 'Profit', 'Sales') AS line_text)
        FROM order_csv WHERE delivery_no = 1"""
    data_dir = copy_tables_with_override(
        small_dir, tmp_path, "order_csv", bad_header_sql
    )
    with pytest.raises(ValueError, match="Unexpected header"):
        job(spark, data_dir, strict=True)
    with pytest.warns(UserWarning, match="Unexpected header"):
        job(spark, data_dir)
