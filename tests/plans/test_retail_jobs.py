"""Tests for random, approximate and fitted retail jobs, plus other jobs' outputs and options."""

import numpy as np
import pandas as pd
import pytest

from hearthmart.plans.retail import ingestion, returns, sales
from hearthmart.plans.retail.ingestion_sql import UPSERT_ORDER_DELIVERIES_SQL
from hearthmart.plans.retail.lines_sql import LINES_CTE
from hearthmart.plans.retail.returns_sql import RETURNS_REPORT_SQL
from tests.brute_force import assign_consecutive_folds, l1_optimality_gap
from tests.helpers import assert_same_rows, get_executed_plan, frame, run_sql
from tests.messy_tables import write_tables


@pytest.fixture(scope="module")
def lines(messy_dir) -> pd.DataFrame:
    return run_sql(
        f"WITH {LINES_CTE} FROM lines ORDER BY row_id", messy_dir
    ).to_pandas()


def write_derived_tables(source_dir: str, target_dir, **queries: str) -> str:
    """Write the source order lines and the results of ``queries`` to a new data directory."""
    queries["order_lines"] = "FROM order_lines"
    return write_tables(
        target_dir, {name: run_sql(sql, source_dir) for name, sql in queries.items()}
    )


@pytest.mark.job(ingestion.load_order_files, "messy_dir")
def test_loaded_records_are_stored_or_quarantined(run):
    records = run.frame("status")
    stored = run.table("order_lines")
    quarantined = run.table("order_lines_quarantine")
    assert sorted(stored.row_id) == sorted(records.row_id.dropna())
    assert sorted(quarantined.raw_line) == sorted(records.raw_line.dropna())
    headers = run.report("order_lines_headers")
    assert headers.header_ok.all() and sorted(headers.file_name) == sorted(
        set(records.file_name)
    )


def test_delivery_upsert_is_incremental_and_idempotent(spark, messy_dir, tmp_path):
    two_deliveries_sql = "FROM order_csv WHERE delivery_no IN (2, 6)"
    subset_dir = write_derived_tables(
        messy_dir, tmp_path / "some", order_csv=two_deliveries_sql
    )
    expected = run_sql(UPSERT_ORDER_DELIVERIES_SQL, messy_dir)
    ingestion.upsert_order_deliveries(spark, subset_dir, str(tmp_path / "table"))
    for _ in range(2):
        merged_df = ingestion.upsert_order_deliveries(
            spark, messy_dir, str(tmp_path / "table")
        )
        assert_same_rows(merged_df, expected)


@pytest.mark.job(ingestion.clean_order_lines, "messy_dir")
def test_unparseable_values_are_counted_or_raise_in_strict_mode(
    run, spark, messy_dir, lines
):
    counts = run.report("unreadable_values").set_index("column_name").unreadable
    assert (
        counts["ship_date"] == (lines.ship_date.notna() & lines.shipped_on.isna()).sum()
    )
    assert "product_name" in run.table("order_lines")
    with pytest.raises(Exception, match="Unreadable"):
        ingestion.clean_order_lines(spark, messy_dir, strict=True)


def test_returns_report_handles_empty_returns_table(spark, messy_dir, tmp_path):
    data_dir = write_derived_tables(
        messy_dir, tmp_path, order_returns="FROM order_returns LIMIT 0"
    )
    assert_same_rows(
        returns.returns_report(spark, data_dir), run_sql(RETURNS_REPORT_SQL, data_dir)
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, messy_dir):
    seasonal_plan = get_executed_plan(sales.seasonal_inventory_report(spark, messy_dir))
    assert (
        "struct<order_date:string,ship_date:string,category:string,quantity:int>"
        in seasonal_plan
    )
    losses_plan = get_executed_plan(sales.losses_by_year(spark, messy_dir))
    assert "StringContains(profit_amount,-)" in losses_plan


@pytest.mark.job(sales.approx_order_quartiles, "messy_dir")
def test_approx_quartiles_are_within_rank_tolerance(run, lines):
    actual = run.frame("measure")
    assert len(actual) == 3 * (lines.sub_category.nunique() + 1)
    for row in actual.itertuples():
        group_mask = (lines.sub_category == row.sub_category) | (
            row.sub_category == "(all)"
        )
        values = lines[row.measure][group_mask].dropna().astype(float)
        assert row.value_count == len(values)
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (values < estimate).sum() - 1 <= quantile * len(values)
            assert (values <= estimate).sum() + 1 >= quantile * len(values)


@pytest.mark.job(sales.approx_distinct_levels, "messy_dir")
def test_approx_distinct_counts_are_within_tolerance(run, lines):
    actual = run.frame("column_name")
    assert actual.value_count.tolist() == lines[actual.column_name].count().tolist()
    np.testing.assert_allclose(
        actual.levels, lines[actual.column_name].nunique(), rtol=0.03
    )
