"""Streams restarted between or during micro-batches match the result of an uninterrupted run."""

from datetime import date
from decimal import Decimal

import pytest

from hearthmart.operators.drift import Coverage
from hearthmart.sources.schemas import (
    ORDER_LINES_LAYOUT,
    ORDER_RETURNS_LAYOUT,
    HOUSE_TEST_LAYOUT,
)
from hearthmart.sources.tables import create_df_from_tuples
from hearthmart.streaming.houses import update_feature_drift
from hearthmart.streaming.orders import (
    update_monthly_quantity,
    update_repeat_returners,
    append_returned_lines,
)
from hearthmart.streaming.sinks import UpsertTable
from hearthmart.streaming.sources import read_file_stream
from tests.helpers import rows, settings


class LandingFolder:
    """A landing directory that feeds a file stream with the given layout."""

    def __init__(self, spark, folder, layout):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._layout = layout
        self.stream = read_file_stream(spark, self._folder, layout)

    def table(self, *records: dict):
        row_values = [
            [record.get(name) for name in self._layout.columns] for record in records
        ]
        return create_df_from_tuples(self._spark, row_values, self._layout.schema)

    def deliver(self, *records: dict) -> None:
        self.table(*records).write.mode("append").parquet(self._folder)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def lines(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "lines", ORDER_LINES_LAYOUT)


@pytest.fixture
def returns(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "returns", ORDER_RETURNS_LAYOUT)


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a runner that fails a stream after its next batch write, before checkpointing."""
    original_put = UpsertTable.put

    def put_then_fail(*args):
        original_put(*args)
        raise ConnectionError("stopped on purpose")

    def run_with_failure(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(UpsertTable, "put", put_then_fail)
            run_stream()

    return run_with_failure


def make_order_line(order_date: str, quantity: int | None) -> dict:
    return {"order_date": order_date, "category": "Devices", "quantity": quantity}


def report(order_id: str, returned: str = "Yes") -> dict:
    return {"order_id": order_id, "returned": returned}


def test_late_lines_are_counted_once_in_their_order_month(
    lines, tmp_path, stop_after_write
):
    def run_stream():
        return rows(update_monthly_quantity(lines.stream, str(tmp_path)))

    assert run_stream() == []
    lines.deliver(
        make_order_line("1/5/12", 2),
        make_order_line("12/1/15", None),
        make_order_line("TBD", 9),
    )
    assert run_stream() == [(201201, "Devices", 1, 2), (201512, "Devices", 1, 0)]
    lines.deliver(make_order_line("2012-01-31", 3))
    stop_after_write(run_stream)
    assert run_stream() == [(201201, "Devices", 2, 5), (201512, "Devices", 1, 0)]


def test_returns_join_lines_once_regardless_of_arrival_order(lines, returns, tmp_path):
    def run_stream():
        return rows(append_returned_lines(lines.stream, returns.stream, str(tmp_path)))

    def make_line(row_id, order_id):
        return {
            "row_id": row_id,
            "order_id": order_id,
            "profit_amount": "$3",
            **make_order_line("1/2/14", 1),
        }

    lines.deliver(make_line(1, "early"), make_line(2, "kept"))
    returns.deliver(report("late"), report("kept", "No"), report("unknown"))
    assert run_stream() == []
    lines.deliver(make_line(3, "late"))
    returns.deliver(report("early"), report("early"), report("late"))
    common_values = (None, None, date(2014, 1, 2), Decimal(3))
    assert (
        run_stream()
        == run_stream()
        == [(1, "early", *common_values), (3, "late", *common_values)]
    )


def test_duplicate_returns_are_counted_once(lines, returns, tmp_path, stop_after_write):
    purchases = [
        ("a", "ann"),
        *[("b", "ann")] * 5,
        ("c", "bob"),
        ("c", None),
        ("c", None),
    ]
    orders_df = lines.table(
        *[{"order_id": order, "customer_id": customer} for order, customer in purchases]
    )

    def run_stream():
        return rows(update_repeat_returners(returns.stream, orders_df, str(tmp_path)))

    returns.deliver(report("b"), report("b"), report("c"))
    assert run_stream() == [("ann", 5, 1, False)]
    returns.deliver(report("b"), report("a"))
    stop_after_write(run_stream)
    assert run_stream() == [("ann", 6, 2, True)]


def test_drift_counts_are_idempotent_on_batch_replay(spark, tmp_path, stop_after_write):
    houses = LandingFolder(spark, tmp_path / "houses", HOUSE_TEST_LAYOUT)
    baseline_df = houses.table(
        {"lot_area": 10, "street": "Sealed"}, {"lot_area": 20, "street": "Sealed"}
    )
    coverage = Coverage.of(baseline_df, ["lot_area"], ["street"])

    def run_stream():
        return rows(update_feature_drift(houses.stream, coverage, str(tmp_path)))

    houses.deliver({"lot_area": 21, "street": "Sealed"})
    assert run_stream() == [("lot_area", 1, 0, 1, False), ("street", 1, 0, 0, False)]
    houses.deliver({"street": "Gravel"})
    stop_after_write(run_stream)
    assert run_stream() == [("lot_area", 2, 1, 1, True), ("street", 2, 0, 1, False)]
