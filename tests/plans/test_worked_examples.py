"""Test jobs on small hand-written datasets against manually calculated results."""

import pyarrow as pa
import pytest

from hearthmart.plans.houses import encodings
from tests.helpers import run_sql
from tests.messy_tables import write_tables

ROWS = {
    "house_train": [
        {
            "house_id": 1,
            "sale_price": 1.0,
            "exterior1": "CemntBd",
            "exterior2": "CmentBd",
            "bsmt_fin_type1": "GLQ",
            "bsmt_fin_sf1": 300,
            "bsmt_fin_type2": "Unf",
            "bsmt_unf_sf": 120,
            "bsmt_full_bath": 1,
            "bsmt_half_bath": 1,
            "street": "Pave",
        },
        {"house_id": 2, "sale_price": 2.0, "street": "Grvl"},
        {"house_id": 3, "sale_price": 3.0, "street": "Pave"},
    ],
    "house_test": [{"house_id": 4}],
    "order_lines": [
        {
            "row_id": 1,
            "order_id": "a",
            "product_id": "p",
            "order_date": "1/2/14",
            "segment": "x",
        },
        {
            "row_id": 2,
            "order_id": "b",
            "product_id": "p",
            "order_date": "1/2/14",
            "segment": "y",
        },
        {
            "row_id": 3,
            "order_id": "c",
            "product_id": "p",
            "order_date": "1/3/14",
            "segment": "y",
        },
        {"row_id": 4, "order_id": "a", "product_id": "p", "order_date": "TBD"},
    ],
    "order_returns": [
        {"order_id": "a", "returned": "Yes"},
        {"order_id": "b", "returned": "No"},
    ],
}


@pytest.fixture(scope="module")
def worked_dir(small_dir, tmp_path_factory):
    tables = {
        name: pa.Table.from_pylist(
            rows, run_sql(f"FROM {name} LIMIT 0", small_dir).schema
        )
        for name, rows in ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.job(encodings.first_seen_codes, "worked_dir")
def test_categories_are_encoded_in_first_seen_order(run):
    codes = run.frame("house_id").groupby("feature").code.apply(list)
    assert (codes["street"], codes["exterior1"]) == ([0, 1, 0], [0, -1, -1])
