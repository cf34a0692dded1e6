"""Test reports on small hand-written datasets against manually calculated results."""

import pyarrow as pa
import pytest

from hearthmart.plans.houses import audits, encodings, exploration
from hearthmart.plans.retail import returns
from tests.helpers import run_sql
from tests.messy_tables import write_tables

COLUMNS = {
    "house_train": {
        "house_id": [1, 2, 3, 4, 5],
        "sale_price": [100.0, 200.0, 300.0, 400.0, 500.0],
        "neighborhood": ["Hill", "Hill", "Dale", "Dale", "Hill"],
        "overall_qual": [2, 4, 6, 8, 10],
        "lot_frontage": [60, 80, None, None, 90],
        "pool_area": [0, 0, 0, 10, 30],
        "exterior1": ["Brick", "Brick", "Brick", None, "Brick"],
        "exterior2": ["Brick", "brick", "Brick", None, "Brick"],
        "bsmt_fin_sf1": [0, 0, 75, 0, 0],
        "bsmt_unf_sf": [100, 100, 25, 100, 0],
        "total_bsmt_sf": [100, 100, 100, 100, 0],
    },
    "house_test": {
        "house_id": [6, 7],
        "neighborhood": ["Hill", "Moor"],
        "lot_frontage": [100, 40],
    },
    "order_lines": {
        "row_id": [1, 2, 3, 4, 5],
        "order_id": ["a", "a", "b", "c", "a"],
        "region_name": ["West", "West", "West", "East", None],
    },
    "order_returns": {
        "order_id": ["a", "a", "c", "z"],
        "returned": ["Yes", "Yes", "No", "Yes"],
    },
}


@pytest.fixture(scope="module")
def worked_dir(small_dir, tmp_path_factory):
    tables = {
        name: pa.Table.from_pylist(
            pa.table(columns).to_pylist(),
            run_sql(f"FROM {name} LIMIT 0", small_dir).schema,
        )
        for name, columns in COLUMNS.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def index_by_key(run, num_key_cols: int) -> dict[tuple, tuple]:
    """Return a job's result rows keyed by their first ``num_key_cols`` columns."""
    rows = [tuple(row.values()) for row in run.result.to_pylist()]
    return {row[:num_key_cols]: row[num_key_cols:] for row in rows}


@pytest.mark.job(audits.house_profile_report, "worked_dir")
def test_profile_counts_nulls_and_breaks_mode_ties_by_smallest_value(run):
    profile = {key: values[:-1] for key, values in index_by_key(run, 2).items()}
    assert len(profile) == 2 * 79
    assert profile["train", "lot_frontage"] == ("numeric", 5, 2, 3, None, 60, 60, 90)
    assert profile["test", "neighborhood"] == (
        "category",
        2,
        0,
        2,
        "Hill",
        None,
        None,
        None,
    )
    assert profile["test", "ms_sub_class"] == (
        "category",
        2,
        2,
        0,
        None,
        None,
        None,
        None,
    )


@pytest.mark.job(audits.odd_house_audit, "worked_dir")
def test_audit_lists_houses_with_any_anomaly(run):
    assert index_by_key(run, 2) == {
        ("train", 2): ("Brick", "brick", True, False, 0),
        ("train", 3): ("Brick", "Brick", False, True, 0.75),
        ("train", 4): (None, None, True, False, 0),
        ("train", 5): ("Brick", "Brick", False, False, None),
        ("test", 6): (None, None, True, False, None),
        ("test", 7): (None, None, True, False, None),
    }


@pytest.mark.job(audits.most_missing_features, "worked_dir", top=3)
def test_features_with_equal_null_counts_are_sorted_by_name(run):
    missing = run.frame("place")
    assert missing.feature.tolist() == ["alley", "bedroom_abv_gr", "bldg_type"]
    assert missing.null_count.tolist() == [7, 7, 7]


@pytest.mark.job(audits.basement_finish_summary, "worked_dir")
def test_finished_ratio_is_null_without_basement(run):
    assert index_by_key(run, 1) == {
        ("train",): (5, 1, 1, 0, 0, 0.1875),
        ("test",): (2, 0, 2, 0, None, None),
    }


@pytest.mark.job(exploration.basement_area_by_finish, "worked_dir")
def test_area_with_null_finish_type_counts_as_other(run):
    areas = run.frame("neighborhood").set_index("neighborhood")
    assert areas.other[["Dale", "Hill"]].tolist() == [75, 0]
    assert areas.glq.isna().all()


@pytest.mark.job(exploration.price_boxes_by_number, "worked_dir")
def test_box_plot_stats_are_grouped_by_rating(run):
    box_stats = run.frame("place")
    assert set(box_stats.feature) == {"overall_qual"}
    assert box_stats.level.tolist() == ["2", "4", "6", "8", "10"]
    assert box_stats["median"].tolist() == [100, 200, 300, 400, 500]


@pytest.mark.job(exploration.price_boxes_by_optional_part, "worked_dir")
def test_box_plot_stats_group_null_fence_as_absent(run):
    box_stats = run.frame("feature").query("feature == 'fence'")
    assert box_stats[["level", "houses", "median"]].values.tolist() == [
        ["(absent)", 5, 300]
    ]


@pytest.mark.job(exploration.neighborhood_summary, "worked_dir")
def test_frontage_uses_both_splits_and_quality_uses_train_only(run):
    assert index_by_key(run, 1) == {
        ("Hill",): (3, 1, 4, 85, 4, 0),
        ("Dale",): (2, 0, 0, None, 7, 1),
        ("Moor",): (0, 1, 1, 40, None, None),
    }


@pytest.mark.job(exploration.price_trend_lines, "worked_dir")
def test_in_range_trend_lines_exclude_zeros(run):
    trend_lines = index_by_key(run, 2)
    assert len(trend_lines) == 35 + 12
    assert trend_lines["overall_qual", "all"] == pytest.approx((5, 50, 0, 1), abs=1e-9)
    assert trend_lines["pool_area", "in_range"] == pytest.approx((2, 5, 350, 1))
    assert trend_lines["total_bsmt_sf", "in_range"] == (4, None, None, None)


@pytest.mark.job(encodings.fold_safe_rank_codes, "worked_dir")
def test_rank_encoding_is_computed_out_of_fold(run):
    encoded = run.frame("house_id").query("feature == 'neighborhood'")
    # Holding out a Hill house ties the counts, so Dale ranks first by name;
    # holding out a Dale house ranks Hill first.
    assert encoded.code.tolist() == [1, 1, 1, 1, 1, 2, 0]


@pytest.mark.job(returns.return_rates, "worked_dir")
def test_rates_ignore_duplicate_denied_and_unmatched_returns(run):
    assert index_by_key(run, 2) == {
        ("region_name", "West"): (3, 2, 2, 1, 2 / 3, 0.5, 1),
        ("region_name", "East"): (1, 0, 1, 0, 0, 0, 2),
    }
