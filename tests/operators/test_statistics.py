from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from hearthmart.operators.correlation import pairwise_correlations, fit_trend_lines
from hearthmart.operators.distributions import (
    box_summary,
    estimate_kernel_density,
    histograms,
    mean_with_confidence_interval,
    normality_test,
    qq_table,
)
from hearthmart.operators.profile import describe, estimate_cardinality, skew_profile
from tests.brute_force import kolmogorov_smirnov
from tests.helpers import frame, create_single_column_df, rows


def test_describe_includes_all_null_columns(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "x int, blank int")
    assert rows(describe(df, ["x", "blank"])) == [
        ("blank", 0, *[None] * 7),
        ("x", 2, 2.0, pytest.approx(2**0.5), 1.0, 1.5, 2.0, 2.5, 3.0),
    ]


def test_skewness_uses_population_formula_and_is_null_for_constant_column(spark):
    df = create_single_column_df(spark, [1, 2, 3, 10] * 25, "int").withColumn(
        "flat", lit(0.1)
    )
    settings = {"strict": (0.75, 0.15), "lax": (2.0, 0.2)}
    profile_df = skew_profile(df.repartition(7), ["x", "flat"], settings)
    profile = frame(profile_df, "feature", "setting")
    assert profile.skew_before[:2].isna().all()
    assert profile.skew_before[2:].tolist() == pytest.approx([1.018234] * 2)
    assert profile.corrected.tolist() == [False, False, False, True]
    assert profile.skew_after[3] < profile.skew_after[2] == profile.skew_before[2]


def test_cardinality_estimates_ignore_duplicates_and_count_empty_strings(spark):
    df = spark.range(30_000).selectExpr("id", "'' AS blank", "string(NULL) AS missing")
    estimates = rows(estimate_cardinality(df, df.columns))
    estimates_with_duplicates = rows(
        estimate_cardinality(df.union(df).repartition(5), df.columns)
    )
    assert estimates == [
        ("blank", 30_000, 1),
        ("id", 30_000, pytest.approx(30_000, rel=0.03)),
        ("missing", 0, 0),
    ]
    assert [row[2] for row in estimates_with_duplicates] == [
        row[2] for row in estimates
    ]


def test_histogram_edges(spark):
    data = [(0, 3, -1), (5, 3, -2), (10, 3, None)]
    df = spark.createDataFrame(data, ["x", "flat", "negative"])
    result = frame(
        histograms(df, dict.fromkeys(df.columns, 2)), "feature", "scale", "bin"
    )
    grouped_bins = result.groupby(["feature", "scale"])
    assert grouped_bins["rows"].apply(list).to_dict() == {
        ("flat", "log"): [0, 3],
        ("flat", "raw"): [0, 3],
        ("negative", "raw"): [1, 1],
        ("x", "log"): [1, 2],
        ("x", "raw"): [1, 2],
    }
    assert grouped_bins.get_group(("flat", "raw")).lower_edge.tolist() == [2.5, 3.0]


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark, any_layout):
    df = create_single_column_df(spark, [-2, 2, 3, 4, 7], "int").withColumn(
        "group", lit("g")
    )
    assert rows(box_summary(df, "x", ["group"])) == [("g", 5, 2, 3, 4, 2, 7, 1)]


def test_confidence_interval_requires_two_values(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 1), (3, 3)], "group int, x int")
    assert rows(mean_with_confidence_interval(df, "x", ["group"], z=2)) == [
        (1, 0, None, None, None),
        (2, 1, 5, None, None),
        (3, 2, 2, 0, 4),
    ]


def test_kernel_density_integrates_to_one_and_requires_two_distinct_values(spark):
    density_df = estimate_kernel_density(
        create_single_column_df(spark, [1.0, 2.0, 2.0, 7.0], "double"), "x"
    )
    points = frame(density_df, "point")
    assert np.trapezoid(points.density, points.x) == pytest.approx(1, abs=0.002)
    degenerate_df = estimate_kernel_density(
        create_single_column_df(spark, [2.0, 2.0], "double"), "x"
    )
    assert degenerate_df.collect() == []
    assert degenerate_df.dtypes == density_df.dtypes


def test_normality_test_handles_ties(spark, any_layout):
    sample = np.random.default_rng(2).normal(0.1, 1.3, 400).round(1)
    results = rows(
        normality_test(create_single_column_df(spark, sample.tolist(), "double"), "x")
    )
    standardized = (sample - sample.mean()) / sample.std()
    for (_, count, *result), observations in zip(
        results, [sample, standardized], strict=True
    ):
        assert count == 400
        assert result == pytest.approx(kolmogorov_smirnov(observations))


def test_normality_test_accepts_custom_normal_distribution(spark):
    df = create_single_column_df(spark, [1.0, 3.0, 9.0], "double")
    raw, _ = rows(normality_test(df, "x", against=NormalDist(4, 2)))
    assert raw[2:] == pytest.approx(kolmogorov_smirnov(np.array([-1.5, -0.5, 2.5])))


def test_constant_values_cannot_be_standardized(spark):
    raw, standardized = rows(
        normality_test(create_single_column_df(spark, [0.0] * 3, "double"), "x")
    )
    assert raw[:3] == ("raw", 3, pytest.approx(0.5))
    assert standardized == ("standardized", 3, None, None)


def test_qq_table_is_empty_for_all_null_column(spark):
    assert (
        qq_table(create_single_column_df(spark, [None], "double"), "x").collect() == []
    )


def test_correlations_use_pairwise_complete_observations(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)) + [0, 1e8, 0], columns=["a", "b", "c"])
    pdf["c"] += pdf.a
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_beside_a"] = np.where(pdf.a.notna(), 0.1, rng.normal(size=200))
    pdf["blank"] = np.nan
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(3)

    result = frame(pairwise_correlations(df, df.columns), "column_a", "column_b")

    sorted_pdf = pdf.sort_index(axis=1)
    non_null = sorted_pdf.notna().astype(int)
    assert (
        result.pair_count.tolist()
        == (non_null.T @ non_null).to_numpy().ravel().tolist()
    )
    expected = (sorted_pdf - sorted_pdf.median()).corr().to_numpy().ravel()
    np.testing.assert_allclose(result.correlation, expected, atol=1e-9)


def test_trend_lines_handle_degenerate_groups(spark):
    points = [("flat x", 2, 1), ("flat x", 2, 5), ("flat y", 1, 4), ("flat y", 3, 4)]
    points += [("line", 0, 1), ("line", 2, 5), ("line", 9, None), ("none", None, 1)]
    df = spark.createDataFrame(points, "group string, x int, y int")
    assert rows(fit_trend_lines(df, "x", "y", ["group"])) == [
        ("flat x", 2, None, None, None),
        ("flat y", 2, 0, 4, None),
        ("line", 2, 2, 1, 1),
        ("none", 0, None, None, None),
    ]
