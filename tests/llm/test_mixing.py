import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from hearthmart.llm.mixing import (
    Mixture,
    closest_subset_sum,
    fit_budget,
    mix_sources,
    plan_mix,
)
from hearthmart.llm.words import word_count
from tests.helpers import rows
from tests.llm.corpus import LONG_DOC_WORD_COUNT, table


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_closest_subset_sum_matches_brute_force(count_by_length, budget):
    lengths = np.array(list(count_by_length), int)
    counts = np.array(list(count_by_length.values()), int)
    selected_counts = closest_subset_sum(
        lengths, counts, budget, np.random.default_rng(0)
    )
    totals = [
        np.dot(choice, lengths) for choice in product(*[range(n + 1) for n in counts])
    ]
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5_001)
    counts = np.full(5_000, 1_000_000)
    budget = int(lengths @ counts) // 3 + 7
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert selected_counts == pytest.approx(counts / 3, rel=1e-3)


@pytest.fixture(scope="module")
def sized(spark):
    """Sources of 1,000, 6,000, 1,500 and 5,000 tokens. Most documents in "a" have the same length."""
    rng = random.Random(0)
    data = []
    for source, remaining in {"B": 1_000, "a": 6_000, "é": 1_500, None: 5_000}.items():
        while remaining:
            num_tokens = min(
                remaining,
                7 if source == "a" and remaining > 500 else rng.randint(1, 60),
            )
            data.append((len(data), source, num_tokens))
            remaining -= num_tokens
    return table(spark, data, "doc_id long, source string, tokens int")


def collect_totals_by_source(plan_df) -> dict:
    totals = (
        plan_df.groupBy("source", "target").agg(expr("sum(size * copies)")).collect()
    )
    return {source: (round(target, 6), total) for source, target, total in totals}


def test_redistributes_excess_budget_from_capped_sources_and_meets_targets(sized):
    mixture = Mixture((3, 1, 2), budget=1.5, max_passes=2)
    plan_df = plan_mix(sized, col("tokens"), mixture)
    assert collect_totals_by_source(plan_df) == {
        "B": (2_000, 2_000),
        "a": (5_250, 5_250),
        "é": (3_000, 3_000),
        None: (10_000, 10_000),
    }
    mixed_df = mix_sources(sized.repartition(5), col("tokens"), mixture)
    planned_copies = {row.doc_id: row.copies for row in plan_df.collect() if row.copies}
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert max(planned_copies.values()) == 2


def test_plan_mix_accepts_weights_table_and_sampling_depends_on_seed(spark, sized):
    weights_df = table(
        spark, [("a", 1.0), (None, 2.0), ("gone", 5.0)], "source string, weight double"
    )
    plans = [
        plan_mix(sized, col("tokens"), Mixture(weights_df, 0.2, seed=seed))
        for seed in (1, 2)
    ]
    expected = {"B": (0, 0), "a": (900, 900), "é": (0, 0), None: (1_800, 1_800)}
    assert (
        collect_totals_by_source(plans[0])
        == collect_totals_by_source(plans[1])
        == expected
    )
    assert rows(plans[0]) != rows(plans[1])


def test_mix_sources_keeps_edge_case_documents_unless_blank(odd_docs):
    mixed_df = mix_sources(
        odd_docs, word_count(), Mixture((1,), budget=9, max_passes=2)
    )
    assert mixed_df.columns == odd_docs.columns
    selected_counts = Counter(
        map(tuple, mixed_df.select("doc_id", word_count()).collect())
    )
    assert selected_counts == {
        (4, LONG_DOC_WORD_COUNT): 2,
        (5, 120): 4,
        (6, 120): 2,
        (None, 120): 2,
    }


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mix(no_docs, word_count(), Mixture((1,))).isEmpty()
