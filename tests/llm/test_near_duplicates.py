import random
import re
from itertools import combinations

import numpy as np
import pytest

from hearthmart.llm import hyperminhash
from hearthmart.llm.components import connected_components
from hearthmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hearthmart.llm.words import WORD_PATTERN
from tests.helpers import rows
from tests.llm.corpus import documents, table, words


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def deduplicate_by_brute_force(texts: list[str], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str) -> set[tuple]:
        tokens = re.findall(WORD_PATTERN, text.encode().lower().decode())
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
            if tokens
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = label_connected_components(len(shingle_sets), edges)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)

    def replace_random_tokens(tokens: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    variants = [
        replace_random_tokens(words(1, 150), rng.randint(0, 8)) for _ in range(90)
    ]
    chain = [words(2, 400)[start : start + 100] for start in range(0, 300, 6)]
    boilerplate = [words(3, 60) + words(seed, 20) for seed in range(10, 70)]
    numbers = list(map(str, range(100)))
    borderline = [numbers[:23], numbers[:19], numbers[50:73], numbers[50:68]]
    short_texts = [
        "A b",
        "a\n B",
        "a b c",
        "É b",
        "é b",
        "",
        " ",
        "a a a a a a",
        "a a a a a",
    ]
    all_texts = [
        " ".join(tokens) for tokens in variants + chain + boilerplate + borderline
    ] + short_texts
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(4, block_shingles=12_000)]
)
def test_groups_match_brute_force_comparison(spark, texts, likeness):
    groups_df = group_near_duplicates(documents(spark, texts), likeness)
    assert rows(groups_df) == deduplicate_by_brute_force(texts, likeness.shingle_words)


def test_edge_case_documents_get_expected_groups(odd_docs):
    actual = rows(group_near_duplicates(odd_docs).drop("n_shingles"))
    representatives = [(doc_id, doc_id, True) for doc_id in (None, 1, 2, 3, 4, 5)]
    assert actual == [*representatives, (6, 5, False)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df.select("doc_id", "Kept")) == [
        (n, "mine") for n in (None, 1, 2, 3, 4, 5)
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert group_near_duplicates(no_docs).isEmpty()


def test_connected_components_of_shuffled_chain_and_random_graph(spark):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = list(zip(chain, chain[1:])) + [
        rng.sample(range(40, 120), 2) for _ in range(50)
    ]
    edges_df = table(
        spark, [sorted(edge, reverse=True) for edge in edges], "high long, low long"
    )
    expected = [
        pair
        for pair in enumerate(label_connected_components(120, edges))
        if pair[0] != pair[1]
    ]
    assert rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("union", [10, 300, 20_000])
def test_jaccard_estimate_and_band_match_rate_reflect_true_similarity(union):
    rng = np.random.default_rng(union)
    estimates, band_match_rates = [], []
    for _ in range(200):
        hashes = rng.integers(-(2**63), 2**63, union)
        left = hashes[union // 10 :]
        right = hashes[: -union // 10]
        sketches = hyperminhash.sketch([left, right])
        sizes = np.array([len(right)])
        estimate, _ = hyperminhash.estimate_jaccard(
            sketches[0], len(left), sketches[1:], sizes
        )
        estimates.append(estimate)
        band_match_rates.append(np.equal(*hyperminhash.band_keys(sketches, 5)).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.mean(band_match_rates) == pytest.approx(0.8**5, abs=0.02)
    assert min(band_match_rates) > 0


def test_expected_collisions_match_observed_for_unrelated_sets():
    rng = np.random.default_rng(3)
    sketches = hyperminhash.sketch(list(rng.integers(-(2**63), 2**63, (400, 3_000))))
    collisions = [(left == right).sum() for left, right in combinations(sketches, 2)]
    expected = hyperminhash.expected_collisions(3_000, np.array([3_000]))[0]
    assert np.mean(collisions) == pytest.approx(expected, rel=0.1)
