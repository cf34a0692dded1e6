import math
import random
import tracemalloc
from bisect import bisect_right
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from hearthmart.llm.learning import Adam
from hearthmart.llm.pseudo_likelihood import (
    MaskedTrainingConfig,
    _build_masked_examples,
    _unpack_windows,
    train_masked_model,
)
from hearthmart.llm.window_network import WindowNetwork
from hearthmart.llm.words import hash_strings
from tests.helpers import rows, values
from tests.llm.corpus import LONG_DOC_WORD_COUNT, documents, generate_text
from tests.llm.gradients import assert_gradients

SMALL_TRAINING_CONFIG = MaskedTrainingConfig(
    network_words=20, listed_words=60, rounds=1, task_examples=200
)


@pytest.fixture
def network() -> WindowNetwork:
    untrained = WindowNetwork.untrained(
        np.arange(30, 0, -1) ** 2, 2, embedding=3, hidden=5, seed=0
    )
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=array.shape) for name, array in untrained.weights.items()
    }
    return WindowNetwork(weights, untrained.class_bounds)


def test_token_probabilities_sum_to_one(network):
    examples = np.array([[30, 4, token, 9, 0] for token in reversed(range(30))])
    assert np.exp(network.log_probabilities(examples)).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(network):
    batch = np.random.default_rng(1).integers(30, size=(50, 5))
    gradients = network.gradients(batch)
    assert_gradients(
        network.weights, gradients, lambda: -network.log_probabilities(batch).mean()
    )


def test_gradients_match_finite_differences_with_even_embedding_size():
    untrained = WindowNetwork.untrained(
        np.arange(30, 0, -1), 2, embedding=4, hidden=5, seed=0
    )
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(size=array.shape) for name, array in untrained.weights.items()
    }
    model = WindowNetwork(weights, untrained.class_bounds)
    batch = rng.integers(30, size=(50, 5))
    assert_gradients(
        weights, model.gradients(batch), lambda: -model.log_probabilities(batch).mean()
    )


def test_later_training_batches_reuse_large_buffers(monkeypatch):
    model = WindowNetwork.untrained(np.ones(900), 2, embedding=16, hidden=24, seed=0)
    examples = np.random.default_rng(3).integers(900, size=(170_000, 5))
    transient_bytes = []

    def record_memory_usage(*_) -> None:
        current, peak = tracemalloc.get_traced_memory()
        transient_bytes.append(peak - current)
        tracemalloc.reset_peak()

    monkeypatch.setattr(Adam, "step", record_memory_usage)
    tracemalloc.start()
    try:
        model.train(examples, rate=0.01)
    finally:
        tracemalloc.stop()
    batch_input_bytes = 8_192 * 4 * 16 * 4
    assert transient_bytes[-2] < batch_input_bytes


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark):
    def generate_word_runs(seed: int) -> list[str]:
        starts = random.Random(seed).choices(range(20), k=10)
        return [f"w{(start + step) % 20}" for start in starts for step in range(8)]

    config = MaskedTrainingConfig(rounds=2, rate=0.02, task_examples=6_000)
    model = train_masked_model(
        documents(spark, [" ".join(generate_word_runs(n)) for n in range(300)]), config
    )
    held_out_df = documents(
        spark,
        [" ".join(generate_word_runs(-1)), " ".join(reversed(generate_word_runs(-1)))],
    )
    forward_perplexity, reversed_perplexity = values(
        model.score(held_out_df), "pseudo_perplexity", "doc_id"
    )
    assert forward_perplexity < 2 < 20 < reversed_perplexity


def test_order_of_less_frequent_words_affects_perplexity(spark):
    def generate_word_runs(seed: int) -> list[str]:
        starts = random.Random(seed).choices(range(20), k=10)
        return [f"w{(start + step) % 20}" for start in starts for step in range(8)]

    texts = [" ".join(["the", "of"] * 10 + generate_word_runs(n)) for n in range(2_000)]
    model = train_masked_model(
        documents(spark, texts), MaskedTrainingConfig(network_words=2, rate=0.02)
    )
    held_out_df = documents(
        spark,
        [" ".join(generate_word_runs(-1)), " ".join(reversed(generate_word_runs(-1)))],
    )
    forward_perplexity, reversed_perplexity = values(
        model.score(held_out_df), "pseudo_perplexity", "doc_id"
    )
    assert forward_perplexity < 2 < 20 < reversed_perplexity


def test_word_class_count_grows_with_corpus_size(spark):
    corpora = [
        documents(spark, [generate_text(seed) for seed in range(size)])
        for size in (10, 160)
    ]
    small_count, large_count = (
        len(train_masked_model(docs, SMALL_TRAINING_CONFIG).word_list.cuts)
        for docs in corpora
    )
    assert large_count > 3 * small_count > 0


def test_training_examples_cover_every_word_of_short_and_long_texts(spark):
    lengths = [1, 2, 10] * 40 + [4_200]
    texts = [
        " ".join(f"w{n}.{i}" for i in range(length)) for n, length in enumerate(lengths)
    ]
    config = MaskedTrainingConfig(network_words=sum(lengths))
    docs = documents(spark, ["", *texts]).select("text")
    vocabulary = train_masked_model(docs, replace(config, epochs=0)).word_list
    packed = (
        _build_masked_examples(docs, vocabulary, config)
        .toArrow()["examples"]
        .combine_chunks()
    )
    examples = _unpack_windows(packed, vocabulary.token_type, 5).tolist()

    ranks = dict(zip(vocabulary.hashes, vocabulary.ranks.tolist(), strict=True))
    expected = []
    for text in texts:
        token_ids = [
            ranks[word_hash]
            for word_hash in hash_strings(pa.array(text.split())).view(np.int64)
        ]
        padding = [len(vocabulary.token_counts)] * 2
        expected += sliding_window_view(padding + token_ids + padding, 5).tolist()
    assert sorted(examples) == sorted(expected)


def test_training_updates_every_word_embedding(spark):
    # Each word has one neighbour, and its embedding is updated only if that neighbour is masked.
    docs = documents(spark, [f"left{n} right{n}" for n in range(100)])
    configs = [MaskedTrainingConfig(epochs=epochs, rounds=1) for epochs in (0, 2)]
    before, after = (
        train_masked_model(docs, config).network.weights["embedding"]
        for config in configs
    )
    assert (np.abs(after - before)[:200].max(axis=1) > 1e-5).sum() == 200


def test_scores_match_word_by_word_computation(spark):
    texts = [generate_text(seed) for seed in range(30)]
    model = train_masked_model(documents(spark, texts), SMALL_TRAINING_CONFIG)
    word_counts = Counter(word for text in texts for word in text.split())

    def hash_word(word: str) -> int:
        return int(hash_strings(pa.array([word])).view(np.int64)[0])

    top_words = sorted(
        word_counts, key=lambda word: (-word_counts[word], hash_word(word))
    )[:20]
    boundaries = model.word_list.cuts.tolist()

    def get_token_id(word: str) -> int:
        encoded = word.encode()
        key = (
            int.from_bytes(encoded[-1:] + encoded[:5].ljust(5, b"\0")) * 2**14
            + hash_word(word) % 2**14
        )
        return (
            top_words.index(word)
            if word in top_words
            else 20 + bisect_right(boundaries, key)
        )

    token_counts = Counter(map(get_token_id, word_counts.elements()))
    padding = [21 + len(boundaries)] * 2

    def score_text(text: str) -> float:
        words = text.split()
        token_ids = [*padding, *map(get_token_id, words), *padding]
        return sum(
            model.network.log_probabilities(np.array([token_ids[i : i + 5]]))[0]
            + math.log(
                max(word_counts[word], 1) / max(token_counts[get_token_id(word)], 1)
            )
            for i, word in enumerate(words)
        )

    eval_texts = [*texts[:5], "unheard th words"]
    actual = values(
        model.score(documents(spark, eval_texts)), "log_likelihood", "doc_id"
    )
    assert actual == pytest.approx(list(map(score_text, eval_texts)), rel=1e-6)
    full_vocabulary_config = replace(SMALL_TRAINING_CONFIG, listed_words=9_999)
    retrained = train_masked_model(
        documents(spark, texts).repartition(7), full_vocabulary_config
    )
    np.testing.assert_array_equal(retrained.network.flat(), model.network.flat())


def test_edge_case_documents_get_expected_scores(odd_docs):
    model = train_masked_model(odd_docs, MaskedTrainingConfig(rounds=1))
    scores = rows(model.score(odd_docs))
    assert scores[1:4] == [(doc_id, 0, 0.0, None) for doc_id in (1, 2, 3)]
    assert [row[1] for row in scores] == [
        120,
        0,
        0,
        0,
        LONG_DOC_WORD_COUNT,
        120,
        120,
        120,
    ]
    assert [row[2] for row in scores[5:]] == pytest.approx([scores[5][2]] * 3)


def test_model_trained_on_empty_corpus_has_perplexity_one(spark, no_docs):
    model = train_masked_model(no_docs)
    assert model.score(no_docs).isEmpty()
    assert rows(model.score(documents(spark, ["two words"]))) == [(0, 2, 0.0, 1.0)]
