import numpy as np
import pytest

from hearthmart.llm.learning import fit_logistic, sigmoid
from hearthmart.llm.quality_classifier import CoTrainingConfig, co_train
from tests.helpers import frame, rows
from tests.llm.corpus import generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def is_high_quality(doc_id):
    return doc_id % 3 > 0


@pytest.fixture(scope="module")
def docs(spark):
    """Corpus with one spam source: spam is uppercase for low IDs and symbol-heavy at the start otherwise."""

    def build_text(doc_id: int) -> str:
        text = generate_text(doc_id, 60 + doc_id % 200)
        if is_high_quality(doc_id):
            return text
        return text.upper() if doc_id < 300 else text.replace(" ", " #% ", 25)

    records = [
        (n, build_text(n), "north", "news" if is_high_quality(n) else "spam")
        for n in range(900)
    ]
    return table(spark, records)


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(1, 1), (2, None), (None, 0), (5_000, 0)]
    return table(
        spark,
        [(n, int(is_high_quality(n))) for n in range(300)] + edge_cases,
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return co_train(docs, labels, CoTrainingConfig(rounds=2, per_round=90))


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(
    docs, labels, model
):
    unlabelled_df = docs.filter("doc_id >= 300")
    baseline_scores = frame(
        co_train(docs, labels, CoTrainingConfig(rounds=0)).score(unlabelled_df),
        "doc_id",
    )
    co_trained_scores = frame(model.score(unlabelled_df), "doc_id")
    high_quality = is_high_quality(co_trained_scores.doc_id)
    assert (baseline_scores.content_score[~high_quality] < 0.5).mean() < 0.1
    assert (co_trained_scores.content_score[~high_quality] < 0.5).mean() > 2 / 3
    assert (co_trained_scores.kept == high_quality).all()
    assert (
        model.pseudo_labels[0]["content"] >= 90
        and model.pseudo_labels[0]["metadata"] > 0
    )


def test_scores_do_not_depend_on_partitioning(docs, labels):
    config = CoTrainingConfig(max_labelled=150, rounds=1, per_round=30)
    expected_df, actual_df = (
        co_train(docs.repartition(n), labels, config).score(docs) for n in (1, 4)
    )
    assert rows(expected_df.select("doc_id", "score")) == rows(
        actual_df.select("doc_id", "score")
    )


def test_scores_all_edge_case_documents_and_rejects_blank_ones(model, odd_docs):
    scores = rows(model.score(odd_docs).select("doc_id", "score"))
    assert [doc_id for doc_id, score in scores if 0 < score < 1] == [None, 4, 5, 5, 6]
    assert [doc_id for doc_id, score in scores if score == 0] == [1, 2, 3]
    assert scores[5] == scores[6]


def test_single_class_training_keeps_all_non_blank_documents(spark, odd_docs):
    filtered_df = co_train(
        odd_docs, table(spark, [(4, 1), (5, 1), (1, 0)], LABELS_SCHEMA)
    ).keep(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert rows(filtered_df.select("doc_id", "score")) == [
        (n, "mine") for n in (None, 4, 5, 5, 6)
    ]


def test_empty_input_returns_no_scores(no_docs, labels):
    assert co_train(no_docs, labels).score(no_docs).isEmpty()


def test_logistic_fit_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 2))
    probabilities = sigmoid(features @ [2.0, -1.0] + 0.5)
    coefficients, intercept = fit_logistic(features, probabilities, np.ones(500), 1e-6)
    assert [*coefficients, intercept] == pytest.approx([2.0, -1.0, 0.5], abs=1e-3)
