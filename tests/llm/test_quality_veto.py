import pytest

from hearthmart.llm.quality_classifier import CoTrainingConfig, co_train
from hearthmart.llm.quality_veto import train_veto_model
from hearthmart.sources.tables import read_table
from tests.helpers import frame, rows
from tests.llm.corpus import generate_text, table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Made-up words that stand in for toxic language.
TOXIC_WORDS = ["Blorg!", "zuzzock,", "KVUMP", "гжык", "fizzwub."]


def text(doc_id: int) -> str:
    toxic_words = (
        [TOXIC_WORDS[(doc_id + offset) % 5] for offset in range(3)]
        if doc_id % 6 == 0
        else []
    )
    return " ".join([generate_text(doc_id, 60 + doc_id), *toxic_words])


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [(n, text(n), "north", "web") for n in range(600)])


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(0, 1, 1), (1, 1, None), (None, 1, 1), (5_000, 1, 1)]
    return table(
        spark, [(n, 1, int(n % 6 == 0)) for n in range(300)] + edge_cases, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return co_train(docs, labels, CoTrainingConfig(max_labelled=250))


def test_rejects_high_quality_text_ending_in_toxic_words(docs, model):
    assert rows(model.keep(docs).select("doc_id")) == [
        (n,) for n in range(600) if n % 6
    ]


def test_veto_can_be_disabled(docs, labels):
    assert co_train(docs, labels, CoTrainingConfig(veto=None)).keep(docs).count() == 600


def test_edge_case_documents_are_not_vetoed(model, odd_docs):
    assert rows(model.keep(odd_docs).select("doc_id")) == [
        (n,) for n in (None, 4, 5, 5, 6)
    ]


def test_too_few_examples_return_no_veto_model(spark, odd_docs, no_docs):
    labels = table(spark, [(1, 1, 1), (2, 1, 1), (4, 1, 0), (5, 1, 1)], LABELS_SCHEMA)
    assert train_veto_model(odd_docs, labels, "toxic", 100) is None
    assert train_veto_model(no_docs, labels, "toxic", 100) is None


def test_veto_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter("doc_id % 4 > 0"), CoTrainingConfig(rounds=0))
    scores = frame(
        model.score(docs).join(labels.filter("doc_id % 4 = 0"), "doc_id"), "doc_id"
    )
    vetoed = scores.veto_score >= 0.5
    assert vetoed[scores.toxic == 1].mean() >= 0.5
    assert vetoed[scores.toxic == 0].mean() <= 0.02
