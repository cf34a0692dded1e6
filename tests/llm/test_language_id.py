import numpy as np
import pytest

from hearthmart.llm.byte_network import ByteNetwork
from hearthmart.llm.language_id import LanguageTrainingConfig, train_language_classifier
from tests.helpers import rows, values
from tests.llm.corpus import SYLLABLES, documents, generate_text, table
from tests.llm.gradients import assert_gradients

TRAINING_CONFIG = LanguageTrainingConfig(max_excerpts=90, steps=150)


@pytest.fixture(scope="module")
def labelled(spark):
    """Class-imbalanced training data, including some rows that are unusable for training."""
    languages = ["north"] * 300 + ["south"] * 20 + ["east"] * 10
    valid_rows = [
        (n, generate_text(n, 80, lang), lang, "web") for n, lang in enumerate(languages)
    ]
    invalid_rows = [
        (None, None, "void", None),
        (1, "12 34", "digits", None),
        (2, "abc", None, None),
    ]
    return table(spark, valid_rows + invalid_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_classifier(labelled, TRAINING_CONFIG)


def test_predicts_language_for_unseen_texts_of_varying_length(spark, model):
    cases = [
        (lang, num_words)
        for lang in SYLLABLES
        for num_words in (5, 20, 400)
        for _ in range(10)
    ]
    texts = [
        generate_text(1_000 + n, num_words, lang).upper()
        for n, (lang, num_words) in enumerate(cases)
    ]
    predictions_df = model.predict(documents(spark, texts))
    assert model.languages == ["east", "north", "south"]
    assert values(predictions_df, "lang_pred", "doc_id") == [lang for lang, _ in cases]


def test_prediction_aggregates_over_full_text(spark, model):
    text = generate_text(1, 500, "north") + generate_text(2, 1_500, "south")
    prediction = model.predict(documents(spark, [text])).first()
    assert prediction.lang_pred == "south" and 0.65 < prediction.score < 0.85


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_classifier(labelled.repartition(5), TRAINING_CONFIG)
    np.testing.assert_array_equal(
        retrained.network.weights["output"], model.network.weights["output"]
    )


def test_predict_handles_edge_case_documents(spark, model, odd_docs):
    predictions = rows(model.predict(odd_docs).select("doc_id", "lang_pred"))
    assert [lang for _, lang in predictions] == ["south", *["und"] * 3, *["north"] * 4]
    assert model.predict(documents(spark, ["12 + 3 😀"])).first()[-2:] == ("und", 0.0)


def test_model_trained_on_empty_input_predicts_undetermined(no_docs, odd_docs):
    model = train_language_classifier(no_docs)
    assert rows(model.predict(odd_docs).select("lang_pred", "score").distinct()) == [
        ("und", 0.0)
    ]
    assert model.predict(no_docs).isEmpty()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteNetwork.untrained(3, (1, 3), filters=4, embedding=5, random=rng)
    network = ByteNetwork(
        {name: w.astype(float) for name, w in untrained.weights.items()}, untrained.mask
    )
    batch = rng.integers(256, size=(6, 20)), rng.integers(3, size=6)
    gradients = network.loss_and_gradients(*batch)[1]
    assert_gradients(
        network.weights, gradients, lambda: network.loss_and_gradients(*batch)[0]
    )
