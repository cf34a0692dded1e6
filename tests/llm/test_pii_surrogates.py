"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hmac
import re

import pytest
from pyspark.sql.functions import lit, regexp_replace

from hearthmart.llm.pii_entities import NAMES
from hearthmart.llm.pii_lookalikes import hmac_sha256
from hearthmart.llm.pii_surrogates import assign_surrogates, replace_pii
from tests.helpers import get_executed_plan, rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table

# Each case is (PII kind, preceding text, value, regex the surrogate must match).
PII_CASES = [
    (
        "email",
        "to ",
        "Jo.Doe7@mail.example.com",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@\w{4}\.\w{7}\.com",
    ),
    (
        "email",
        "",
        "jo.doe7@mail.example.com",
        r"[a-z]{2}\.[a-z]{3}\d@\w{4}\.\w{7}\.com",
    ),
    ("email", "<", "иван@пример.рф", r"[а-я]{4}@[а-я]{6}\.рф"),
    ("phone", "+1 ", "(017) 555-0113", r"\(\d{3}\) \d{3}-\d{4}"),
    ("phone", "call ", "017.555.0113", r"\d{3}\.\d{3}\.\d{4}"),
    ("phone", "+49 ", "30 5550 1234", r"\d\d \d{4} \d{4}"),
    ("ipv4", "host ", "192.0.2.17", r"(1\d\d|2[0-4]\d|25[0-5])\.\d\.\d\.\d\d"),
    (
        "ipv6",
        "",
        "2001:db8:0:0:0:ff00:42:8329",
        r"\d{4}:[a-f]{2}\d(:\d){3}:[a-f]{2}[\d:]{10}",
    ),
    ("card", "", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    ("card", "paid ", "4111111111111111", r"4\d{15}"),
    ("ssn", "", "000-12-3456", r"\d{3}-\d\d-\d{4}"),
    ("iban", "", "DE00 1234 5678 9012 3456 78", r"DE\d\d( \d{4}){4} \d\d"),
    ("secret", "AKIA", "MADEUP0FOR0TESTS", r"[A-Z]{6}\d[A-Z]{3}\d[A-Z]{5}"),
    ("secret", "password=", "0123abcd4567ef", r"\d{4}[a-f]{4}\d{4}[a-f]{2}"),
    ("secret", 'auth_token = "', "Not-Real-42", r"[A-Z][a-z]{2}-[A-Z][a-z]{3}-\d\d"),
]
PERSON_NAME_TEXTS = [
    "Anna Quill met Mr. John Quill. QUILL smiled at Anna.",
    "Ольга Петрова и Иван Сидоров",
    "Dr. Quill wrote.",
]
PII_FREE_TEXTS = [
    "Version 2.0. In 1999, 1.2.3.4.5 cost 300.100.2.1 or +5.",
    "The password is long. Quill",
]
TEXTS = (
    [f"{before}{value}, ok" for _, before, value, _ in PII_CASES]
    + PERSON_NAME_TEXTS
    + PII_FREE_TEXTS
)


@pytest.fixture(scope="module")
def replaced(spark):
    return replace_pii(documents(spark, TEXTS), "one key")


@pytest.fixture(scope="module")
def results(replaced) -> dict:
    return dict(zip(TEXTS, replaced.orderBy("doc_id").collect(), strict=True))


@pytest.fixture(scope="module")
def surrogates(results) -> dict[str, str]:
    return {
        value: results[f"{before}{value}, ok"].text[len(before) : -4]
        for _, before, value, _ in PII_CASES
    }


@pytest.mark.parametrize("kind, before, value, form", PII_CASES)
def test_surrogate_preserves_format_and_surrounding_text(
    results, kind, before, value, form
):
    row = results[f"{before}{value}, ok"]
    assert (
        re.fullmatch(f"{re.escape(before)}{form}, ok", row.text)
        and value not in row.text
    )
    assert list(map(tuple, row.spans)) == [(len(before), len(value), kind)]


def test_entity_variants_map_to_same_surrogate(surrogates):
    digits = {
        value: re.sub(r"\D", "", surrogate) for value, surrogate in surrogates.items()
    }
    assert (
        surrogates["Jo.Doe7@mail.example.com"].lower()
        == surrogates["jo.doe7@mail.example.com"]
    )
    assert digits["(017) 555-0113"] == digits["017.555.0113"]
    assert digits["4111 1111 1111 1111"] == digits["4111111111111111"]


def test_check_digits_are_valid(surrogates):
    card = list(map(int, surrogates["4111111111111111"]))
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = surrogates["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_are_consistent_and_preserve_gender_and_script(results):
    english_row, russian_row, surname_row = (
        results[text] for text in PERSON_NAME_TEXTS
    )
    female_name, surname, male_name = re.match(
        r"(\w+) (\w+) met Mr. (\w+)", english_row.text
    ).groups()
    first_sentence = f"{female_name} {surname} met Mr. {male_name} {surname}."
    assert (
        english_row.text
        == f"{first_sentence} {surname.upper()} smiled at {female_name}."
    )
    assert surname_row.text == f"Dr. {surname} wrote."
    assert not {female_name, surname, male_name} & {"Anna", "Quill", "John"}
    assert (
        female_name in NAMES["Latin"].given["female"]
        and male_name in NAMES["Latin"].given["male"]
    )
    assert re.fullmatch(
        r"[А-я]+[ая] [А-я]+[ая] и [А-я]+[^ая] [А-я]+[внй]", russian_row.text
    )
    span_texts = [
        english_row.text[span.start :][: span.length] for span in english_row.spans
    ]
    assert span_texts == [
        female_name,
        surname,
        male_name,
        surname,
        surname.upper(),
        female_name,
    ]


def test_texts_without_pii_are_unchanged(results):
    assert [
        (results[text].text, results[text].n_replaced) for text in PII_FREE_TEXTS
    ] == [(text, 0) for text in PII_FREE_TEXTS]


def test_surrogates_are_determined_by_key(spark, results):
    docs = documents(spark, TEXTS[:1])
    same_key_text, other_key_text = (
        replace_pii(docs, key).first().text for key in ("one key", "another key")
    )
    assert same_key_text == results[TEXTS[0]].text != other_key_text


@pytest.mark.parametrize("key", ["short", "long" * 20])
def test_hmac_sha256_matches_standard_library(spark, key):
    digest = spark.range(1).select(hmac_sha256(key, lit("é"))).first()[0]
    assert digest == hmac.new(key.encode(), "é".encode(), "sha256").hexdigest()


def test_surrogates_are_unique_when_value_space_is_nearly_exhausted(spark):
    originals = [f"{number:02}" for number in range(80)]
    entities_df = table(
        spark, [("phone", entity) for entity in originals], "kind string, entity string"
    )
    assigned = values(assign_surrogates(entities_df, "one key"), "surrogate", "entity")
    assert len(assigned) == len(set(assigned) - set(originals)) == 80


def test_replaces_pii_at_end_of_edge_case_documents(odd_docs, no_docs):
    with_email_df = odd_docs.withColumn(
        "text", regexp_replace("text", r"\.\z", ". a@example.org")
    )
    replaced_df = replace_pii(with_email_df, "one key")
    assert replaced_df.columns == [*odd_docs.columns, "spans", "n_replaced"]
    actual = rows(replaced_df.select("doc_id", "text", "row"))
    suffix = actual[0][1][-14:]
    expected_texts = {
        n: text + suffix if text and text.strip() else text
        for n, text, _, _ in EDGE_CASE_ROWS
    }
    assert actual == [
        (n, expected_texts[n], "mine") for n in (None, 1, 2, 3, 4, 5, 5, 6)
    ]
    assert "example" not in suffix
    assert replace_pii(no_docs, "one key").isEmpty()


def test_executed_plan_has_no_python_udfs(replaced):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(replaced))
