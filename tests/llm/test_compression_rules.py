import base64
import random
import re
from collections import Counter

import zstandard

from hearthmart.llm.compression_rules import CompressionRules, apply_rules, learn_bands
from hearthmart.llm.words import WORD_PATTERN
from tests.helpers import rows, values
from tests.llm.corpus import LONG_DOC_WORD_COUNT, documents, generate_text


def count_plainly(text: str) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def generate_random_base64(seed: int, num_lines: int) -> str:
    return base64.encodebytes(random.Random(seed).randbytes(57 * num_lines)).decode()


def test_counts_and_ratios_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é😀 ", "\n", "a\n", "\r\n", " ", "<#> ", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    actual = apply_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row[4:9] for row in actual] == list(map(count_plainly, texts))
    expected_ratios = [
        len(zstandard.compress(text.encode(), 3)) / len(text.encode()) for text in texts
    ]
    assert [row.ratio for row in actual] == expected_ratios


def test_low_quality_texts_are_rejected_with_expected_reason(spark):
    listing = " ".join(f"catalogue-entry-number-{number:06}" for number in range(300))
    reason_by_text = {
        generate_text(1, 50): None,
        generate_text(2, 3_000): None,
        generate_text(3, 49): "few_words",
        "buy it now " * 40: "repeated_words",
        listing: "repetitive",
        generate_random_base64(1, 80): "incompressible",
        listing + generate_random_base64(2, 120): "odd_chunks",
    }
    flagged_df = apply_rules(documents(spark, list(reason_by_text)))
    expected = [(reason, reason is None) for reason in reason_by_text.values()]
    assert [
        row[1:] for row in rows(flagged_df.select("doc_id", "reason", "kept"))
    ] == expected


def test_bands_can_be_learned_from_trusted_texts(spark):
    bands = learn_bands(
        documents(
            spark, [generate_random_base64(n, 13 * (1 + n % 8)) for n in range(40)]
        )
    )
    test_df = documents(spark, [generate_random_base64(99, 80), generate_text(1)])
    flagged_df = apply_rules(test_df, CompressionRules(bands))
    assert values(flagged_df, "kept", "doc_id") == [True, False]


def test_narrow_bands_keep_prose_longer_than_any_trusted_text(spark):
    trusted_df = documents(
        spark, [generate_text(seed, 100 + 10 * seed) for seed in range(150)]
    )
    rules = CompressionRules(learn_bands(trusted_df, margin=0.02))
    assert (
        apply_rules(documents(spark, [generate_text(999, 20_000)]), rules).first().kept
    )


def test_learn_bands_falls_back_to_defaults_with_too_few_texts(spark, no_docs):
    for trusted_df in (no_docs, documents(spark, [generate_text(1)] * 30)):
        assert learn_bands(trusted_df) == list(CompressionRules().bands)


def test_apply_rules_handles_edge_case_and_empty_input(odd_docs, no_docs):
    actual = rows(
        apply_rules(odd_docs).select("doc_id", "n_words", "base_failed", "kept")
    )
    blank_rows = [(doc_id, 0, True, False) for doc_id in (1, 2, 3)]
    valid_rows = [(doc_id, 120, False, True) for doc_id in (None, 5, 5, 6)]
    assert actual == [
        valid_rows[0],
        *blank_rows,
        (4, LONG_DOC_WORD_COUNT, False, True),
        *valid_rows[1:],
    ]
    assert apply_rules(no_docs).isEmpty()
