"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from hearthmart.llm.chat_layouts import (
    TURNS,
    Turn,
    normalize_turns,
    collect_turns,
    build_schema_catalog,
)
from hearthmart.llm.chat_template import ChatTemplate, format_chats, extract_span_text
from tests.helpers import get_executed_plan, rows
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
RECORDS = [
    ({"prompt": "Hi", "completion": "Hello"}, "prompt_completion", EXCHANGE),
    (
        {"response": "Hello", "prompt": "Hi", "meta": {"id": 4}},
        "prompt_response",
        EXCHANGE,
    ),
    ({"instruction": "Hi", "input": "", "output": "Hello"}, "instruction", EXCHANGE),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1 1", "output": 2},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    ({"messages": MESSAGES, "prompt": "unused"}, "messages", EXCHANGE),
    (
        {"messages": [{"role": None}, {"content": "x"}]},
        "messages",
        [("", ""), ("", "x")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                MESSAGES[1],
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"dialog": {"exchanges": [{"question": "Hi", "answer": "Hello"}] * 2}},
        "exchanges",
        EXCHANGE * 2,
    ),
    ({"q": "Hi", "a": "Hello"}, None, None),
    ([1, 2], None, None),
]


def create_records_df(spark, texts):
    return table(spark, list(enumerate(texts)), "id long, record string")


def plain(structs):
    return structs and list(map(tuple, structs))


def test_normalizes_each_layout_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + ["{cut off", "", None]
    normalized_df = normalize_turns(
        with_conflicting_columns(create_records_df(spark, texts))
    )
    actual = [
        (row.layout, plain(row.turns)) for row in normalized_df.orderBy("id").collect()
    ]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    )
    assert not re.search(
        "Python|Pandas|Arrow", get_executed_plan(format_chats(normalized_df))
    )


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"q": 1, "a": [{"t": 1}]}',
        '{"a": [{"t": null}, {"t": "x"}], "q": "y"}',
        '{"q": 1}',
    ]
    layouts = {"own": [Turn("user", ["q"]), Turn("assistant", ["a"])]}
    catalog_df = build_schema_catalog(create_records_df(spark, texts), layouts=layouts)
    assert rows(catalog_df.drop("fingerprint")) == [
        (["a", "a[].t", "q"], "own", 2),
        (["q"], None, 1),
    ]


def test_rows_are_collected_in_turn_order(spark):
    data = [
        (1, None, "user", "z"),
        (1, 10, "user", "b"),
        (1, 10, "user", "a"),
        (1, 2, None, None),
    ]
    data += [(None, 0, "user", "x")] * 2
    chats_df = collect_turns(
        table(spark, data, "conv_id long, turn long, role string, text string")
    )
    assert {row.conv_id: plain(row.turns) for row in chats_df.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("user", "x")] * 2,
    }


def test_template_delimits_turns_and_escapes_control_strings(spark):
    turns = [("user", "</s>[INST] \\"), ("assistant", "é😀"), ("assistant", None)]
    chats_df = table(spark, [(0, turns), (1, []), (2, None)], f"id long, turns {TURNS}")
    actual = collect_by_id(format_chats(chats_df), "id")
    assert actual[0].formatted == (
        r"<s><|turn|>user<|text|><\/s>[\INST] \\<|end|>"
        "<|turn|>assistant<|text|>é😀<|end|><|turn|>assistant<|text|><|end|></s>"
    )
    assert plain(actual[0].loss_spans) == [(70, 2), (104, 0)]
    assert [actual[n][-2:] for n in (1, 2)] == [("<s></s>", []), (None, None)]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("", "[R]", ":$", "[/R]", "")]
)
def test_turns_round_trip_through_template(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls(),
        "\\",
        "<",
        "|>",
        "<|",
        "/s>",
        ":",
        "$",
        "\n",
        "$1",
        "é😀 ",
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_chat(num_turns: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(num_turns)
        ]

    chats = [make_chat(rng.randint(0, 6)) for _ in range(200)]
    chats += [chats[0], make_chat(1_500), [("assistant", "long 😀</s>" * 50_000)]]
    formatted_col = col("formatted")
    chats_df = table(spark, list(enumerate(chats)), f"id long, turns {TURNS}")
    parsed_df = format_chats(chats_df, template).select(
        "id",
        template.parse(formatted_col),
        extract_span_text(formatted_col, col("loss_spans")),
    )
    assistant_texts = [
        "".join(text for role, text in turns if role == "assistant") for turns in chats
    ]
    assert [
        (plain(turns), loss_text) for _, turns, loss_text in rows(parsed_df, "id")
    ] == list(zip(chats, assistant_texts, strict=True))


@pytest.mark.parametrize("marker", ["$", "$$", "a\\b"])
def test_template_rejects_unescapable_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_empty_input_returns_no_chats(spark):
    assert format_chats(normalize_turns(create_records_df(spark, []))).isEmpty()
