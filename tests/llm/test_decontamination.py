from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthmart.llm import decontamination
from hearthmart.llm.decontamination import drop_contaminated, flag_contaminated
from hearthmart.llm.tiling import greedy_tiles
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=25)


def tile_by_brute_force(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, "end of item"], [*doc, "end of document"], []
    while True:
        best = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(doc))):
            length = next(n for n in range(len(item)) if item[i + n] != doc[j + n])
            best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], doc[j : j + length] = ["used"] * length, [
            "taken"
        ] * length


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), min_match)
    assert tiles == tile_by_brute_force(item, doc, min_match)


def make_token_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_detects_contamination_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    boilerplate = "which of the following is true of"
    items = [
        (1, make_token_sequence("q", 0, 20)),
        (2, make_token_sequence("q", 0, 20)),
        (3, "too short"),
        (4, None),
    ]
    items += [
        (10 + n, f"{boilerplate} {make_token_sequence(f'i{n}x', 0, 13)}")
        for n in range(5)
    ]
    expected = {
        f"{generate_text(1)} {make_token_sequence('q', 0, 20)} {generate_text(2)}": (
            1,
            1.0,
        ),
        f"{make_token_sequence('q', 14, 20)} and {make_token_sequence('q', 7, 14)} then {make_token_sequence('q', 0, 7)}": (
            1,
            1.0,
        ),
        make_token_sequence("Q", 0, 20).replace(" ", ", -\n"): (1, 1.0),
        make_token_sequence("q", 0, 10): (1, 0.5),
        f"{boilerplate} {make_token_sequence('i3x', 5, 9)}": (13, 0.55),
        " ".join([make_token_sequence("q", 0, 9)] * 3): (None, 0.0),
        " ".join(reversed(make_token_sequence("q", 0, 20).split())): (None, 0.0),
        f"{boilerplate} too short": (None, 0.0),
        generate_text(3): (None, 0.0),
    }
    actual = collect_by_id(
        flag_contaminated(
            documents(spark, list(expected)), table(spark, items, ITEMS_SCHEMA)
        )
    )
    assert [(actual[n].item_id, actual[n].coverage) for n in sorted(actual)] == list(
        expected.values()
    )
    assert all(
        row.contaminated == row.n_items == (row.coverage > 0) for row in actual.values()
    )
    assert list(map(tuple, actual[1].tiles)) == [(0, 15, 7), (7, 7, 7), (14, 0, 6)]


def test_detects_contamination_at_end_of_long_document(spark, odd_docs):
    benchmark_df = table(spark, [(None, EDGE_CASE_ROWS[3][1][-200:])], ITEMS_SCHEMA)
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns
    assert rows(clean_df.select("doc_id", "key")) == [
        (n, "mine") for n in (None, 1, 2, 3, 5, 5, 6)
    ]


def test_empty_benchmark_or_corpus_flags_nothing(spark, odd_docs, no_docs):
    flagged_df = flag_contaminated(odd_docs, table(spark, [], ITEMS_SCHEMA))
    assert rows(flagged_df.select("contaminated")) == [(False,)] * len(EDGE_CASE_ROWS)
    assert flag_contaminated(
        no_docs, table(spark, [(1, generate_text(1))], ITEMS_SCHEMA)
    ).isEmpty()
