"""Rendering canonical turns as training text with a loss mask, and reading that text back.

Only built-in functions are used. A control string inside a role or text gets a backslash after its
first character, as does a backslash itself, so no text can pose as a marker and none is lost.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from hearthmart.llm.frames import add_fields, let

_SUM_BLOCK = 64
_PAGE_CHARS = 4_096


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a conversation and its turns, and the roles whose texts are learned.

    ``reserved`` are further strings that must not appear unescaped, such as other templates'
    markers. Control strings need two characters or more and no backslash, and a turn marker must
    not end as it begins.
    """

    begin: str = "<s>"
    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "<|end|>"
    end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls()):
            raise ValueError(
                "a control string needs two characters or more and no backslash"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(f"a text could run into the marker {marker}")

    def controls(self) -> list[str]:
        """All strings that are escaped; ``begin`` and ``end`` may be empty."""
        outer = filter(None, [self.begin, self.end])
        return [*outer, self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        """``text`` with no control string left in it."""
        starts = [
            f"{re.escape(word[0])}(?={re.escape(word[1:])})" for word in self.controls()
        ]
        return regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")

    def parse(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""

        def read(turn: Column) -> Column:
            role = substring_index(turn, self.role_end, 1)
            text = substring_index(
                substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        pieces = split(formatted, re.escape(self.turn_start))
        return transform(F.filter(pieces, lambda _, index: index > 0), read)


def unescape(text: Column) -> Column:
    """Undo :meth:`ChatTemplate.escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """From the column ``turns``, add the ``formatted`` text and its ``loss_spans``.

    A span has the ``start``, from 0, and ``length`` in code points of one learned turn's text.
    A null role or text is empty, and an empty text has a span of length 0. Null turns give nulls,
    and no turns just the outer markers. Each row is formatted whole and alone, without a shuffle.
    """

    def escaped(turn: Column) -> Column:
        role = template.escape(coalesce(turn["role"], lit("")))
        text = template.escape(coalesce(turn["text"], lit("")))
        return struct(
            concat(lit(template.turn_start), role, lit(template.role_end)).alias(
                "header"
            ),
            text.alias("text"),
            turn["role"].isin(*template.learned_roles).alias("learned"),
        )

    def render(turns: Column) -> Column:
        turn_end = lit(template.turn_end)
        pieces = transform(
            turns, lambda turn: concat(turn["header"], turn["text"], turn_end)
        )
        text = concat(lit(template.begin), array_join(pieces, ""), lit(template.end))
        offsets = let(
            transform(pieces, lambda piece: F.length(piece)), _exclusive_prefix_sums
        )
        spans = F.filter(
            zip_with(turns, offsets, span), lambda found: found.isNotNull()
        )
        return struct(text.alias("formatted"), spans.alias("loss_spans"))

    def span(turn: Column, offset: Column) -> Column:
        start = len(template.begin) + offset + F.length(turn["header"])
        found = struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        return when(turn["learned"], found)

    rendered = let(transform("turns", escaped), render)
    return add_fields(chats, rendered, ["formatted", "loss_spans"])


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text of all ``spans``, in order and with nothing between.

    Finding a code point means walking a string from its start, so the text is first cut into pages.
    """

    def cut(pages: Column) -> Column:
        def under(span: Column) -> Column:
            first = floor(span["start"] / _PAGE_CHARS).cast("int")
            count = floor(span["length"] / _PAGE_CHARS).cast("int") + 2
            near = array_join(F.slice(pages, first + 1, count), "")
            return unescape(
                substring(near, span["start"] % _PAGE_CHARS + 1, span["length"])
            )

        return array_join(transform(spans, under), "")

    return let(regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0), cut)


def _exclusive_prefix_sums(values: Column) -> Column:
    """For each element the sum of those before it, by blocks so that long arrays stay cheap."""

    def total(array: Column, start: Column | int, count: Column | int) -> Column:
        return aggregate(F.slice(array, start + 1, count), lit(0), lambda a, b: a + b)

    def block_of(index: Column) -> Column:
        return floor(index / _SUM_BLOCK).cast("int")

    def sums(block_totals: Column) -> Column:
        return transform(
            values,
            lambda _, index: total(block_totals, 0, block_of(index))
            + total(values, block_of(index) * _SUM_BLOCK, index % _SUM_BLOCK),
        )

    blocks = sequence(lit(0), block_of(size(values)))
    return let(
        transform(blocks, lambda n: total(values, n * _SUM_BLOCK, _SUM_BLOCK)), sums
    )
