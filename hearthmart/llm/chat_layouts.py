"""Turning chat records of many layouts into canonical turns, with built-in functions only.

A record is a JSON text. Its *fingerprint* is the hash of its nested field paths, such as
``messages[].role``. Every declarative layout registers the fingerprint of its own paths, and a record
is converted by the layout of its fingerprint. One with further fields, whose fingerprint is
therefore not registered, gets the first layout whose paths it has.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hearthmart.functions.sql_text import column
from hearthmart.llm.frames import add_fields, let

TURNS = "array<struct<role: string, text: string>>"
MAX_DEPTH = 3

_PATH_STEP = re.compile(r"(\[\])?\.")


@dataclass(frozen=True)
class Turn:
    """A turn of a fixed ``role``, whose text joins the non-empty ``fields`` with blank lines.

    The first field is required. An ``optional`` turn requires none, and is left out if it is empty.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> list[str]:
        """The field paths that a record must have."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        """The turns that this part takes from a parsed record."""
        parts = [nullif(_extract_text(record, name), lit("")) for name in self.fields]
        turns = array(_make_turn(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Message:
    """A turn whose role is read from a field and renamed by ``roles``.

    Where the text is a list of parts, the ``text`` fields of those parts are put together.
    """

    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The field paths that a record must have."""
        return [self.role, self.text]

    def turns(self, record: Column) -> Column:
        """The turns that this part takes from a parsed record."""
        role = _extract_text(record, self.role)
        renamed = [when(role == old, new) for old, new in self.roles.items()]
        parts = transform(
            _extract_array(record, self.text), lambda part: _extract_text(part, "text")
        )
        text = coalesce(
            array_join(parts, ""), _extract_text(record, self.text), lit("")
        )
        return array(_make_turn(coalesce(*renamed, role, lit("")), text))


@dataclass(frozen=True)
class ForEach:
    """``parts`` applied to every element of the list at ``path``."""

    path: str
    parts: Sequence["Part"]

    def paths(self) -> list[str]:
        """The field paths that a record must have."""
        return [
            f"{self.path}[].{inner}" for part in self.parts for inner in part.paths()
        ]

    def turns(self, record: Column) -> Column:
        """The turns that this part takes from a parsed record."""
        elements = coalesce(_extract_array(record, self.path), array())
        return flatten(
            transform(elements, lambda element: _extract_turns(self.parts, element))
        )


Part = Turn | Message | ForEach
Layouts = Mapping[str, Sequence[Part]]

_SYSTEM = Turn("system", ["system"], optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts of chat data. The first whose paths a record has is used.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, ForEach("messages", [Message("role", "content")])],
    "speakers": [
        _SYSTEM,
        ForEach("conversations", [Message("from", "value", _ROLE_ALIASES)]),
    ],
    "exchanges": [
        _SYSTEM,
        ForEach(
            "dialog.exchanges",
            [Turn("user", ["question"]), Turn("assistant", ["answer"])],
        ),
    ],
    "instruction": [
        _SYSTEM,
        Turn("user", ["instruction", "input"]),
        Turn("assistant", ["output"]),
    ],
    "prompt_completion": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM,
        Turn("user", ["prompt"]),
        Turn("assistant", ["response"]),
    ],
}


def build_schema_catalog(
    records: DataFrame, record: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Per ``fingerprint``: its sorted ``paths``, its ``layout`` or null, and ``n_records``."""
    paths = _field_paths(try_parse_json(column(record)))
    schemas = records.groupBy(paths.alias("paths")).count()
    return schemas.select(
        xxhash64("paths").alias("fingerprint"),
        "paths",
        _first_matching_layout(col("paths"), layouts).alias("layout"),
        col("count").alias("n_records"),
    )


def normalize_turns(
    records: DataFrame, record: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns``, an array of ``role`` and ``text``.

    A record that is null, no JSON, or of no known layout keeps its row, with null layout and turns.
    A null role or text becomes empty, unknown roles stay as they are, unused fields are ignored,
    and texts of any length are kept whole. Repeated rows are converted alike, and an empty table
    gives no rows. Each record is read once, and nothing is shuffled.
    """

    def convert(parsed: Column) -> Column:
        def with_turns(schema: Column) -> Column:
            layout = schema["layout"]
            cases = [
                when(layout == name, _extract_turns(p, parsed))
                for name, p in layouts.items()
            ]
            return schema.withField("turns", coalesce(*cases).cast(TURNS))

        return let(let(_field_paths(parsed), identify), with_turns)

    def identify(paths: Column) -> Column:
        fingerprint = xxhash64(paths)
        registered = try_element_at(_build_layout_registry(layouts), fingerprint)
        layout = coalesce(registered, _first_matching_layout(paths, layouts))
        return struct(fingerprint.alias("fingerprint"), layout.alias("layout"))

    converted = let(try_parse_json(column(record)), convert)
    return add_fields(records, converted, ["fingerprint", "layout", "turns"])


def collect_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` from a table with a row per ``turn``, ``role`` and ``text``.

    Rows without a turn number come last, ties are ordered by role and text, and repeated rows all
    stay. A null role or text becomes empty, and rows without an id form one conversation. As the
    result holds a conversation in one row, each must fit in memory.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    entry = struct(col("turn").isNull(), "turn", _make_turn(role, text).alias("said"))
    return rows.groupBy("conv_id").agg(
        sort_array(collect_list(entry))["said"].alias("turns")
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_turns(parts: Sequence[Part], record: Column) -> Column:
    return concat(*[part.turns(record) for part in parts])


def _extract_text(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "string")


def _extract_array(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "array<variant>")


def _required_paths(parts: Sequence[Part]) -> list[str]:
    return [path for part in parts for path in part.paths()]


def _first_matching_layout(paths: Column, layouts: Layouts) -> Column:
    """The name of the first layout that requires no more than ``paths``, or null."""

    def fits(parts: Sequence[Part]) -> Column:
        required = lit(_required_paths(parts)).cast("array<string>")
        return size(array_except(required, paths)) == 0

    return coalesce(*[when(fits(parts), name) for name, parts in layouts.items()])


def _build_layout_registry(layouts: Layouts) -> Column:
    """A constant map from the fingerprint of each layout's own paths to the layout to use."""

    def own_paths(parts: Sequence[Part]) -> tuple[str, ...]:
        paths = _required_paths(parts)
        parents = {
            path[: step.start()] for path in paths for step in _PATH_STEP.finditer(path)
        }
        return tuple(sorted({*paths, *parents}))

    schemas = sorted(set(map(own_paths, layouts.values())))
    arrays = [lit(list(paths)).cast("array<string>") for paths in schemas]
    names = [_first_matching_layout(paths, layouts) for paths in arrays]
    return map_from_arrays(array(*map(xxhash64, arrays)), array(*names))


def _field_paths(parsed: Column) -> Column:
    return sort_array(array_distinct(_nested_paths(parsed, lit(""), MAX_DEPTH)))


def _nested_paths(value: Column, prefix: Column, depth: int) -> Column:
    """The paths of an object's fields, and of the fields of objects in them or in their lists."""

    def of_field(entry: Column) -> Column:
        path = concat(prefix, entry["key"])
        if depth == 1:
            return array(path)

        def below(elements: Column) -> Column:
            inner = concat(path, when(elements.isNull(), ".").otherwise("[]."))
            holders = coalesce(elements, array(entry["value"]))
            return flatten(
                transform(holders, lambda one: _nested_paths(one, inner, depth - 1))
            )

        return array_prepend(
            let(entry["value"].try_cast("array<variant>"), below), path
        )

    entries = map_entries(value.try_cast("map<string, variant>"))
    return coalesce(flatten(transform(entries, of_field)), array())
