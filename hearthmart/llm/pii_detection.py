"""Finding mentions of personal data in a text, with built-in functions only.

Structured entities are found by pattern. A person is found where a title or a listed given name
comes before a capitalised word; each word of that name is then a mention wherever it stands in the
same text, also on its own or in capitals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from hearthmart.llm import pii_entities as entities
from hearthmart.llm.frames import let
from hearthmart.llm.pii_entities import WORD_END, WORD_START

_CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
_GIVEN_NAME_PATTERN = "|".join(entities.GIVEN_NAME_GENDERS)
_TITLE_PATTERN = rf"(?:{'|'.join(entities.TITLES)})\.? "
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE_PATTERN}){{1,3}}(?:{_CAPITALISED_PATTERN} (?=\p{{Lu}}\p{{Ll}}))?|(?:(?:{_GIVEN_NAME_PATTERN}) ){{1,3}})"
    rf"(?:\p{{Lu}}\. )?{_CAPITALISED_PATTERN}(?:-{_CAPITALISED_PATTERN})?"
)
_STRUCTURED_PII_PATTERN = "|".join(
    [
        *(pattern.regex() for pattern in entities.WORDY_PATTERNS),
        rf"(?=[\d+(])(?:{'|'.join(pattern.regex() for pattern in entities.NUMERIC_PATTERNS)})",
    ]
)
# Most words are plain and lower-case, and this spares trying every pattern on them.
_NO_PLAIN_WORD = r"(?![a-z]++[.,]?\s(?!=))"


def has_mention(text: Column) -> Column:
    """Whether a text holds any personal data; a null text holds none."""
    pattern = f"{WORD_START}{_NO_PLAIN_WORD}(?:{_STRUCTURED_PII_PATTERN}|{_PERSON_PATTERN}){WORD_END}"
    return coalesce(text.rlike(pattern), lit(False))


def split_at_mentions(text: Column) -> Column:
    """A struct of a text's ``mentions`` and the ``gaps`` around them, which are one more."""
    persons = regexp_extract_all(
        text, lit(f"{WORD_START}{_PERSON_PATTERN}{WORD_END}"), 0
    )
    words = regexp_extract_all(array_join(persons, " "), lit(_CAPITALISED_PATTERN), 0)
    names = array_except(words, lit(entities.TITLES))
    spellings = transform(
        names, lambda name: concat_ws("|", lit(""), name, upper(name))
    )
    start = lit(f"{WORD_START}{_NO_PLAIN_WORD}(?:{_STRUCTURED_PII_PATTERN}")
    return let(
        concat(start, array_join(spellings, ""), lit(f"){WORD_END}")),
        lambda pattern: struct(
            regexp_extract_all(text, pattern, 0).alias("mentions"),
            split(text, pattern).alias("gaps"),
        ),
    )


def parse_mention(mention: Column) -> Column:
    """A mention's ``kind``, the ``label`` that stays, its ``value``, and the ``entity`` it names.

    Mentions of one entity may differ in letter case and, for numbers, in punctuation.
    """

    def read(pattern: entities.Pattern) -> Column:
        whole = rf"\A({pattern.label})(?:{pattern.value})\z"
        found = struct(lit(pattern.kind), regexp_extract(mention, whole, 1))
        return when(mention.rlike(whole), found)

    def complete(found: Column) -> Column:
        kind, label = found["col1"], found["col2"]
        value = substr(mention, length(label) + 1)
        bare = regexp_replace(lower(value), r"\W", "")
        entity = (
            when(kind == entities.CASE_SENSITIVE_KIND, value)
            .when(kind.isin(*entities.UNPUNCTUATED_KINDS), bare)
            .otherwise(lower(value))
        )
        fields = {"kind": kind, "label": label, "value": value, "entity": entity}
        return struct(*[field.alias(name) for name, field in fields.items()])

    name = struct(lit("name"), lit(""))
    return let(coalesce(*map(read, entities.PATTERNS), name), complete)
