"""Keyed look-alikes of entities, with built-in functions only.

Every choice is read from an HMAC of the entity, so the same key makes the same look-alike and
nobody without it can test a guess. Entities and look-alikes are in the canonical form of
:func:`hearthmart.llm.pii_detection.describe`; :func:`dress` gives them a mention's format back.
"""

import hashlib
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    initcap,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    repeat,
    reverse,
    sequence,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)

from hearthmart.llm import pii_entities as entities
from hearthmart.llm.frames import let

SAME_LENGTH_ATTEMPTS = 8

_LISTED_NAME_ATTEMPTS = 2
_HMAC_BLOCK_BYTES = 64


def hmac_sha256(key: str, message: Column) -> Column:
    """HMAC-SHA-256 in hexadecimal."""
    secret = key.encode()
    if len(secret) > _HMAC_BLOCK_BYTES:
        secret = hashlib.sha256(secret).digest()
    inner, outer = (
        lit(bytes(byte ^ pad for byte in secret.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    hashed = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, hashed), 256)


def generate_surrogate(
    key: str, kind: Column, entity: Column, attempt: Column
) -> Column:
    """The look-alike for an entity's ``attempt``, counted from 0.

    After ``SAME_LENGTH_ATTEMPTS`` each attempt is longer, so that even a crowded format has room.
    """
    growth = greatest(attempt - SAME_LENGTH_ATTEMPTS + 1, lit(0))
    grown = concat(entity, repeat(lit("0"), growth))

    def make(seed: Column) -> Column:
        return (
            when(kind == "name", _fake_name(entity, seed, attempt, growth))
            .when(kind == "ipv4", _fake_ipv4(entity, seed, growth))
            .when(kind == "email", _fake_email(key, entity, seed, growth))
            .otherwise(let(_randomise_characters(grown, seed), with_checks))
        )

    def with_checks(scrambled: Column) -> Column:
        return (
            when(kind == "card", _fake_card_number(substring(entity, 1, 1), scrambled))
            .when(kind == "iban", _fake_iban(substring(entity, 1, 2), scrambled))
            .otherwise(scrambled)
        )

    return let(hmac_sha256(key, concat_ws("\n", kind, entity, attempt)), make)


def match_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """``surrogate`` with the letter case and punctuation of the mention's ``value``."""
    unpunctuated = kind.isin(*entities.UNPUNCTUATED_KINDS)

    def lay(done: Column, character: Column) -> Column:
        stays = unpunctuated & character.rlike(r"\W")
        new = _match_case(character, substring(done["rest"], 1, 1))
        shown = when(stays, character).otherwise(new)
        rest = when(stays, done["rest"]).otherwise(substr(done["rest"], lit(2)))
        return struct(concat(done["text"], shown).alias("text"), rest.alias("rest"))

    start = struct(lit("").alias("text"), surrogate.alias("rest"))
    laid = aggregate(
        _split_characters(value), start, lay, lambda end: concat(end.text, end.rest)
    )
    name = when(value == upper(value), upper(surrogate)).otherwise(initcap(surrogate))
    return (
        when(kind == entities.CASE_SENSITIVE_KIND, surrogate)
        .when(kind == "name", name)
        .otherwise(laid)
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _match_case(old: Column, new: Column) -> Column:
    return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)


def _draw(seed: Column, index: Column | int, choices: Column | int) -> Column:
    """The ``index``-th number from 0 to ``choices`` - 1 that ``seed`` gives."""
    bits = substring(sha2(concat_ws(":", seed, lit(index)), 256), 1, 12)
    return (conv(bits, 16, 10).cast("long") % choices).cast("int")


def _seeded_choice(options: Column, seed: Column, index: Column | int) -> Column:
    return let(options, lambda listed: listed[_draw(seed, index, size(listed))])


def _randomise_characters(text: Column, seed: Column) -> Column:
    """Replace digits by digits and letters by letters of their script and case; hex stays hex."""

    def scramble(is_hex: Column) -> Column:
        def replace(character: Column, index: Column) -> Column:
            alphabet = when(character.rlike(r"\p{N}"), string.digits)
            alphabet = alphabet.when(~character.rlike(r"\p{L}"), character).when(
                is_hex, "abcdef"
            )
            for script, (first, last) in entities.LETTER_RANGES.items():
                letters = "".join(map(chr, range(ord(first), ord(last) + 1)))
                alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
            new = let(
                alphabet.otherwise(string.ascii_lowercase),
                lambda pool: substring(pool, 1 + _draw(seed, index, F.length(pool)), 1),
            )
            return _match_case(character, new)

        return array_join(transform(_split_characters(text), replace), "")

    return let(text.rlike(r"\A(?=.*\d)[\p{XDigit}:]{8,}\z"), scramble)


def _fake_email(key: str, address: Column, seed: Column, growth: Column) -> Column:
    """Addresses at one host stay at one host, and the top-level domain stays as it is."""
    local = concat(substring_index(address, "@", 1), repeat(lit("0"), growth))
    host = regexp_extract(address, r"@.*\.", 0)
    parts = array(array(local, seed), array(host, hmac_sha256(key, host)))
    hidden = transform(parts, lambda part: _randomise_characters(part[0], part[1]))
    return concat(array_join(hidden, ""), substring_index(address, ".", -1))


def _fake_ipv4(address: Column, seed: Column, growth: Column) -> Column:
    def octet(old: Column, index: Column) -> Column:
        digits = when(growth == 0, F.length(old)).otherwise(0)
        lowest = lit([0, 1, 10, 100])[digits]
        choices = lit([256, 9, 90, 155])[digits]
        return (lowest + _draw(seed, index, choices)).cast("string")

    return array_join(transform(split(address, r"\."), octet), ".")


def _fake_card_number(network: Column, digits: Column) -> Column:
    """Keep the network's digit, and end on the Luhn check digit."""
    body = concat(network, substr(digits, lit(3)))
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, doubled[digit.cast("int")]).otherwise(
            digit.cast("int")
        )

    terms = transform(_split_characters(reverse(body)), term)
    total = aggregate(terms, lit(0), lambda a, b: a + b)
    return concat(body, pmod(-total, lit(10)).cast("string"))


def _fake_iban(country: Column, scrambled: Column) -> Column:
    """Keep the country, and follow it with the mod-97 check digits."""
    account = substr(scrambled, lit(5))

    def absorb(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), absorb
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _fake_name(word: Column, seed: Column, attempt: Column, growth: Column) -> Column:
    """A listed given name becomes another of its gender and script; other names are made up."""
    scripts = [when(word.rlike(rf"\A\p{{Is{name}}}"), name) for name in entities.NAMES]
    script = coalesce(*scripts, lit("Latin"))
    genders = {
        name.lower(): gender for name, gender in entities.GIVEN_NAME_GENDERS.items()
    }
    given_gender = _literal_map(genders)[word]
    family_gender = (
        when(script == "Latin", "neutral")
        .when(word.rlike(entities.FEMALE_FAMILY_NAME), "female")
        .otherwise("male")
    )

    def options(
        part: Callable[[entities.NameLexicon], Mapping[str, str]], gender: Column
    ) -> Column:
        table = {
            f"{name} {key}": words.lower()
            for name, stock in entities.NAMES.items()
            for key, words in part(stock).items()
        }
        return split(_literal_map(table)[concat_ws(" ", script, gender)], " ")

    syllables = options(lambda stock: {"any": stock.syllables}, lit("any"))
    length = when(attempt < SAME_LENGTH_ATTEMPTS // 2, 2).otherwise(3 + growth)
    stem = transform(
        sequence(lit(1), length), lambda index: _seeded_choice(syllables, seed, index)
    )
    endings = coalesce(
        options(lambda stock: stock.given_endings, given_gender),
        options(lambda stock: stock.family_endings, family_gender),
    )
    listed = given_gender.isNotNull() & (attempt < _LISTED_NAME_ATTEMPTS)
    made_up = concat(array_join(stem, ""), _seeded_choice(endings, seed, 0))
    other = _seeded_choice(options(lambda stock: stock.given, given_gender), seed, 0)
    return when(listed, other).otherwise(made_up)


def _literal_map(table: Mapping[str, str]) -> Column:
    return str_to_map(lit(",".join(f"{key}:{value}" for key, value in table.items())))
