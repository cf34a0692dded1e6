"""Replacing personal data by realistic surrogates, with built-in functions only.

An entity gets one surrogate of its own kind and format throughout the corpus, so references to it
still agree. No two entities get the same surrogate, and none is an entity that the corpus holds.
Texts without a mention pass through a filter; only the others are stored and shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from hearthmart.functions.sql_text import column
from hearthmart.llm.frames import add_fields
from hearthmart.llm.pii_detection import parse_mention, has_mention, split_at_mentions
from hearthmart.llm.pii_lookalikes import match_format, generate_surrogate
from hearthmart.workspace import store

MAX_ATTEMPTS = 64

_ATTEMPTS_PER_ROUND = 4
_SPANS_TYPE = "array<struct<start: int, length: int, kind: string>>"


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text``, and add ``n_replaced`` and the surrogates' ``spans``.

    A span has the ``start``, from 0, and ``length`` in code points of the new text, and the
    ``kind``. No original value is in the result. ``key`` must stay secret; it is part of the query
    plan, so guard event logs too. The same key and corpus give the same surrogates.

    Null and empty texts, and texts without a mention, stay as they are with no spans. Texts are
    searched whole. Each row comes out once, whatever its id, and repeated rows are rewritten alike.
    An empty table gives no rows.
    """
    if not key:
        raise ValueError("a key is required")
    text = col("text")
    others = docs.drop("text", "n_replaced", "spans").columns
    aliases = {name: f"other_{index}" for index, name in enumerate(others)}
    found = docs.filter(has_mention(text)).select(
        monotonically_increasing_id().alias("row"),
        *[column(name).alias(alias) for name, alias in aliases.items()],
        split_at_mentions(text).alias("pieces"),
    )
    found = store(found, "mentions")
    mentions = _explode_mentions(found)
    surrogates = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    pieces = zip_with(
        "pieces.gaps", "written", lambda gap, new: concat_ws("", gap, new)
    )
    rewritten = found.join(
        _build_replacements(mentions, surrogates), "row", "left"
    ).select(
        *[col(alias).alias(name) for name, alias in aliases.items()],
        coalesce(array_join(pieces, ""), col("pieces.gaps")[0]).alias("text"),
        coalesce("spans", _empty_spans()).alias("spans"),
    )
    untouched = (
        docs.filter(~has_mention(text))
        .drop("n_replaced")
        .withColumn("spans", _empty_spans())
    )
    return untouched.unionByName(rewritten).withColumn("n_replaced", size("spans"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``kind`` and ``entity`` a ``surrogate`` that collides with nothing.

    In each round a waiting entity proposes its first look-alike that is neither a real entity nor
    given away. Of those that propose the same one the smallest gets it, and the others wait.
    """
    waiting = store(entities.select("kind", "entity"), "entities")
    taken = waiting.toDF("kind", "surrogate")
    candidate = generate_surrogate(key, col("kind"), col("entity"), col("attempt"))
    settled = []
    for first in range(0, MAX_ATTEMPTS, _ATTEMPTS_PER_ROUND):
        attempts = explode(sequence(lit(first), lit(first + _ATTEMPTS_PER_ROUND - 1)))
        granted = (
            waiting.withColumn("attempt", attempts)
            .withColumn("surrogate", explode(array(candidate)))
            .join(taken, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "entity")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        settled.append(store(granted, "surrogates"))
        taken = taken.union(settled[-1].drop("entity"))
        waiting = store(
            waiting.join(settled[-1], ["kind", "entity"], "left_anti"), "entities"
        )
        if waiting.isEmpty():
            return reduce(lambda a, b: a.union(b), settled).select(
                "kind", "entity", "surrogate"
            )
    raise RuntimeError(f"No free surrogate of kind {waiting.first().kind} is left")


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _explode_mentions(found: DataFrame) -> DataFrame:
    """A row per mention, with its ``place`` in the text and the length of the ``gap`` before it."""
    gaps = transform("pieces.gaps", lambda gap: F.length(gap)).alias("gap")
    pairs = arrays_zip(gaps, col("pieces.mentions").alias("mention"))
    placed = found.select("row", posexplode(pairs).alias("place", "pair"))
    placed = placed.select("row", "place", "pair.*").filter("mention IS NOT NULL")
    return add_fields(
        placed, parse_mention(col("mention")), ["kind", "label", "value", "entity"]
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Per ``row``: what is ``written`` for each of its mentions, and the ``spans`` that result."""
    dressed = mentions.join(surrogates, ["kind", "entity"]).withColumn(
        "new", match_format(col("kind"), col("value"), col("surrogate"))
    )
    written = concat("label", "new")
    length = F.length("new")
    end = F.sum(col("gap") + F.length(written)).over(
        Window.partitionBy("row").orderBy("place")
    )
    span = struct(
        (end - length).cast("int").alias("start"), length.alias("length"), "kind"
    )
    entry = struct("place", written.alias("written"), span.alias("span")).alias("entry")
    entries = sort_array(collect_list("entry"))
    by_row = dressed.select("row", entry).groupBy("row")
    return by_row.agg(
        entries["written"].alias("written"), entries["span"].alias("spans")
    )
