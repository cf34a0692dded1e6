"""Detect benchmark items in training documents, even when their parts have been reordered.

Tokens are lowercased words with punctuation removed. A *seed* is an n-gram of ``min_match`` tokens.
Documents are joined to items on seeds, and pairs that share enough seeds are compared by greedy
string tiling (:mod:`hearthmart.llm.tiling`). A document is contaminated if its tiles cover at least
``min_coverage`` of an item.

The benchmark can be any size, as only a size-capped Bloom filter of its seeds is sent to every
task. The filter removes nearly all corpus seeds before the shuffle and has no false negatives.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from hearthmart.llm.frames import (
    add_fields,
    join_as_struct,
    unique_column_name,
    text_digest,
    with_group_totals,
)
from hearthmart.llm.tiling import Tile, greedy_tiles
from hearthmart.llm.words import (
    Words,
    to_list_array,
    measure_texts,
    sanitise_text,
    window_hashes,
)
from hearthmart.operators.joins import lookup_join
from hearthmart.workspace import store

MAX_FILTER_BITS = 1 << 29

_FILTER_BITS_PER_SEED = 256
_FILTER_SHIFTS = (3, 19, 35)
_SEEDS = pa.schema({"n_tokens": pa.int64(), "seeds": pa.list_(pa.int64())})
_TILE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_TILING = pa.schema({"coverage": pa.float64(), "tiles": pa.list_(_TILE)})


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds.

    Tiles of at least ``min_match`` tokens must cover at least ``min_coverage`` of an item's tokens.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("min_match must be positive and min_coverage in (0, 1]")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain items from ``benchmark``, a table of ``item_id`` and ``text``.

    ``n_items`` counts the items that meet the coverage threshold, and ``contaminated`` is true if
    there are any. ``item_id``, ``coverage`` and ``tiles`` describe the match with the highest
    coverage, with ties broken by smallest id. Clean documents get coverage 0 and nulls.

    The result depends only on the full text, so duplicate rows and null ids get no special
    treatment. Null texts, and texts or items shorter than ``min_match``, never match. Items are
    deduplicated by text. An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    match_col = unique_column_name(docs, "leak")
    match = col(match_col)
    columns = {
        "contaminated": match.isNotNull(),
        "n_items": coalesce(match["n_items"], lit(0)),
        "item_id": match["item_id"],
        "coverage": coalesce(match["coverage"], lit(0.0)),
        "tiles": match["tiles"],
    }
    matches = _find_contaminated_texts(docs, benchmark, config)
    return (
        join_as_struct(docs, text_digest(col("text")), matches, match_col)
        .withColumns(columns)
        .drop(match_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    match_col = unique_column_name(docs, "leak")
    matches = _find_contaminated_texts(docs, benchmark, config).select("key")
    joined = join_as_struct(docs, text_digest(col("text")), matches, match_col)
    return joined.filter(col(match_col).isNull()).drop(match_col)


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per distinct contaminated text, with its digest as ``key``."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = store(items.withColumn("item", text_digest(col("text"))), "items")
    item_seeds = store(_select_item_seeds(items, config), "seeds")
    candidates = store(
        _find_candidate_texts(docs, _build_bloom_filter(item_seeds), config), "suspects"
    )
    doc_seeds = candidates.select("key", explode("seeds").alias("seed"))
    max_covered_tokens = count("*") * config.min_match
    pair_keys = (
        doc_seeds.join(item_seeds, "seed")
        .groupBy("key", "item")
        .agg((max_covered_tokens >= F.min("still_needed")).alias("possible"))
        .filter("possible")
    )
    item_texts = items.select("item", "item_id", sanitise_text().alias("item_text"))
    pairs = lookup_join(pair_keys, item_texts, ["item"], "inner").join(
        candidates.drop("seeds"), "key"
    )
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    return (
        _add_tiling_metrics(pairs, config)
        .filter(col("coverage") >= config.min_coverage)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match)
        .select("key", "n_items", "best.item_id", "best.coverage", "best.tiles")
    )


def _with_seeds(
    df: DataFrame, width: int, bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_tokens`` and ``seeds`` in text order, filtered by ``bloom_filter`` if given."""

    def extract_seeds(batch: pa.Array) -> dict:
        tokens = Words.bare(batch)
        starts = tokens.window_starts(width)
        seeds = window_hashes(tokens.hashes(), width).view(np.int64)
        for shift in _FILTER_SHIFTS if bloom_filter is not None else ():
            bit = (seeds[starts] >> shift) & (64 * len(bloom_filter) - 1)
            starts = starts[(bloom_filter[bit >> 6] >> (bit & 63)) & 1 == 1]
        seed_lists = to_list_array(seeds[starts], tokens.owner[starts], len(batch))
        return {"n_tokens": tokens.counts, "seeds": seed_lists}

    return add_fields(df, measure_texts(extract_seeds, _SEEDS), _SEEDS.names)


def _select_item_seeds(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return ``item``, ``seed`` and ``still_needed``, the number of tokens these seeds must cover.

    Boilerplate phrases would cause a many-to-many join explosion between documents and items. Each
    item's most frequent shared seeds are therefore pruned, as long as they cannot reach the
    coverage threshold on their own. Their tokens are assumed covered, so no match is missed.
    """
    seed_positions = _with_seeds(items, config.min_match).select(
        "item",
        floor(col("n_tokens") * config.min_coverage).alias("needed"),
        posexplode("seeds").alias("start", "seed"),
    )
    seed_counts = with_group_totals(seed_positions, ["seed"], count("*").alias("uses"))
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(desc("uses"), "start")
    distance = F.abs(col("start") - lag("start").over(frequency_window))
    cumulative_tokens = F.sum("new_tokens").over(frequency_window)
    is_pruned = (col("uses") > 1) & (col("reach") < col("needed"))
    pruned_tokens = F.max(when(is_pruned, col("reach")).otherwise(0)).over(item_window)
    return (
        seed_counts.withColumn("new_tokens", least(distance, lit(config.min_match)))
        .withColumn("reach", cumulative_tokens)
        .withColumn("still_needed", col("needed") - pruned_tokens)
        .filter(~is_pruned)
        .select("item", "seed", "still_needed")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as 64-bit words, capped at ``MAX_FILTER_BITS``."""
    target_bits = _FILTER_BITS_PER_SEED * max(item_seeds.count(), 1)
    n_bits = min(1 << math.ceil(math.log2(target_bits)), MAX_FILTER_BITS)
    probes = [
        shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _FILTER_SHIFTS
    ]
    nonzero_words = (
        item_seeds.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("value"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
    return bitset


def _find_candidate_texts(
    docs: DataFrame, bloom_filter: np.ndarray, config: OverlapConfig
) -> DataFrame:
    """Return texts that may share a seed with the benchmark, deduplicated to avoid repeat tiling."""
    doc_seeds = _with_seeds(docs.select("text"), config.min_match, bloom_filter)
    key = text_digest(col("text"))
    seeds = array_distinct("seeds")
    candidates = doc_seeds.filter(size("seeds") > 0)
    return candidates.select(key.alias("key"), "text", seeds.alias("seeds")).distinct()


def _add_tiling_metrics(pairs: DataFrame, config: OverlapConfig) -> DataFrame:
    def tile_pairs(texts: pa.Array, item_texts: pa.Array) -> dict:
        docs = Words.bare(texts)
        items = Words.bare(item_texts)
        hash_pairs = zip(
            items.by_text(items.hashes()), docs.by_text(docs.hashes()), strict=True
        )
        tilings = [
            sorted(greedy_tiles(item, doc, config.min_match))
            for item, doc in hash_pairs
        ]
        covered_tokens = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        return {"coverage": covered_tokens / items.counts, "tiles": tilings}

    return add_fields(
        pairs, measure_texts(tile_pairs, _TILING, col("item_text")), _TILING.names
    )
