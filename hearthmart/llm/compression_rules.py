"""Text quality rules based on compression ratio.

The *ratio* is the zstandard-compressed size divided by the UTF-8 size. Prose falls within a band of
ratios, with repetitive text below it and encoded or random data above it. Short texts compress
less, so the band depends on length. Fixed-size chunks are also checked, because repetitive and
random sections can average out to a normal ratio.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile,
    regr_slope,
    when,
    xxhash64,
)

from hearthmart.llm.frames import add_fields
from hearthmart.llm.words import WORD_PATTERN, Words, measure_texts, text_bytes
from hearthmart.workspace import store

SYMBOLS = b"#*$%&|<>"

_REPEAT_NGRAM_SIZE = 3
_MIN_GROUP_TEXTS = 20
_EXTRAPOLATION_FACTOR = 16
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
)
_METRICS_SCHEMA = pa.schema(
    dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | {"ratio": pa.float64(), "chunk_ratios": pa.list_(pa.float64())}
)

_log = logging.getLogger(__name__)


class Band(NamedTuple):
    """The acceptable range of compression ratios for a text of ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


# Permissive thresholds for prose in alphabetic scripts at compression level 3. They reject only
# obvious junk; use `learn_bands` to fit thresholds to a corpus.
PROSE_BANDS = (
    Band(64, 0.50, 1.30),
    Band(256, 0.40, 0.92),
    Band(1_024, 0.30, 0.74),
    Band(4_096, 0.22, 0.66),
    Band(16_384, 0.17, 0.60),
    Band(65_536, 0.14, 0.56),
)


@dataclass(frozen=True)
class CompressionRules:
    """Quality thresholds that a document must meet.

    Ratio limits are interpolated between ``bands`` by log length and clamped outside their range.
    ``max_odd_chunks`` is the maximum fraction of chunks outside the band for ``chunk_bytes``. The
    word rules apply first: a text needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` percent of them in repeated n-grams.
    """

    bands: Sequence[Band] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunks: float = 0.3
    level: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add text metrics, ``base_failed``, ``kept`` and the first rejection ``reason``.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``SYMBOLS``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. The last chunk in
    ``chunk_ratios`` is aligned to the end of the text, so equal-sized chunks cover all of it; a
    text shorter than one chunk has no chunks.

    Null text is treated as empty: its counts are 0, its ratio is null, and it fails the minimum
    word count. Each row is evaluated independently on its full text with no shuffle, so duplicate
    rows and nulls in other columns have no effect. Empty input returns no rows.
    """
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    min_ratio, max_ratio = _interpolate_limits(col("n_bytes"), rules.bands)
    chunk_limits = _interpolate_limits(lit(rules.chunk_bytes), rules.bands)
    n_outlier_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_limits))
    )
    reason = (
        when(too_short, "few_words")
        .when(too_repetitive, "repeated_words")
        .when(col("ratio") < min_ratio, "repetitive")
        .when(col("ratio") > max_ratio, "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunks * F.size("chunk_ratios"),
            "odd_chunks",
        )
    )
    results = {
        "base_failed": too_short | too_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return _add_text_metrics(docs, rules).withColumns(results)


def learn_bands(
    trusted_docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    tail: float = 0.01,
    margin: float = 0.1,
) -> list[Band]:
    """Fit ratio bands to all distinct trusted texts that pass the word rules.

    Texts are bucketed by length to the nearest power of two, and sparse buckets are merged. Within
    a bucket, ratios are detrended to the geometric mean length, so that length variation does not
    widen the band. Each band spans the ``tail`` to ``1 - tail`` quantiles and is then widened by
    the fraction ``margin``. Bands widen further outside the observed length range. With too few
    texts, this logs a warning and returns ``rules.bands``.
    """
    valid = apply_rules(trusted_docs.select("text"), rules).filter(
        "n_bytes > 0 AND NOT base_failed"
    )
    deduplicated = valid.select(xxhash64("text"), "n_bytes", "ratio").distinct()
    ratios = store(deduplicated.select("n_bytes", "ratio"), "ratios")
    bucket = F.round(log2("n_bytes")).cast("int")
    bounds = _find_group_boundaries(ratios.groupBy(bucket).count().collect())
    if not bounds:
        _log.warning(
            "Fewer than %d trusted texts; no bands are learned", _MIN_GROUP_TEXTS
        )
        return list(rules.bands)
    grouped = ratios.withColumn(
        "group", sum(((bucket > b).cast("int") for b in bounds[:-1]), lit(0))
    )
    slope = coalesce(regr_slope(log("ratio"), log("n_bytes")), lit(0.0))
    trends = grouped.groupBy("group").agg(
        F.round(exp(avg(log("n_bytes")))).cast("long").alias("middle"),
        F.round(greatest(least(slope, lit(0.0)), lit(-1.0)), 4).alias("slope"),
    )
    # Round to limit the number of distinct values that the exact percentiles hold in memory.
    detrended = F.round(
        col("ratio") * (col("middle") / col("n_bytes")) ** col("slope"), 4
    )
    group_stats = (
        grouped.join(broadcast(trends), "group")
        .groupBy("middle", "slope")
        .agg(
            F.min("n_bytes"), F.max("n_bytes"), percentile(detrended, [tail, 1 - tail])
        )
    )
    return _build_bands(sorted(group_stats.collect()), margin)


def _find_group_boundaries(bucket_counts: Sequence[tuple[int, int]]) -> list[int]:
    """Return the ascending log2 length buckets at which each group reaches the minimum size."""
    boundaries, group_size = [], 0
    for bucket, count in sorted(bucket_counts):
        group_size += count
        if group_size >= _MIN_GROUP_TEXTS:
            boundaries.append(bucket)
            group_size = 0
    return boundaries


def _build_bands(groups: Sequence[tuple], margin: float) -> list[Band]:
    """Build bands at each group's centre and the min and max lengths, then extrapolate outwards."""
    bands = {}
    for index, (centre, slope, min_bytes, max_bytes, (low, high)) in enumerate(groups):
        low = low * (1 - margin)
        high = high * (1 + margin)
        edges = (
            [(min_bytes, math.ceil(min_bytes / _EXTRAPOLATION_FACTOR))]
            if index == 0
            else []
        )
        edges += (
            [(max_bytes, max_bytes * _EXTRAPOLATION_FACTOR)]
            if index == len(groups) - 1
            else []
        )
        for edge, outer in edges:
            scale = (edge / centre) ** slope
            outer_scale = (outer / centre) ** slope
            bands[outer] = Band(
                outer, low * min(scale, outer_scale), high * max(scale, outer_scale)
            )
            bands[edge] = Band(edge, low * scale, high * scale)
        bands[centre] = Band(centre, low, high)
    return sorted(bands.values())


def _interpolate_limits(
    n_bytes: Column, bands: Sequence[Band]
) -> tuple[Column, Column]:
    sorted_bands = sorted(bands)
    min_ratio = lit(sorted_bands[0].lowest)
    max_ratio = lit(sorted_bands[0].highest)
    for left, right in pairwise(sorted_bands):
        clamped = least(greatest(n_bytes, lit(left.n_bytes)), lit(right.n_bytes))
        weight = log(clamped / left.n_bytes) / math.log(right.n_bytes / left.n_bytes)
        min_ratio += weight * (right.lowest - left.lowest)
        max_ratio += weight * (right.highest - left.highest)
    return min_ratio, max_ratio


def _add_text_metrics(docs: DataFrame, rules: CompressionRules) -> DataFrame:
    def compute_metrics(texts: pa.Array) -> dict:
        words = Words.of(texts)
        data, offsets = text_bytes(texts)
        is_symbol = np.isin(np.arange(256), list(SYMBOLS))
        return {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary)),
            "n_symbols": np.diff(
                np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)
            ),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "n_bytes": np.diff(offsets),
        } | _compute_compression_ratios(memoryview(data), offsets.tolist(), rules)

    return add_fields(
        docs, measure_texts(compute_metrics, _METRICS_SCHEMA), _METRICS_SCHEMA.names
    )


def _compute_compression_ratios(
    data: memoryview, offsets: list[int], rules: CompressionRules
) -> dict[str, list]:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    size = rules.chunk_bytes

    def compute_ratio(start: int, stop: int) -> float | None:
        return (
            len(compress(data[start:stop])) / (stop - start) if stop > start else None
        )

    def compute_chunk_ratios(start: int, stop: int) -> list[float]:
        starts = (
            [*range(start, stop - size, size), stop - size]
            if stop - start >= size
            else []
        )
        return [
            compute_ratio(chunk_start, chunk_start + size) for chunk_start in starts
        ]

    return {
        "ratio": [compute_ratio(*span) for span in pairwise(offsets)],
        "chunk_ratios": [compute_chunk_ratios(*span) for span in pairwise(offsets)],
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).to_numpy()
    has_word = np.asarray(pc.match_substring_regex(encoded.dictionary, WORD_PATTERN))[
        line_ids
    ]
    keys = np.sort((text_indices * len(line_ids) + line_ids)[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(line_ids), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text.

    N-grams are dictionary-encoded one word at a time, so hash collisions cannot affect the counts.
    """
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_ids = words.owner[starts]
    for offset in range(_REPEAT_NGRAM_SIZE):
        keys = ngram_ids * len(words.vocabulary) + words.ids[starts + offset]
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_covered[repeat_starts + offset] = True
    return words.count_by_text(words.owner[is_covered])
