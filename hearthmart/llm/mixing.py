"""Mix sources to target weights, meeting token targets exactly where whole documents allow.

Each source is repeated for as many full passes as fit in its target. For the remainder, a bounded
knapsack over the source's document-length histogram decides how many documents of each length to
include, and seeded sampling selects them. Only lengths are shuffled, and the number of sources can
be large.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from hearthmart.functions.randomness import shuffle_key
from hearthmart.llm.frames import join_as_struct, unique_column_name
from hearthmart.operators.joins import lookup_join
from hearthmart.operators.ordering import add_row_number
from hearthmart.workspace import store

KNAPSACK_TOKENS = 1 << 16

_QUOTAS_SCHEMA = (
    "source string, size long, source_size long, target double, passes long, extra long"
)


@dataclass(frozen=True)
class Mixture:
    """Source weights and token budget for a data mix.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where unlisted sources get
    weight 0, or a sequence cycled over the sources in code-point order, nulls last. The total token
    budget is ``budget`` times the corpus size. Each source is capped at ``max_passes`` passes, and
    any shortfall is redistributed among the others by weight.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_passes: int = 1
    seed: int = 0


def plan_mix(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``size`` is a document's token count. Null or non-positive sizes count as 0 and are never
    sampled. Long documents are never truncated. A null source is treated like any other source.
    Rows with the same id (including null), source and size all count, but share a sampling key and
    are selected together, which can overshoot a target. Other columns are ignored, and empty input
    returns no rows. The result depends on the seed but not on the partitioning.
    """
    sizes = _compute_doc_sizes(docs, size)
    with_quotas = join_as_struct(
        sizes, struct("source", "size"), _compute_quotas(sizes, mixture), "quota"
    )
    copies = _copy_count(col("quota"), mixture.seed).alias("copies")
    return with_quotas.select(
        "doc_id", "source", "size", "quota.source_size", "quota.target", copies
    )


def mix_sources(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Build the mix by repeating each row, unchanged, by its copy count from :func:`plan_mix`."""
    quota_col = unique_column_name(docs, "quota")
    copy_col = unique_column_name(docs, "copy")
    join_key = struct(*_source_and_size(size))
    with_quotas = join_as_struct(
        docs,
        join_key,
        _compute_quotas(_compute_doc_sizes(docs, size), mixture),
        quota_col,
    )
    repeats = array_repeat(lit(0), _copy_count(col(quota_col), mixture.seed))
    return with_quotas.withColumn(copy_col, explode(repeats)).drop(quota_col, copy_col)


def _source_and_size(size: Column) -> tuple[Column, Column]:
    token_count = greatest(size.cast("long"), lit(0))
    return col("source").cast("string").alias("source"), token_count.alias("size")


def _compute_doc_sizes(docs: DataFrame, size: Column) -> DataFrame:
    return store(docs.select("doc_id", *_source_and_size(size)), "sizes")


def _copy_count(quota: Column, seed: int) -> Column:
    extra_copy = when(shuffle_key("doc_id", seed) <= quota["last_draw"], 1).otherwise(0)
    return (quota["passes"] + extra_copy).cast("int")


def _compute_quotas(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute full ``passes`` and the extra-copy sampling cutoff per (source, size) ``key``."""
    histogram = store(sizes.groupBy("source", "size").count(), "lengths")
    sources = histogram.groupBy("source").agg(
        expr("sum(size * count)").alias("source_size")
    )
    targets = _allocate_token_targets(
        _add_source_weights(sources, mixture.weights), mixture
    )
    seeded_targets = targets.withColumn("seed", shuffle_key("source", mixture.seed))
    with_targets = lookup_join(histogram, seeded_targets, ["source"], "inner")
    quotas = store(
        with_targets.groupBy("source").applyInArrow(
            _compute_source_quotas, _QUOTAS_SCHEMA
        ),
        "quotas",
    )
    key_cols = ["source", "size"]
    sampling_keys = sizes.select(
        *key_cols, shuffle_key("doc_id", mixture.seed).alias("last_draw")
    )
    ranked = add_row_number(
        sampling_keys, ["last_draw"], key_cols, name="extra", start=1
    )
    return lookup_join(quotas, ranked, [*key_cols, "extra"]).select(
        struct(*key_cols).alias("key"), "source_size", "target", "passes", "last_draw"
    )


def _add_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        sources = lookup_join(sources, source_weights, ["source"])
        weight = col("weight")
    else:
        sources = add_row_number(sources, [asc_nulls_last("source")])
        weight = lit([float(value) for value in weights])[
            col("position") % len(weights)
        ]
    clamped_weight = greatest(weight.cast("double"), lit(0.0)).alias("weight")
    return store(sources.select("source", "source_size", clamped_weight), "sources")


def _allocate_token_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate tokens by water-filling until the budget is spent or every source is capped."""
    weight = col("weight")
    max_tokens = col("source_size") * float(mixture.max_passes)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > max_tokens
        capped_tokens = F.sum(when(is_capped, max_tokens).otherwise(0))
        remaining = F.sum("source_size") * float(mixture.budget) - capped_tokens
        next_tokens_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, max_tokens)
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_source_quotas(histogram: pa.Table) -> pa.Table:
    """Compute quotas for one source, which has under sqrt(2 * source_size) distinct lengths."""
    histogram = histogram.sort_by("size")
    source = histogram.slice(0, 1).to_pylist()[0]
    lengths = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    passes, remainder = divmod(round(source["target"]), max(source["source_size"], 1))
    rng = np.random.default_rng(source["seed"] % 2**64)
    extra = fit_budget(lengths, counts * (lengths > 0), remainder, rng)
    quotas = histogram.select(["source", "size", "source_size", "target"])
    return quotas.append_column("passes", [passes * (lengths > 0)]).append_column(
        "extra", [extra]
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document count per length whose token total is closest to ``budget``.

    All but the last ``KNAPSACK_TOKENS`` tokens are allocated proportionally, which preserves the
    source's length distribution. The knapsack table size is therefore bounded by that constant and
    the longest document, regardless of the budget.
    """
    proportional_budget = max(budget - KNAPSACK_TOKENS, 0)
    expected_counts = counts * (proportional_budget / max(int(lengths @ counts), 1))
    selected = np.floor(expected_counts).astype(np.int64)
    rounded_down = np.flatnonzero(expected_counts > selected)
    fraction = (expected_counts - selected)[rounded_down]
    uniform = rng.random(len(rounded_down))
    order = rounded_down[
        np.argsort(uniform * (1 - fraction) / ((1 - uniform) * fraction))
    ]
    selected[
        order[np.cumsum(lengths[order]) <= proportional_budget - lengths @ selected]
    ] += 1
    remaining = budget - int(lengths @ selected)
    return selected + closest_subset_sum(lengths, counts - selected, remaining, rng)


def closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve the bounded knapsack for the counts whose total is closest to ``budget``.

    Ties go to the lower total.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros((len(reachable), 2), np.int32)
    for index, num_docs in _binary_split_counts(counts, rng):
        if reachable[budget]:
            break
        tokens = int(lengths[index]) * num_docs
        if 0 < tokens < len(reachable):
            new_totals = tokens + np.flatnonzero(
                reachable[:-tokens] & ~reachable[tokens:]
            )
            reachable[new_totals], backpointers[new_totals] = True, (index, num_docs)
    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        index, num_docs = backpointers[total]
        selected[index] += num_docs
        total -= lengths[index] * num_docs
    return selected


def _binary_split_counts(
    counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int]]:
    """Split each count into groups of 1, 2, 4, ... so that any smaller count is a subset sum."""
    remaining = counts.copy()
    for power in range(math.ceil(math.log2(counts.max(initial=0) + 1))):
        for index in rng.permutation(np.flatnonzero(remaining)).tolist():
            num_docs = min(1 << power, int(remaining[index]))
            remaining[index] -= num_docs
            yield index, num_docs
