"""Near-duplicate detection using HyperMinHash LSH, verified against full shingle sets.

Candidate pairs are never materialised as a table:

1. Documents with identical shingle sets collapse into one *node*, identified by their smallest id.
2. Nodes that match on a band of registers share an LSH bucket. Each bucket is merged into the
   *candidate group* (``circle``) of its best-connected node, so a cluster of duplicates is shuffled
   once rather than once per band.
3. A task filters a group's pairs by estimated similarity, verifies the remaining ones against their
   full shingle sets, and emits only a spanning forest of the edges.
4. Groups too large for one task are pruned using exact bounds and split into blocks.
5. A connected-components pass merges the forests.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthmart.llm import hyperminhash
from hearthmart.llm.components import connected_components
from hearthmart.llm.frames import (
    add_fields,
    deduplicate_by_id,
    with_group_totals,
    filter_by_ids,
)
from hearthmart.llm.words import lengths_to_offsets, measure_texts, text_bytes
from hearthmart.operators.joins import lookup_join, measured
from hearthmart.workspace import store

_SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"sketch": pa.binary(), "shingles": pa.list_(pa.int64())}
)
_NODE_LOAD = 1_000
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``similarity`` is the minimum Jaccard index between sets of ``shingle_words``-word shingles.
    ``miss_rate`` is the nominal false-negative rate for a pair exactly at that threshold; LSH bands
    are as selective as it allows. Each task holds up to two blocks of about ``block_shingles``
    shingles. The block size does not affect which documents match.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-7
    block_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError("shingle_words must be positive and similarity in (0, 1]")

    def reached[T: (Column, np.ndarray)](self, intersection: T, union: T) -> T:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    Null texts and texts without words have no shingles and match nothing; long texts are not
    truncated. Rows are deduplicated by id first. Rows with a null id match nothing, have a null
    component and are kept. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(deduplicate_by_id(docs.select("doc_id", "text")), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`group_near_duplicates`."""
    unique_docs = deduplicate_by_id(docs)
    groups = _assign_components(unique_docs.select("doc_id", "text"), config)
    return filter_by_ids(
        unique_docs, groups.filter(~col("kept")).select("doc_id"), "left_anti"
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = store(_compute_sketches(docs, config), "sketches")
    nodes = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "sketch")
        .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
    )
    nodes = store(nodes, "nodes")
    members = store(_assign_lsh_buckets(nodes, config), "circles")
    shingle_sets = store(_compute_shingle_sets(docs, members, config), "shingles")
    components = connected_components(_find_edges(members, shingle_sets, config))
    labels = nodes.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return lookup_join(sketches, labels, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict[str, list]:
        shingle_sets = hyperminhash.shingle_sets(texts, config.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "sketch": [
                registers.tobytes() for registers in hyperminhash.sketch(shingle_sets)
            ],
        }

    return add_fields(
        docs, measure_texts(sketch_batch, _SKETCH_SCHEMA), _SKETCH_SCHEMA.names
    ).drop("text")


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each member's ``sketch``, ``shingles`` and single-task candidate groups (``circles``).

    A node belongs to at most one group per band. Storing that list with its shingle set lets the
    set reach all of those groups in a single shuffle.
    """

    def shingle_batch(texts: pa.Array) -> dict[str, list]:
        shingle_sets = hyperminhash.shingle_sets(texts, config.shingle_words)
        return {
            "shingles": shingle_sets,
            "sketch": [row.tobytes() for row in hyperminhash.sketch(shingle_sets)],
        }

    group_ids = collect_list(when(col("fits"), col("circle"))).alias("circles")
    candidate_nodes = measured(members.groupBy("node").agg(group_ids))
    candidate_docs = docs.join(candidate_nodes, col("doc_id") == col("node"))
    shingle_sets = add_fields(
        candidate_docs,
        measure_texts(shingle_batch, _SHINGLE_SET_SCHEMA),
        _SHINGLE_SET_SCHEMA.names,
    )
    return shingle_sets.select("node", "circles", *_SHINGLE_SET_SCHEMA.names)


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return text_bytes(sketches)[0].view(np.uint16).reshape(-1, hyperminhash.BUCKETS)


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign nodes to LSH buckets and merge the buckets into candidate groups.

    Returns the group id (``circle``), ``node``, its ``size`` and whether the group ``fits`` in one
    task.
    """
    width = hyperminhash.band_width(config.similarity, config.miss_rate)

    @arrow_udf("array<long>")
    def hash_bands(sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(_decode_registers(sketches), width)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    node_buckets = nodes.select(
        col("node").cast("long"), explode(hash_bands("sketch")).alias("bucket")
    )
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    bucket_members = store(
        lookup_join(node_buckets, measured(shared_buckets), ["bucket"], "inner"),
        "buckets",
    )
    with_degrees = with_group_totals(
        bucket_members, ["node"], F.sum("count").alias("neighbours")
    )
    representative = F.max(struct("neighbours", "node"))["node"].alias("circle")
    with_groups = lookup_join(
        bucket_members,
        with_degrees.groupBy("bucket").agg(representative),
        ["bucket"],
        "inner",
    )
    members = (
        with_groups.select("circle", "node")
        .distinct()
        .join(nodes.select("node", "size"), "node")
    )
    fits_in_task = F.sum(col("size") + _NODE_LOAD) <= config.block_shingles
    return with_group_totals(members, ["circle"], fits_in_task.alias("fits"))


def _find_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a subset of verified edges that preserves connectivity within each candidate group."""
    small_groups = shingle_sets.selectExpr(
        "node", *_SHINGLE_SET_SCHEMA.names, "explode(circles) AS cell", "0 AS block"
    )
    edges = _compare_block_pairs(small_groups, config)
    large_groups = members.filter("NOT fits")
    if large_groups.isEmpty():
        return edges
    candidates = store(
        _compare_with_representative(
            _prune_candidates(large_groups, shingle_sets, config), shingle_sets, config
        ),
        "crowds",
    )
    core_edges = candidates.filter("in_core AND node != circle").select(
        greatest("node", "circle"), least("node", "circle")
    )
    block_pairs = _assign_block_pairs(candidates, config).join(
        shingle_sets.drop("circles"), "node"
    )
    return edges.union(core_edges).union(_compare_block_pairs(block_pairs, config))


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold.

    This eliminates candidate groups caused by common boilerplate in otherwise unrelated texts.
    """
    shingles = shingle_sets.join(members, "node", "left_semi").select(
        "node", explode("shingles")
    )
    frequencies = shingles.groupBy("col").agg(
        F.min("node").alias("node"), count("*").alias("held")
    )
    unshared_counts = (
        frequencies.filter("held = 1").groupBy("node").agg(count("*").alias("private"))
    )
    with_min_size = with_group_totals(
        members, ["circle"], F.min("size").alias("smallest")
    )
    max_intersection = col("size") - coalesce("private", lit(0))
    min_union = col("size") + greatest(col("smallest") - max_intersection, lit(0))
    candidates = with_min_size.join(unshared_counts, "node", "left").filter(
        config.reached(max_intersection, min_union)
    )
    return candidates.select("circle", "node")


def _compare_with_representative(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Flag members as ``in_core`` if they match their candidate group's representative node."""
    representatives = shingle_sets.select(
        col("node").alias("circle"), col("shingles").alias("leading")
    )
    representatives = measured(
        representatives.join(members.select("circle").distinct(), "circle", "left_semi")
    )
    pairs = lookup_join(
        members.join(shingle_sets, "node"), representatives, ["circle"], "inner"
    )
    size = F.size("shingles").cast("long")
    intersection = F.size(array_intersect("shingles", "leading")).cast("long")
    is_match = config.reached(intersection, size + F.size("leading") - intersection)
    return pairs.select("circle", "node", size.alias("size"), is_match.alias("in_core"))


def _assign_block_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition members into blocks and replicate each block to its block pairs (``cell``).

    Core members are already connected, so their blocks, which have negative ids, are paired only
    with outer (non-core) blocks.
    """
    in_core = col("in_core")

    def count_blocks(condition: Column) -> Column:
        load = F.sum(when(condition, col("size") + _NODE_LOAD).otherwise(0))
        return least(ceil(load / config.block_shingles), count_if(condition))

    block_counts = count_blocks(in_core).alias("core_blocks"), count_blocks(
        ~in_core
    ).alias("outer_blocks")
    with_counts = with_group_totals(members, ["circle"], *block_counts).filter(
        "outer_blocks > 0"
    )
    node_hash = xxhash64("node")
    core_block = -1 - pmod(node_hash, "core_blocks")
    outer_block = pmod(node_hash, "outer_blocks")
    block = when(in_core, core_block).otherwise(outer_block)
    first_paired_block = when(in_core, 0).otherwise(-col("core_blocks"))
    paired_block = explode(sequence(first_paired_block, col("outer_blocks") - 1))
    block_pairs = with_counts.select(
        "circle", "node", block.alias("block"), paired_block.alias("met")
    )
    pair_key = concat_ws(":", "circle", least("block", "met"), greatest("block", "met"))
    return block_pairs.select("node", pair_key.alias("cell"), "block")


def _compare_block_pairs(block_pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("node")
        nodes = block_pair["node"].to_numpy()
        roots = nodes[_find_local_components(block_pair, config)]
        return pa.table({"high": nodes[roots != nodes], "low": roots[roots != nodes]})

    return block_pairs.groupBy("cell").applyInArrow(
        build_spanning_forest, "high long, low long"
    )


def _find_local_components(
    block_pair: pa.Table, config: SimilarityConfig
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within a block pair.

    Skips comparisons between rows that are already connected and, when there are two distinct
    blocks, between rows in the same block.
    """
    registers = _decode_registers(block_pair["sketch"].combine_chunks())
    shingle_sets = block_pair["shingles"].to_numpy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    blocks = block_pair["block"].to_numpy()
    sides = blocks if blocks.min() < blocks.max() else np.arange(len(block_pair))
    roots = np.arange(len(block_pair))
    for row in range(len(block_pair) - 1):
        candidates = row + np.flatnonzero(
            (roots[row:] != roots[row]) & (sides[row:] != sides[row])
        )
        estimate, bucket_counts = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimate >= _similarity_lower_bound(config.similarity, bucket_counts)
        ]
        if len(candidates):
            intersection = _count_shared_shingles(
                shingle_sets[row], shingle_sets[candidates], sizes[candidates]
            )
            matches = candidates[
                config.reached(
                    intersection, sizes[row] + sizes[candidates] - intersection
                )
            ]
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots


def _similarity_lower_bound(similarity: float, bucket_counts: np.ndarray) -> np.ndarray:
    """Return the Jaccard estimate cutoff that rejects about one true match in a million."""
    standard_error = np.sqrt(similarity * (1 - similarity) / bucket_counts)
    return similarity - _STANDARD_ERRORS * standard_error - 1 / bucket_counts


def _count_shared_shingles(
    shingles: np.ndarray, other_sets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    probes = np.concatenate(other_sets)
    found = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(found, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
