"""Histogram-based regression trees, trained on rows that are packed once and cached.

Trees trained together share one Spark job per level: tasks aggregate residuals by node, feature
and bin, and only those histograms are merged. Threshold and split selection follow the rules of
MLlib's trees.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit, sequence

from hearthmart.functions.sql_text import literal

# A leaf value, or (feature, threshold, left, right). Values <= threshold go to the left subtree.
type Tree = float | tuple[int, float, Tree, Tree]

DEFAULT_BINS = 32
# As in MLlib, thresholds are quantiles of about this many rows. Splits are scored on all rows.
THRESHOLD_ROWS = 10_000

# Maximum number of node histograms, across all tasks, to merge with reduce instead of treeReduce.
_MERGED_AT_ONCE = 400
# Row count from which it is faster to aggregate two codes at once in a joint histogram.
PAIRED_ROWS = 1_500
_BLOCK_ROWS = 130_000


@dataclass(frozen=True)
class PackedRows:
    """A columnar block of rows. Bundled features share a mixed-radix code, one digit per feature.

    Feature ``f`` is the digit with place value ``steps[f]`` in ``codes[homes[f]]``, and digit ``d``
    decodes to ``levels[f][d]``. Bundling lets one pass over the rows aggregate many features.
    Bundles hold multiple features only after :meth:`binned`, when ``bins[f, c]`` is the feature's
    digit in code ``c``.
    ``predictions`` has one row per boosted model trained on this block.
    ``seen`` holds a bit-packed row sampling mask for each upcoming tree.
    Until those masks are drawn, ``keys`` holds the per-row key that determines sampling.
    """

    levels: Sequence[np.ndarray]
    homes: np.ndarray
    steps: np.ndarray
    codes: Sequence[np.ndarray]
    labels: np.ndarray
    predictions: np.ndarray
    seen: np.ndarray
    bins: np.ndarray | None = None
    keys: np.ndarray | None = None

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> PackedRows:
        """Pack a non-empty batch of sparse features, ``label`` and the ``seen`` list column."""
        indices, values = (
            rows[name].flatten().to_numpy() for name in ("indices", "values")
        )
        labels = rows["label"].to_numpy(zero_copy_only=False)
        if not (np.isfinite(labels).all() and np.isfinite(values).all()):
            raise ValueError("Labels and features must be finite numbers.")
        row_ids = pc.list_parent_indices(rows["indices"]).to_numpy()
        width = rows["width"][0].as_py()
        order = np.argsort(indices.astype(np.min_scalar_type(width)), kind="stable")
        levels = [np.zeros(1)] * width
        codes = [np.zeros(len(rows), np.uint8)] * width
        for feature, entries in enumerate(
            np.split(order, np.bincount(indices).cumsum())
        ):
            if len(entries):
                feature_values = values.take(entries)
                levels[feature] = uniques = np.unique(np.append(feature_values, 0.0))
                dtype = np.min_scalar_type(len(uniques))
                codes[feature] = np.full(len(rows), uniques.searchsorted(0.0), dtype)
                codes[feature][row_ids.take(entries)] = uniques.searchsorted(
                    feature_values
                )
        masks = (
            rows["seen"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        )
        unbundled = (np.arange(width), np.ones(width, int))
        bitmasks = np.packbits(masks.T, axis=1)
        return cls(
            levels, *unbundled, codes, labels, np.empty((0, len(rows))), bitmasks
        )

    @classmethod
    def recoded(cls, blocks: Sequence[PackedRows]) -> PackedRows:
        """Concatenate unbinned ``blocks``, re-encoding their features with common levels."""
        levels, codes = [], []
        for feature in range(len(blocks[0].levels)):
            column = np.concatenate([block.column(feature) for block in blocks])
            uniques, code = np.unique(column, return_inverse=True)
            levels.append(uniques)
            codes.append(code.astype(np.min_scalar_type(len(uniques))))
        merged = cls.joined([replace(block, codes=[]) for block in blocks])
        return replace(merged, levels=levels, codes=codes)

    @classmethod
    def joined(cls, blocks: Sequence[PackedRows]) -> PackedRows:
        """Concatenate ``blocks`` that were :meth:`binned` with the same bin edges."""
        masks = [
            np.unpackbits(block.seen, axis=1, count=len(block.labels))
            for block in blocks
        ]
        return replace(
            blocks[0],
            codes=np.hstack([block.codes for block in blocks]),
            labels=np.concatenate([block.labels for block in blocks]),
            predictions=np.hstack([block.predictions for block in blocks]),
            seen=np.packbits(np.hstack(masks), axis=1),
        )

    def taken(self, rows: np.ndarray) -> PackedRows:
        """Select the rows at the indices ``rows``, dropping their sampling keys."""
        codes = [code.take(rows, mode="clip") for code in self.codes]
        return replace(
            self,
            codes=codes if self.bins is None else np.array(codes),
            labels=self.labels.take(rows),
            predictions=self.predictions.take(rows, axis=1),
            seen=np.packbits(
                np.unpackbits(self.seen, axis=1).take(rows, axis=1), axis=1
            ),
            keys=None,
        )

    def column(self, feature: int) -> np.ndarray:
        """Decode the values of a feature. The block must be unbinned."""
        return self.levels[feature].take(self.codes[feature], mode="clip")

    def binned(self, bin_edges: Sequence[np.ndarray]) -> PackedRows:
        """Discretise this unbinned block with ``bin_edges`` and bundle its features."""
        num_bins = np.array([len(edges) + 1 for edges in bin_edges])
        bundle_ids = np.zeros_like(num_bins)
        strides = np.ones_like(num_bins)
        bundle = 0
        stride = 1
        for feature in num_bins.argsort(kind="stable"):
            if stride * num_bins[feature] > DEFAULT_BINS:
                bundle, stride = bundle + 1, 1
            bundle_ids[feature], strides[feature] = bundle, stride
            stride *= num_bins[feature]
        codes = np.zeros((bundle + 1, len(self.labels)), np.uint8)
        for feature, edges in enumerate(bin_edges):
            if len(edges) == 1:
                digits = self.beyond(feature, edges[0]).view(np.uint8) * int(
                    strides[feature]
                )
            else:
                by_level = edges.searchsorted(self.levels[feature]) * strides[feature]
                digits = by_level.astype(np.uint8).take(
                    self.codes[feature], mode="clip"
                )
            codes[bundle_ids[feature]] += digits
        return replace(
            self,
            levels=[np.append(edges, np.inf) for edges in bin_edges],
            homes=bundle_ids,
            steps=strides,
            codes=codes,
            bins=(
                np.arange(DEFAULT_BINS) // strides[:, None] % num_bins[:, None]
            ).astype(np.uint8),
        )

    @cached_property
    def _paired_codes(self) -> list[np.ndarray]:
        return [_combine_code_pair(pair) for pair in itertools.batched(self.codes, 2)]

    def beyond(
        self, feature: int, threshold: float, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of ``feature > threshold`` for the sorted indices ``rows``, or all rows."""
        code = _take_rows(self.codes[self.homes[feature]], rows)
        levels = self.levels[feature]
        stride = int(self.steps[feature])
        # A higher-order digit in the same code would at least double its range.
        if 2 * (modulus := stride * len(levels)) <= DEFAULT_BINS:
            code = code - code // modulus * modulus
        return code >= stride * int(levels.searchsorted(threshold, "right"))

    def deal(
        self, routing_tree: Tree, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition ``rows`` by leaf; yield each non-negative leaf and its rows, left to right."""
        if isinstance(routing_tree, float):
            if routing_tree >= 0:
                yield int(routing_tree), rows
            return
        feature, threshold, left, right = routing_tree
        right_mask = self.beyond(feature, threshold, rows)
        yield from self.deal(left, rows.compress(~right_mask))
        yield from self.deal(right, rows.compress(right_mask))

    def node_sums(
        self, features: np.ndarray, rows: np.ndarray, tallies: np.ndarray
    ) -> np.ndarray:
        """Return the count and residual sum of binned ``rows`` per feature and bin.

        ``tallies`` is the output of :func:`pack_residual_stats`.
        """
        bundles, inverse = np.unique(self.homes[features], return_inverse=True)
        by_code = self.code_sums(bundles, rows, tallies)
        sums = _sum_by_bin(self.bins[features], by_code[inverse].ravel())
        return np.array([sums.real, sums.imag])

    def code_sums(
        self, bundles: np.ndarray, rows: np.ndarray, tallies: np.ndarray
    ) -> np.ndarray:
        """Sum the ``tallies`` of binned ``rows`` by bundle and code."""
        tallies = tallies.take(rows)
        if len(rows) < PAIRED_ROWS:
            codes = self.codes.take(bundles[:, None] * self.codes.shape[1] + rows)
            return _sum_by_bin(codes, np.tile(tallies, len(bundles)))
        pairs = list(itertools.batched(bundles, 2))
        indices = np.empty(len(rows), np.intp)
        joint_histograms = np.zeros((len(pairs), DEFAULT_BINS, DEFAULT_BINS), complex)
        uses_all_bundles = np.array_equal(bundles, np.arange(len(self.codes)))
        for i, (histogram, pair) in enumerate(zip(joint_histograms, pairs)):
            if uses_all_bundles:
                indices[:] = _take_rows(self._paired_codes[i], rows)
            else:
                indices[:] = _combine_code_pair(
                    [_take_rows(self.codes[bundle], rows) for bundle in pair]
                )
            np.add.at(histogram.ravel(), indices, tallies)
        by_code = np.hstack(
            [joint_histograms.sum(axis=2), joint_histograms.sum(axis=1)]
        )
        return by_code.reshape(-1, DEFAULT_BINS)[: len(bundles)]

    def seen_by(self, mask_idx: int) -> np.ndarray:
        """Return the indices of the rows selected by the sampling mask ``seen[mask_idx]``."""
        return np.flatnonzero(
            np.unpackbits(self.seen[mask_idx], count=len(self.labels)).view(bool)
        )

    def leaves(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf values of ``tree`` and the leaf index of each row."""
        values = []
        index_type = np.min_scalar_type(_leaf_count(tree)).type

        def assign_leaves(node: Tree) -> np.ndarray:
            if isinstance(node, float):
                values.append(node)
                return index_type(len(values) - 1)
            feature, threshold, *children = node
            left, right = map(assign_leaves, children)
            return left + self.beyond(feature, threshold).view(np.uint8) * (
                right - left
            )

        leaf_indices = np.broadcast_to(assign_leaves(tree), len(self.labels))
        return np.array(values), leaf_indices

    def after(self, model: int, trees: Sequence[Tree]) -> np.ndarray:
        """Return a model's predictions plus the outputs of ``trees``."""
        predictions = self.predictions[model]
        for tree in trees:
            predictions = predictions + np.take(*self.leaves(tree))
        return predictions

    def thresholds(self, feature: int, rows: np.ndarray | slice) -> np.ndarray:
        """Return midpoints between feature values that split ``rows`` into quantile bins."""
        counts = np.bincount(
            self.codes[feature][rows], minlength=len(self.levels[feature])
        )
        values = self.levels[feature][counts > 0]
        counts = counts[counts > 0]
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) <= DEFAULT_BINS:
            return midpoints
        cum_counts = counts.cumsum()
        bin_ids = np.arange(1, DEFAULT_BINS)
        targets = bin_ids * cum_counts[-1] / DEFAULT_BINS
        nearest = np.searchsorted(
            (cum_counts[:-1] + cum_counts[1:]) / 2, targets, "right"
        )
        distinct = np.maximum.accumulate(nearest - bin_ids) + bin_ids
        return midpoints[distinct[distinct < len(midpoints)]]


def _take_rows(code: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return (
        code if rows is None or len(rows) == len(code) else code.take(rows, mode="wrap")
    )


def _combine_code_pair(codes: Sequence[np.ndarray]) -> np.ndarray:
    return codes[0] * np.uint16(DEFAULT_BINS) + codes[-1]


def _leaf_count(tree: Tree) -> int:
    return 1 if isinstance(tree, float) else sum(map(_leaf_count, tree[2:]))


def _sum_by_bin(bins: np.ndarray, tallies: np.ndarray) -> np.ndarray:
    """Build one histogram per row of ``bins``, weighted by the corresponding ``tallies``."""
    sums = np.zeros(len(bins) * DEFAULT_BINS, complex)
    np.add.at(
        sums, (bins + np.arange(0, len(sums), DEFAULT_BINS)[:, None]).ravel(), tallies
    )
    return sums.reshape(-1, DEFAULT_BINS)


def pack_residual_stats(
    residuals: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Pack each row's count and residual sum into a complex number, so one addition sums both."""
    stats = np.empty(len(residuals), complex)
    stats.real, stats.imag = counts, counts * residuals
    return stats


def exact_quantisation_step(magnitude: float | None) -> float:
    """Return the smallest step whose multiples sum exactly, up to a few times ``magnitude``.

    Residuals quantised to this step give the same sums in any order, so tie-breaking between splits
    does not depend on partitioning or task completion order.
    """
    return math.ulp(4 * (magnitude or 1.0))


def count_rows(blocks: RDD[dict], mask_idx: int) -> list[int]:
    """Count the rows selected by sampling mask ``mask_idx`` in each partition."""
    block_counts = blocks.map(
        lambda fields: int(np.bitwise_count(fields["seen"][mask_idx]).sum())
    )
    return block_counts.mapPartitions(lambda counts: [sum(counts)]).collect()


def sample_rows(
    blocks: RDD[dict], mask_idx: int, sizes: Sequence[int], seed: int
) -> PackedRows:
    """Sample the rows counted by :func:`count_rows` for computing candidate split thresholds."""
    partitions_df = SparkSession.active().range(len(sizes), numPartitions=len(sizes))
    size = get(expr(literal(sizes)), col("id").cast("int"))
    index_df = partitions_df.filter(size > 0).select(
        "id", explode(sequence(lit(0), size - 1))
    )
    sample = index_df.sample(min(THRESHOLD_ROWS / sum(sizes), 1.0), seed).toArrow()
    partition_ids, positions = (column.to_numpy() for column in sample.columns)

    def sample_partition(
        partition_id: int, partition: Iterable[dict]
    ) -> Iterator[dict]:
        offsets = positions[partition_ids == partition_id]
        sampled_blocks = []
        for fields in partition:
            block = PackedRows(**fields)
            rows = block.seen_by(mask_idx)
            if len(sampled_rows := rows[offsets[offsets < len(rows)]]):
                sampled_blocks.append(block.taken(sampled_rows))
            offsets = offsets[offsets >= len(rows)] - len(rows)
        if sampled_blocks:
            yield vars(PackedRows.recoded(sampled_blocks))

    partition_samples = blocks.mapPartitionsWithIndex(sample_partition).collect()
    return PackedRows.recoded([PackedRows(**fields) for fields in partition_samples])


def prepare_training_blocks(
    blocks: RDD[dict],
    base_scores: Sequence[float],
    bin_edges: Sequence[np.ndarray] | None,
    num_partitions: int | None = None,
) -> RDD[dict]:
    """Filter unbinned ``blocks`` to rows in any sampling mask, with ``base_scores`` as predictions.

    If all trees share ``bin_edges``, rows are binned before any shuffle, which makes them much
    smaller. They are then spread evenly over ``num_partitions``, if given, and concatenated into
    larger blocks.
    """

    def prepare_block(fields: dict) -> Iterator[dict]:
        block = PackedRows(**fields)
        if len(rows := np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(block.seen)))):
            block = (block if bin_edges is None else block.binned(bin_edges)).taken(
                rows
            )
            yield vars(block) | {
                "predictions": np.outer(base_scores, np.ones(len(rows)))
            }

    def coalesce_blocks(partition: Iterable[dict]) -> Iterator[dict]:
        buffer, size = [], 0
        for fields in partition:
            buffer.append(PackedRows(**fields))
            size += len(fields["labels"])
            while size > _BLOCK_ROWS:
                block = PackedRows.joined(buffer)
                yield vars(block.taken(np.arange(_BLOCK_ROWS)))
                buffer = [block.taken(np.arange(_BLOCK_ROWS, size))]
                size = size - _BLOCK_ROWS
        if buffer:
            yield vars(PackedRows.joined(buffer))

    packed = blocks.flatMap(prepare_block)
    if num_partitions:
        keyed = packed.mapPartitionsWithIndex(
            lambda i, partition: enumerate(partition, start=i)
        )
        packed = keyed.partitionBy(num_partitions, int).values()
    return packed if bin_edges is None else packed.mapPartitions(coalesce_blocks)


def apply_trees(blocks: RDD[dict], trees: Sequence[Sequence[Tree]]) -> RDD[dict]:
    """Return ``blocks`` with the outputs of each model's ``trees`` added to its predictions."""

    def update_predictions(fields: dict) -> dict:
        block = PackedRows(**fields)
        return fields | {
            "predictions": np.array([block.after(*item) for item in enumerate(trees)])
        }

    return blocks.map(update_predictions)


def mean_squared_error(blocks: RDD[dict], mask_idx: int) -> float:
    """Return the first model's MSE on the rows in mask ``mask_idx``, or 0 if there are none."""

    def compute_error_stats(fields: dict) -> np.ndarray:
        block = PackedRows(**fields)
        residuals = (block.labels - block.predictions[0])[block.seen_by(mask_idx)]
        return np.array([np.square(residuals).sum(), len(residuals)])

    sum_sq, count = blocks.map(compute_error_stats).sum()
    return float(sum_sq / max(count, 1))


def _used_bin_mask(thresholds: Mapping[int, np.ndarray]) -> np.ndarray:
    return (
        np.arange(DEFAULT_BINS)
        <= np.array([len(edges) for edges in thresholds.values()])[:, None]
    )


def _build_binned_histograms(
    features: np.ndarray,
    block: PackedRows,
    nodes: Sequence[np.ndarray],
    tallies: np.ndarray,
) -> np.ndarray:
    """Compute the count and residual sum for each used bin of each node's ``features``."""
    bin_mask = np.arange(DEFAULT_BINS) <= block.bins.max(axis=1, keepdims=True)
    pairs = zip(features, nodes, strict=True)
    return np.hstack(
        [block.node_sums(ids, rows, tallies)[:, bin_mask[ids]] for ids, rows in pairs]
    )


def _build_unbinned_histograms(
    thresholds: Mapping[int, np.ndarray],
    block: PackedRows,
    nodes: Sequence[np.ndarray],
    tallies: np.ndarray,
) -> np.ndarray:
    """Compute count, sum and sum of squares per node and used bin, with per-tree ``thresholds``."""
    rows = np.concatenate(nodes)
    size = len(nodes) * DEFAULT_BINS
    offsets = np.arange(0, size, DEFAULT_BINS).repeat(
        [len(node_rows) for node_rows in nodes]
    )
    residuals = tallies.imag[rows]
    sums = np.zeros((3, len(nodes), len(thresholds), DEFAULT_BINS))
    powers = None, residuals, residuals * residuals
    for i, (feature, edges) in enumerate(thresholds.items()):
        bins = offsets + edges.searchsorted(block.levels[feature]).take(
            block.codes[feature][rows]
        )
        for power, weights in enumerate(powers):
            sums[power, :, i] = np.bincount(bins, weights, size).reshape(
                -1, DEFAULT_BINS
            )
    return sums[:, :, _used_bin_mask(thresholds)].reshape(3, -1)


def _compute_partial_histograms(
    requests: Sequence[tuple], task: int, blocks: Iterable[dict]
) -> Iterator[list[np.ndarray]]:
    """Compute one partition's partial histograms for each :meth:`TreeBuilder.request`."""
    sums = [0.0] * len(requests)
    for block_idx, fields in enumerate(blocks):
        block = PackedRows(**fields)
        for i, (get_examples, routing_tree, aggregate, _) in enumerate(requests):
            rows, stats = get_examples(block, (task, block_idx))
            sums[i] += aggregate(
                block, [ids for _, ids in block.deal(routing_tree, rows)], stats
            )
    yield sums


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _split_gains(total: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return each split's variance reduction. Given sums of squares, rounding matches MLlib."""
    if len(total) == 3:
        child_impurities = [
            child[0] / total[0] * _variance(child) for child in (low, high)
        ]
        return _variance(total) - child_impurities[0] - child_impurities[1]
    return low[0] * high[0] / total[0] ** 2 * (low[1] / low[0] - high[1] / high[0]) ** 2


@dataclass(frozen=True)
class SplitRule:
    """Variance-reduction split criterion that requires at least ``leaf_rows`` rows per child.

    For 0/1 labels, variance is half the Gini impurity and ``positive_weight`` weights class 1.
    """

    leaf_rows: int = 1
    positive_weight: float = 1.0

    def weighted(self, sums: np.ndarray) -> np.ndarray:
        """Apply class weights to the counts and sums."""
        if self.positive_weight == 1:
            return sums
        positive = self.positive_weight * sums[1]
        return np.array([sums[0] - sums[1] + positive, positive])

    def mean(self, total: np.ndarray) -> float:
        """Return the weighted mean of a node, or 0 if it is empty."""
        weight, weighted_sum = self.weighted(total)[:2]
        return float(weighted_sum / (weight or 1))

    def best(
        self, sums: np.ndarray, total: np.ndarray
    ) -> tuple[float, int, int, list[np.ndarray]]:
        """Return the gain, column, bin and child totals of the best split in a node's histogram."""
        cum_sums = sums.cumsum(axis=-1)
        columns, bins = np.nonzero(
            np.minimum(cum_sums[0], total[0] - cum_sums[0]) >= max(self.leaf_rows, 1)
        )
        if not len(bins):
            return 0.0, 0, 0, []
        left = cum_sums[:, columns, bins]
        gain, best, child_totals = self.choose(
            total, left, cum_sums[:, columns, -1] - left
        )
        return gain, columns[best], bins[best], child_totals

    def choose(
        self, total: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[float, int, list[np.ndarray]]:
        """Return the gain, index and child totals of the best candidate split.

        ``low`` and ``high`` hold the left and right child totals of each candidate.
        """
        gains = _split_gains(
            self.weighted(total), self.weighted(low), self.weighted(high)
        )
        best = gains.argmax()
        return float(gains[best]), best, [low[:, best].copy(), high[:, best].copy()]


def features_per_split(strategy: int | float | str, width: int) -> int:
    """Resolve a count, fraction or MLlib strategy name to a number of features out of ``width``."""
    presets = {
        "all": width,
        "sqrt": width**0.5,
        "log2": math.log2(width),
        "onethird": width / 3,
    }
    spec = str(strategy).lower().replace("auto", "all")
    if spec.isdigit():
        return int(spec)
    return max(math.ceil(presets[spec] if spec in presets else float(spec) * width), 1)


def should_use_histogram_subtraction(max_features: int, width: int) -> bool:
    """Return whether to aggregate all features, so the larger sibling follows by subtraction."""
    # A quarter of the features already span about half of the bundles.
    return 4 * max_features > width


@dataclass
class TreeBuilder:
    """Builds a tree level by level. Node 1 is the root, and the children of n are 2n and 2n + 1.

    ``examples`` maps a block and its (partition, block) index to the training row indices and every
    row's :func:`pack_residual_stats` value. Each split considers ``per_split`` features from
    ``thresholds``; ``binned`` indicates that the blocks are already binned by those thresholds.
    Non-root nodes with at most ``small_rows`` rows are added to ``small_nodes`` instead of split.
    """

    examples: Callable[[PackedRows, tuple[int, int]], tuple[np.ndarray, np.ndarray]]
    thresholds: Mapping[int, np.ndarray]
    per_split: int
    random: np.random.Generator
    depth: int
    rule: SplitRule
    min_gain: float = 0.0
    small_rows: int = 0
    binned: bool = True

    def __post_init__(self) -> None:
        self.open_nodes, self.small_nodes = [1], []
        self.splits: dict[int, tuple[int, float]] = {}
        self.totals: dict[int, np.ndarray] = {}
        self.gains: Counter[int] = Counter()
        self._parents: dict[int, np.ndarray] = {}
        self._features, self._used = np.array(list(self.thresholds)), _used_bin_mask(
            self.thresholds
        )
        self._counts_all = not self.binned or should_use_histogram_subtraction(
            self.per_split, len(self.thresholds)
        )
        self._tried = {1: self._draw()}

    def nested(self, leaf_fn: Callable[[int], Tree], node: int = 1) -> Tree:
        """Convert the splits to a nested tree, calling ``leaf_fn`` for each unsplit node."""
        if node not in self.splits:
            return leaf_fn(node)
        return (
            *self.splits[node],
            self.nested(leaf_fn, 2 * node),
            self.nested(leaf_fn, 2 * node + 1),
        )

    def routes(self, nodes: Sequence[int]) -> Tree:
        """Build a routing tree that maps each row to its node's index in ``nodes``, or -1."""
        node_indices = {node: float(i) for i, node in enumerate(nodes)}
        return self.nested(lambda node: node_indices.get(node, -1.0))

    def mean(self, node: int) -> float:
        """Return the mean residual of a node."""
        return self.rule.mean(self.totals[node])

    def shares(self) -> dict[int, float]:
        """Return feature importances as fractions of the total gain."""
        total = self.gains.total()
        return {feature: gain / total for feature, gain in sorted(self.gains.items())}

    def request(self) -> tuple:
        """Return the next level's ``examples``, routing tree, histogram function and node count."""
        nodes = self._counted()
        if self.binned:
            features = np.array([self._features[self._columns(node)] for node in nodes])
            aggregate = partial(_build_binned_histograms, features)
        else:
            aggregate = partial(_build_unbinned_histograms, self.thresholds)
        return self.examples, self.routes(nodes), aggregate, len(nodes)

    def split(self, merged: np.ndarray) -> None:
        """Split the open nodes using the merged histograms computed for :meth:`request`."""
        bin_masks = {node: self._used[self._columns(node)] for node in self.open_nodes}
        end_offsets = np.cumsum([bin_masks[node].sum() for node in self._counted()])
        hists = dict(zip(self._counted(), np.hsplit(merged, end_offsets)))
        hists |= {
            node: parent - hists[node ^ 1] for node, parent in self._parents.items()
        }
        self.open_nodes, self._parents = [], {}
        for node in sorted(hists):
            sums = np.zeros((len(merged), *bin_masks[node].shape))
            sums[:, bin_masks[node]] = hists[node]
            children = self._split_node(node, sums)
            self._tried |= {child: self._draw() for child in children}
            self.open_nodes += children
            # Skip aggregating the larger child: its histogram is its parent's minus its sibling's.
            if (
                self._counts_all
                and len(children) == 2
                and self.totals[node][0] > THRESHOLD_ROWS
            ):
                self._parents[
                    max(children, key=lambda child: self.totals[child][0])
                ] = hists[node]

    def _counted(self) -> list[int]:
        return [node for node in self.open_nodes if node not in self._parents]

    def _draw(self) -> np.ndarray:
        return np.flatnonzero(
            self.random.permutation(len(self.thresholds)) < self.per_split
        )

    def _columns(self, node: int) -> np.ndarray | slice:
        return slice(None) if self._counts_all else self._tried[node]

    def _split_node(self, node: int, sums: np.ndarray) -> list[int]:
        """Split a node if the gain is sufficient and return its open children."""
        if node == 1:
            left = sums[..., 0]
            feature_totals = sums.cumsum(axis=-1)[..., -1]
            first_valid = (left[0] * (feature_totals[0] - left[0]) > 0).argmax()
            self.totals[node] = (left + (feature_totals - left))[:, first_valid]
        candidates = self._tried.pop(node)
        sums = sums[:, candidates] if self._counts_all else sums
        gain, column, bin_idx, child_totals = self.rule.best(sums, self.totals[node])
        if gain <= 0 or gain < self.min_gain or not self.depth:
            return []
        feature = int(self._features[candidates[column]])
        children = []
        self.splits[node] = feature, float(self.thresholds[feature][bin_idx])
        self.gains[feature] += gain * float(self.rule.weighted(self.totals[node])[0])
        for child, total in enumerate(child_totals, start=2 * node):
            self.totals[child] = total
            is_pure = not self.binned and abs(_variance(total)) < np.finfo(float).eps
            if child < 2**self.depth and not is_pure:
                (children if total[0] > self.small_rows else self.small_nodes).append(
                    child
                )
        return children


def grow_trees(blocks: RDD[dict], trees: Sequence[TreeBuilder]) -> None:
    """Split the open nodes of ``trees`` until none remain, in one pass per level."""
    while trees := [tree for tree in trees if tree.open_nodes]:
        requests = [tree.request() for tree in trees]
        partials = blocks.mapPartitionsWithIndex(
            partial(_compute_partial_histograms, requests)
        )
        num_histograms = (
            sum(request[-1] for request in requests) * blocks.getNumPartitions()
        )
        merge = (
            partials.treeReduce if num_histograms > _MERGED_AT_ONCE else partials.reduce
        )
        for tree, sums in zip(trees, merge(lambda acc, x: list(map(np.add, acc, x)))):
            tree.split(sums)
