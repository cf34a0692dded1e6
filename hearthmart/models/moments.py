"""Sufficient statistics for linear models: means and centred cross-products of features and label.

A single scan computes the moments of every fold. Any combination of folds can then be fitted and
scored, for any number of penalties, without rescanning the data. Cross-products are stored
sparsely, only for co-occurring features, so a categorical feature may have thousands of levels.
A dense matrix is built for one fit at a time.
"""

import itertools
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema

from hearthmart.functions.sql_text import column
from hearthmart.models.blocks import Block, sparse_entries

# A transform applied to each block before its moments are computed.
BlockTransform = Callable[[Block], Block]

MERGE_FAN_IN = 16
HELD_PRODUCTS = 2_000_000

_BLOCK_ROWS = 2_048
_TASKS_PER_CORE = 2
_ROUNDING = 1e-13
_PARTIALS = "view long, cell string, part long, sums binary"
_PRODUCT = np.dtype([("pair", np.int64), ("sum", np.float64)])
_LOSS = -1


def _compute_cross_products(block: Block, origin: np.ndarray) -> np.ndarray:
    """Compute the non-zero weighted cross-product sums of the features, label and constant 1.

    Features are shifted by ``origin``, an arbitrary row, to limit precision loss when centring.
    """
    active_cols = np.union1d(block.columns, np.flatnonzero(origin))
    rows = np.tile(np.append(-origin[active_cols], [0.0, 1.0]), (len(block.labels), 1))
    rows[:, np.searchsorted(active_cols, block.columns)] += block.values
    rows[:, -2] = block.labels
    rows *= np.sqrt(block.weights).reshape(-1, 1)
    sums = np.tril(rows.T @ rows)
    row_idx, col_idx = np.nonzero(sums)
    column_ids = np.append(active_cols, [block.width, block.width + 1]).astype(np.int64)
    pair_ids = column_ids[row_idx] * (block.width + 2) + column_ids[col_idx]
    return _build_product_table(
        np.append(_LOSS, pair_ids), np.append(block.loss, sums[row_idx, col_idx])
    )


def _build_product_table(pair_ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    table = np.empty(len(pair_ids), _PRODUCT)
    table["pair"], table["sum"] = pair_ids, sums
    return table


def _sum_product_tables(*parts: np.ndarray) -> np.ndarray:
    stacked = np.concatenate(parts)
    stacked = stacked[np.argsort(stacked["pair"], kind="stable")]
    starts = np.flatnonzero(np.diff(stacked["pair"], prepend=_LOSS - 1))
    return _build_product_table(
        stacked["pair"][starts], np.add.reduceat(stacked["sum"], starts)
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of weighted rows. The label is last in each vector and matrix.

    ``loss`` is an arbitrary total that an iterative fit can accumulate in the same scan.
    """

    count: float
    loss: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, labels: np.ndarray) -> "Moments":
        """Compute the moments of a feature matrix and its labels."""
        return cls.of_products(
            [_compute_cross_products(Block.dense(features, labels), features[0])],
            features[0],
        )

    @classmethod
    def of_products(cls, parts: Iterable[np.ndarray], origin: np.ndarray) -> "Moments":
        """Merge and centre cross-product sums. A constant column gets a scatter of exactly 0."""
        parts = list(parts)
        if not parts:
            raise ValueError("There are no rows to fit a model on.")
        (loss,), products = np.split(_sum_product_tables(*parts), [1])
        row_idx, col_idx = np.divmod(products["pair"], len(origin) + 2)
        sums = np.zeros((len(origin) + 2,) * 2)
        sums[row_idx, col_idx] = sums[col_idx, row_idx] = products["sum"]
        count, totals = float(sums[-1, -1]), sums[-1, :-1]
        scatter = sums[:-1, :-1] - np.outer(totals, totals) / count
        is_constant = np.diag(scatter) <= _ROUNDING * np.diag(sums)[:-1]
        scatter[is_constant] = scatter[:, is_constant] = 0
        return cls(
            count, float(loss["sum"]), np.append(origin, 0) + totals / count, scatter
        )

    @property
    def feature_mean(self) -> np.ndarray:
        return self.mean[:-1]

    @property
    def feature_scatter(self) -> np.ndarray:
        return self.scatter[:-1, :-1]

    @property
    def varying(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return np.diag(self.feature_scatter) > 0

    def intercepts(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the least-squares intercept for each row of ``coefficients``."""
        return self.mean[-1] - coefficients @ self.feature_mean

    def mse(self, intercepts: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return the mean squared error on this data for each model (row) in ``coefficients``."""
        directions = np.column_stack([-coefficients, np.ones(len(coefficients))])
        residual_variance = ((directions @ self.scatter) * directions).sum(
            axis=1
        ) / self.count
        return (
            residual_variance.clip(min=0)
            + (self.intercepts(coefficients) - intercepts) ** 2
        )


@dataclass(frozen=True)
class GroupedMoments:
    """Cross-product sums per group. ``cells`` holds one entry per distinct grouping key."""

    cells: Sequence[tuple[dict[str, Any], np.ndarray]]
    origin: np.ndarray

    def total(self) -> Moments:
        """Return the moments of all rows."""
        return Moments.of_products(
            (products for _, products in self.cells), self.origin
        )

    def values(self, name: str) -> list[Any]:
        """Return the sorted distinct non-null values of a grouping column."""
        return sorted({key[name] for key, _ in self.cells if name in key})

    def only(self, name: str, value: Any) -> "GroupedMoments":
        """Filter to the groups where column ``name`` equals ``value``."""
        return GroupedMoments(
            [c for c in self.cells if c[0].get(name) == value], self.origin
        )

    def within(self, name: str, value: Any) -> Moments:
        """Return the moments of the rows where column ``name`` equals ``value``."""
        return self.only(name, value).total()

    def outside(self, name: str, value: Any) -> Moments:
        """Return the moments of the rows where column ``name`` is neither null nor ``value``."""
        other_products = (
            products for key, products in self.cells if key.get(name, value) != value
        )
        return Moments.of_products(other_products, self.origin)


def _to_partial_batch(
    view: int, cell: str, part: int, products: np.ndarray
) -> pa.RecordBatch:
    row = {"view": view, "cell": cell, "part": part, "sums": products.tobytes()}
    return pa.RecordBatch.from_pylist([row])


def _iter_group_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Block]]:
    for batch in batches:
        group_keys = batch["cell"].dictionary_encode()
        for index, group_key in enumerate(group_keys.dictionary.to_pylist()):
            rows = batch.filter(group_keys.indices.to_numpy() == index)
            for start in range(0, len(rows), _BLOCK_ROWS):
                yield group_key, rows["part"][0].as_py(), Block.of(
                    rows.slice(start, _BLOCK_ROWS)
                )


def _aggregate_partition(
    views: Sequence[tuple[BlockTransform, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's cross-products, flushing the buffer when it reaches ``HELD_PRODUCTS``."""
    buffer, buffer_size = defaultdict(list), 0
    for group_key, partition_id, block in _iter_group_blocks(batches):
        for view_idx, (view, origin) in enumerate(views):
            products = _compute_cross_products(view(block), origin)
            buffer[view_idx, group_key, partition_id].append(products)
            buffer_size += len(products)
        if buffer_size >= HELD_PRODUCTS:
            yield from (
                _to_partial_batch(*key, _sum_product_tables(*parts))
                for key, parts in buffer.items()
            )
            buffer, buffer_size = defaultdict(list), 0
    yield from (
        _to_partial_batch(*key, _sum_product_tables(*parts))
        for key, parts in buffer.items()
    )


def _sum_by_sorted_keys(rows: Iterable[dict], *keys: str) -> Iterator[tuple]:
    """Yield the key and summed products per group of partial aggregates sorted by ``keys``."""
    for key, group in itertools.groupby(rows, itemgetter(*keys)):
        yield *key, reduce(
            _sum_product_tables, (np.frombuffer(row["sums"], _PRODUCT) for row in group)
        )


def _merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.starmap(
        _to_partial_batch, _sum_by_sorted_keys(rows, "view", "cell", "slot")
    )


def collect_grouped_moments(
    df: DataFrame, views: Sequence[BlockTransform], by: Sequence[str] = ()
) -> list[GroupedMoments]:
    """Collect moments for each transform in ``views``, grouped by low-cardinality columns ``by``.

    Uses a single scan. Rows are aggregated map-side, so a large group does not cause skew.
    Partial results are merged by tree aggregation, and at most ``MERGE_FAN_IN`` per group are
    collected to the driver.
    """
    key = (
        to_json(struct(*map(column, by)), {"ignoreNullFields": "true"})
        if by
        else lit("{}")
    )
    input_df = df.select(
        *sparse_entries(), col("label").cast("double"), key.alias("cell")
    )
    first_row = input_df.first()
    if first_row is None:
        return [GroupedMoments([], np.empty(0)) for _ in views]
    sample = Block.of(
        pa.RecordBatch.from_pylist(
            [first_row.asDict()], to_arrow_schema(input_df.schema)
        )
    )
    origins = [view(sample).matrix()[0] for view in views]
    aggregate = partial(_aggregate_partition, list(zip(views, origins)))
    partials_df = input_df.withColumn("part", spark_partition_id()).mapInArrow(
        aggregate, _PARTIALS
    )
    num_buckets = (
        df.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE * MERGE_FAN_IN
    )
    while num_buckets > MERGE_FAN_IN:
        num_buckets = math.ceil(num_buckets / MERGE_FAN_IN)
        merge_keys = ["view", "cell", "slot"]
        shuffled_df = partials_df.withColumn(
            "slot", col("part") % num_buckets
        ).repartition(*merge_keys)
        partials_df = shuffled_df.sortWithinPartitions(*merge_keys, "part").mapInArrow(
            _merge_partials, _PARTIALS
        )
    collected = sorted(
        partials_df.toArrow().to_pylist(), key=itemgetter("view", "cell", "part")
    )
    groups_by_view = [[] for _ in views]
    for view_idx, group_key, products in _sum_by_sorted_keys(collected, "view", "cell"):
        groups_by_view[view_idx].append((json.loads(group_key), products))
    return list(map(GroupedMoments, groups_by_view, origins))


def collect_moments(df: DataFrame, by: Sequence[str] = ()) -> GroupedMoments:
    """Run :func:`collect_grouped_moments` on the untransformed ``features`` and ``label``."""
    return collect_grouped_moments(df, [lambda block: block], by)[0]
