"""Score regression trees on the ``features`` vector, one Arrow batch at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hearthmart.models.blocks import sparse_entries
from hearthmart.models.histograms import PackedRows, Tree

# Traversal batch sizes, chosen so that tree nodes and feature values stay in the CPU cache.
_TREES_AT_ONCE, _PATHS_AT_ONCE = 32, 12_000


class _TreeScorer:
    """Computes per-tree predictions for a batch of rows."""

    def __init__(self, trees: Sequence[Tree]):
        features, node_values, children = [], [], []

        def flatten_tree(tree: Tree) -> tuple[int, int]:
            """Append a tree's nodes; return its root index and depth. A leaf points to itself."""
            if isinstance(tree, float):
                feature = 0
                value = tree
                left = len(node_values)
                right = len(node_values)
                depth = 0
            else:
                (left, left_depth), (right, right_depth) = flatten_tree(
                    tree[2]
                ), flatten_tree(tree[3])
                feature = tree[0]
                value = tree[1]
                depth = max(left_depth, right_depth) + 1
            features.append(feature)
            node_values.append(value)
            children.extend((right, left))
            return len(node_values) - 1, depth

        self._roots = [flatten_tree(tree) for tree in trees]
        flatten_tree(0.0)
        self._numbers = np.array(node_values)
        self._children = np.array(children)
        self._used, self._columns = np.unique(features, return_inverse=True)

    def of_entries(self, indices: pa.Array, values: pa.Array) -> Iterator[np.ndarray]:
        """Return per-tree predictions for rows given as sparse indices and values."""
        used_features = self._used
        # Map all features that no tree uses to a single scratch column.
        column_lookup = np.full(used_features[-1] + 2, len(used_features))
        column_lookup[used_features] = np.arange(len(used_features))
        matrix = np.zeros((len(indices), len(used_features) + 1))
        flat_idx = pc.list_parent_indices(indices).to_numpy() * np.intp(
            len(used_features) + 1
        )
        flat_idx += column_lookup.take(indices.flatten().to_numpy(), mode="clip")
        matrix.ravel()[flat_idx] = values.flatten().to_numpy()
        return self._of_matrix(matrix)

    def of_coded(self, block: PackedRows) -> Iterator[np.ndarray]:
        """Return per-tree predictions for packed rows that have not been binned."""
        return self._of_matrix(
            np.array([block.column(feature) for feature in self._used]).T
        )

    def _of_matrix(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        for tree_batch in itertools.batched(self._roots, _TREES_AT_ONCE):
            roots, depths = np.array(tree_batch).T
            chunks = np.array_split(
                matrix, len(matrix) * len(roots) // _PATHS_AT_ONCE + 1
            )
            yield from np.hstack(
                [self._descend(roots, depths.max(), chunk) for chunk in chunks]
            )

    def _descend(self, roots: np.ndarray, depth: int, matrix: np.ndarray) -> np.ndarray:
        values = matrix.ravel()
        row_offsets = np.arange(0, matrix.size, matrix.shape[1])
        nodes = roots[:, None].repeat(len(matrix), axis=1)
        for _ in range(depth):
            flat_idx = self._columns.take(nodes, mode="clip")
            flat_idx += row_offsets
            go_left = values.take(flat_idx, mode="clip") <= self._numbers.take(
                nodes, mode="clip"
            )
            nodes += nodes
            nodes += go_left
            nodes = self._children.take(nodes, mode="clip")
        return self._numbers.take(nodes, mode="clip")


def sum_tree_predictions(base: float, trees: Sequence[Tree]) -> Column:
    """Return ``base`` plus the predictions of ``trees``, summed in order."""
    score = _TreeScorer(trees).of_entries

    @arrow_udf("double")
    def sum_predictions(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(sum(score(indices, values), np.full(len(indices), float(base))))

    return sum_predictions(*sparse_entries()[1:])


def predict_per_tree(trees: Sequence[Tree]) -> Column:
    """Return an array column with one prediction per tree."""
    score = _TreeScorer(trees).of_entries
    num_trees = len(trees)

    @arrow_udf("array<double>")
    def list_predictions(indices: pa.Array, values: pa.Array) -> pa.Array:
        offsets = np.arange(len(indices) + 1, dtype=np.int32) * num_trees
        return pa.ListArray.from_arrays(
            offsets, np.ravel(list(score(indices, values)), "F")
        )

    return list_predictions(*sparse_entries()[1:])


def compute_staged_mse(df: DataFrame, models: Sequence[Model]) -> list[list[float]]:
    """Compute each model's mean squared error after each tree, in a single scan of ``df``."""
    score = _TreeScorer([tree for model in models for tree in model.trees]).of_entries
    model_specs = [(model.base, len(model.trees)) for model in models]

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            scores = score(batch["indices"], batch["values"])
            sse = []
            for base, num_trees in model_specs:
                residuals = batch["label"].to_numpy() - base
                for predictions in itertools.islice(scores, num_trees):
                    residuals -= predictions
                    sse.append(np.square(residuals).sum())
            stages = np.arange(len(sse))
            row_counts = np.full(len(sse), len(batch))
            yield pa.record_batch(
                {"stage": stages, "size": row_counts, "squares": np.array(sse)}
            )

    input_df = df.select(*sparse_entries()[1:], col("label").cast("double"))
    partials_df = input_df.mapInArrow(
        sum_squared_errors, "stage long, size long, squares double"
    )
    mse_by_stage = (
        partials_df.groupBy("stage").agg(F.sum("squares") / F.sum("size")).collect()
    )
    errors = (error for _, error in sorted(mse_by_stage))
    return [list(itertools.islice(errors, num_trees)) for _, num_trees in model_specs]


def compute_staged_mse_from_blocks(
    blocks: RDD[dict], models: Sequence[Model]
) -> list[list[float]]:
    """Like :func:`compute_staged_mse`, for the rows marked ``seen`` in unbinned packed ``blocks``.

    A model without a ``base`` is a forest, which predicts the mean of its trees up to each stage.
    """
    scorer = _TreeScorer([tree for model in models for tree in model.trees])
    model_specs = [(getattr(model, "base", None), len(model.trees)) for model in models]

    def iter_staged_sse(block: PackedRows) -> Iterator[float]:
        scores = scorer.of_coded(block)
        for base, num_trees in model_specs:
            totals = np.full(len(block.labels), base or 0.0)
            for stage, predictions in enumerate(
                itertools.islice(scores, num_trees), start=1
            ):
                totals += predictions
                yield np.square(
                    block.labels - (totals / stage if base is None else totals)
                ).sum()

    def sum_squared_errors(partition: Iterable[dict]) -> Iterator[np.ndarray]:
        for fields in partition:
            block = PackedRows(**fields)
            if len(row_idx := block.seen_by(0)):
                yield np.array([len(row_idx), *iter_staged_sse(block.taken(row_idx))])

    row_count, *staged_sse = blocks.mapPartitions(sum_squared_errors).sum().tolist()
    errors = (sse / row_count for sse in staged_sse)
    return [list(itertools.islice(errors, num_trees)) for _, num_trees in model_specs]
