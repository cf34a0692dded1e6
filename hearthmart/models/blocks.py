"""Feature vectors as NumPy matrices inside tasks, one Arrow batch at a time."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, sequence, size, unwrap_udt


def sparse_entries() -> list[Column]:
    """The vector ``features``, sparse or dense, as its ``width``, ``indices`` and ``values``."""
    parts = unwrap_udt("features")
    stored = size(parts["values"])
    return [
        coalesce(parts["size"], stored).alias("width"),
        coalesce(parts["indices"], sequence(lit(0), stored - 1)).alias("indices"),
        parts["values"].alias("values"),
    ]


@dataclass(frozen=True)
class Block:
    """Weighted rows of ``width`` features; ``values`` holds just the ``columns`` that they use."""

    width: int
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    weights: np.ndarray | float = 1.0
    loss: float = 0.0

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "Block":
        """The block of a non-empty batch with :func:`sparse_entries` and ``label``."""
        indices = rows["indices"].flatten().to_numpy().astype(np.int64)
        used = np.bincount(indices) > 0
        values = np.zeros((len(rows), used.sum()))
        owner = pc.list_parent_indices(rows["indices"]).to_numpy()
        values[owner, (np.cumsum(used) - 1)[indices]] = (
            rows["values"].flatten().to_numpy()
        )
        return cls(
            rows["width"][0].as_py(),
            np.flatnonzero(used),
            values,
            rows["label"].to_numpy(),
        )

    @classmethod
    def dense(
        cls, values: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> "Block":
        """The block of a full matrix."""
        return cls(values.shape[1], np.arange(values.shape[1]), values, labels, weights)

    def matrix(self) -> np.ndarray:
        """The rows with all their columns."""
        full = np.zeros((len(self.values), self.width))
        full[:, self.columns] = self.values
        return full


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """A non-empty batch of equally long arrays as a matrix, without copying."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def map_features(function: Callable[[np.ndarray], np.ndarray]) -> Column:
    """An array column from a function that maps a matrix of ``features`` rows to another matrix."""

    @arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        result = function(to_matrix(vectors))
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply(vector_to_array("features"))
