"""Share one table across models trained on its subsets, such as a search's folds and candidates.

Encoding feature vectors as columns takes longer than training a tree on them. Tree learners
therefore share one cached, losslessly encoded copy of the table, and each bins its own subset.
"""

from __future__ import annotations

import pickle
import threading
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from hearthmart.models.blocks import sparse_entries
from hearthmart.models.histograms import PackedRows
from hearthmart.models.tree_scores import compute_staged_mse_from_blocks


class SubsetStats(NamedTuple):
    """A subset's row count, feature count, label mean and sum of absolute label values."""

    rows: int
    width: int | None
    mean: float | None
    magnitude: float | None


def sampling_key(seed: int) -> Column:
    """Return a seeded hash of each row's features and label, for deterministic sampling."""
    return xxhash64(lit(seed), "features", "label")


class _SharedTable:
    """Lazily computes and caches results for all subsets of a table in shared scans."""

    def __init__(self, df: DataFrame, conditions: Sequence[Column]):
        self.df, self.conditions = df, conditions
        self._locks: dict[Hashable, threading.Lock] = {}
        self._known: dict[Hashable, object] = {}

    def once[Result](
        self, cache_key: Hashable, compute: Callable[[], Result]
    ) -> Result:
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._known:
                self._known[cache_key] = compute()
            return self._known[cache_key]

    def summaries(self) -> list[SubsetStats]:
        def build_stats(condition: Column) -> Column:
            label = when(condition, col("label").cast("double"))
            num_features = F.max(when(condition, sparse_entries()[0]))
            return struct(
                count_if(condition), num_features, avg(label), F.sum(F.abs(label))
            )

        return [
            SubsetStats(*stats)
            for stats in self.df.agg(*map(build_stats, self.conditions)).first()
        ]

    def coded(self, seed: int) -> RDD[dict]:
        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                fields = vars(PackedRows.of(batch)) | {"keys": batch["key"].to_numpy()}
                yield pa.record_batch({"coded": [pickle.dumps(fields)]})

        membership = array(
            *[condition.eqNullSafe(True) for condition in self.conditions]
        )
        input_df = self.df.filter(array_contains(membership, True)).select(
            *sparse_entries(),
            col("label").cast("double"),
            membership.alias("seen"),
            sampling_key(seed).alias("key"),
        )
        blocks = input_df.mapInArrow(encode_batches, "coded binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
        return blocks

    def copies(self) -> list[RDD[dict]]:
        return [
            cached for cached in list(self._known.values()) if isinstance(cached, RDD)
        ]

    def close(self) -> None:
        for blocks in self.copies():
            blocks.unpersist()


@dataclass(frozen=True)
class Subset:
    """The rows of a shared table that match the condition at index ``place``."""

    table: _SharedTable
    place: int

    def frame(self) -> DataFrame:
        """Return this subset as a DataFrame."""
        return self.table.df.filter(self.table.conditions[self.place])

    def summary(self) -> SubsetStats:
        """Return the size and label statistics of this subset."""
        return self.table.once("summaries", self.table.summaries)[self.place]

    def measured[Result](self, compute: Callable[[DataFrame], Result]) -> Result:
        """Apply ``compute`` to this subset, caching the result for all learners."""
        return self.table.once((compute, self.place), lambda: compute(self.frame()))

    def coded(self, seed: int) -> RDD[dict]:
        """Return the table's :class:`PackedRows` fields with only this subset's membership mask.

        Blocks are plain dicts of fields because executors cannot import the class.
        """
        return self._seen(
            self.table.once(("coded", seed), lambda: self.table.coded(seed))
        )

    def staged_errors(self, models: Sequence[Model]) -> list[list[float]]:
        """Return the MSE on this subset after each tree, for models trained on packed rows."""
        # Cached copies differ only in their sampling keys, so any of them can be reused.
        cached_rdds = self.table.copies()
        return compute_staged_mse_from_blocks(
            self._seen(cached_rdds[0]) if cached_rdds else self.coded(0), models
        )

    def fit(self, regressor: Estimator) -> Model:
        """Fit a copy of any regressor to this subset."""
        estimator = regressor.copy()
        return (
            estimator.fit_subset(self)
            if isinstance(estimator, SubsetLearner)
            else estimator.fit(self.frame())
        )

    def _seen(self, blocks: RDD[dict]) -> RDD[dict]:
        subset_idx = self.place
        return blocks.map(
            lambda fields: fields | {"seen": fields["seen"][[subset_idx]]}
        )


@contextmanager
def shared_subsets(df: DataFrame, *conditions: Column) -> Iterator[list[Subset]]:
    """Provide one subset per condition and unpersist their cached data on exit."""
    with closing(_SharedTable(df, conditions)) as table:
        yield [Subset(table, subset_idx) for subset_idx in range(len(conditions))]


class SubsetLearner:
    """Mixin for an ``Estimator`` that can share scans when fitted to subsets of one table."""

    def fit_subset(self, subset: Subset) -> Model:
        """Fit a model to the rows of ``subset``."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> Model:
        with shared_subsets(dataset, lit(True)) as (all_rows,):
            return self.fit_subset(all_rows)
