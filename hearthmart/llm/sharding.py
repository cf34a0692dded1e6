"""Uniform shuffle into shards of exact size (Gustedt, "Randomized permutations", 2003).

Rows move from source *blocks* to destination *segments*, which are contiguous ranges of a shard's
slots. A hypergeometric communication matrix specifies how many rows each block sends to each
segment. Each block is permuted and split according to its row of the matrix, then each segment is
permuted again.

Rows are assigned to blocks by content hash rather than by input partition, so task retries are
deterministic. For N rows there are about sqrt(N) blocks and segments: no task has to hold a whole
shard, and each task samples only the matrix rows it needs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, lit, pmod, row_number, xxhash64

from hearthmart.llm.frames import row_hash, unique_column_name
from hearthmart.llm.words import lengths_to_offsets


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard``, a ``slot`` (contiguous from 0 per shard) and its ``segment``.

    Shard sizes differ by at most one row, with extra rows going to the lower-numbered shards. Every
    row is assigned exactly once, regardless of nulls or text length. Duplicate rows get separate,
    independent positions (they hash to the same block, whose sort can spill). Empty input gives
    empty output. The result is deterministic for the same rows and seed under any partitioning.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    block_col, rank_col, dest_col = (
        unique_column_name(df, base) for base in ("block", "rank", "place")
    )
    num_blocks = math.isqrt(df.count()) + 1
    blocked_df = df.withColumn(block_col, pmod(row_hash(df, seed), lit(num_blocks)))
    counts = blocked_df.groupBy(block_col).count().toArrow()
    block_sizes = np.zeros(num_blocks, np.int64)
    block_sizes[counts[block_col].to_numpy()] = counts["count"].to_numpy()
    segments_per_shard = math.ceil(num_blocks / num_shards)
    segment_sizes = _split_evenly(
        _split_evenly(block_sizes.sum(), num_shards), segments_per_shard
    )
    matrix = CommunicationMatrix(
        lengths_to_offsets(block_sizes), segment_sizes.ravel(), seed
    )

    block_window = Window.partitionBy(block_col).orderBy(row_hash(df, ~seed))
    ranked_df = blocked_df.withColumn(rank_col, row_number().over(block_window) - 1)
    routed_df = ranked_df.withColumn(
        dest_col, _assign_destination(matrix, segments_per_shard, block_col, rank_col)
    )
    sharded_df = routed_df.withColumns(
        {name: col(dest_col)[name] for name in ("shard", "segment")}
    )
    segment_window = Window.partitionBy("shard", "segment").orderBy(
        xxhash64(lit(seed), block_col, rank_col), block_col, rank_col
    )
    slot = col(dest_col)["first_slot"] + row_number().over(segment_window) - 1
    return sharded_df.withColumn("slot", slot).drop(block_col, rank_col, dest_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard=S/segment=G`` Parquet files in slot order, without another shuffle."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "segment", "slot")
    sorted_df.write.partitionBy("shard", "segment").parquet(path)


def draw_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw per-category counts from a multivariate hypergeometric distribution of any size.

    NumPy's sampler is limited to populations below one billion. Bernoulli sampling gives a uniform
    sample of roughly ``sample_size``, and is repeated to remove the surplus or fill the shortfall
    until the size is exact.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """Block-to-segment row counts, distributed as under a uniform permutation of all rows."""

    block_bounds: np.ndarray
    segment_sizes: np.ndarray
    seed: int

    def row(self, block_id: int) -> np.ndarray:
        """Return the number of rows that block ``block_id`` sends to each segment.

        Segment capacity is split between the two halves of the block range, then recursively within
        the half containing ``block_id``. Each split has its own seed, so all tasks agree on it.
        """
        start = 0
        stop = len(self.block_bounds) - 1
        capacities = self.segment_sizes
        while stop - start > 1:
            mid = (start + stop) // 2
            rng = np.random.default_rng([self.seed % 2**64, start, stop])
            left_size = int(self.block_bounds[mid] - self.block_bounds[start])
            left_counts = draw_hypergeometric(capacities, left_size, rng)
            if block_id < mid:
                stop, capacities = mid, left_counts
            else:
                start, capacities = mid, capacities - left_counts
        return capacities


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    quotient, remainder = np.divmod(np.expand_dims(totals, -1), num_parts)
    return quotient + (np.arange(num_parts) < remainder)


def _assign_destination(
    matrix: CommunicationMatrix, segments_per_shard: int, block_col: str, rank_col: str
) -> Column:
    sizes = matrix.segment_sizes.reshape(-1, segments_per_shard)
    first_slots = (np.cumsum(sizes, axis=1) - sizes).ravel()

    @arrow_udf("shard int, segment int, first_slot long")
    def assign_segments(block_ids: pa.Array, ranks: pa.Array) -> pa.Array:
        block_ids = block_ids.to_numpy()
        ranks = ranks.to_numpy()
        segment_ids = np.empty(len(block_ids), np.int32)
        for block_id in np.unique(block_ids).tolist():
            mask = block_ids == block_id
            segment_ids[mask] = np.searchsorted(
                np.cumsum(matrix.row(block_id)), ranks[mask], side="right"
            )
        fields = [*np.divmod(segment_ids, segments_per_shard), first_slots[segment_ids]]
        return pa.StructArray.from_arrays(fields, ["shard", "segment", "first_slot"])

    return assign_segments(block_col, rank_col)
