from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthmart.llm.sharding import (
    CommunicationMatrix,
    draw_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import frame, rows
from tests.llm.corpus import EDGE_CASE_ROWS


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 5, 2])
    trials = 6_000
    observed = Counter(
        tuple(draw_hypergeometric(counts, 4, rng)) for _ in range(trials)
    )
    for sample, frequency in observed.items():
        probability = np.prod(list(map(comb, counts, sample))) / comb(10, 4)
        assert frequency / trials == pytest.approx(probability, abs=0.02)


def test_separately_sampled_matrix_rows_have_exact_marginal_totals():
    block_sizes = np.array([7, 0, 3, 11, 9]) * 10**11
    matrix = CommunicationMatrix(
        np.append(0, block_sizes.cumsum()), np.full(3, 10**12), seed=-1
    )
    sampled_rows = np.array([matrix.row(block) for block in range(5)])
    assert sampled_rows.sum(axis=1).tolist() == block_sizes.tolist()
    assert sampled_rows.sum(axis=0).tolist() == [10**12] * 3


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    sharded = frame(shuffle_into_shards(spark.range(5_003, numPartitions=3), 5), "id")
    assert sharded.id.tolist() == list(range(5_003))
    slots = sharded.groupby("shard").slot.apply(sorted).tolist()
    assert slots == [list(range(size)) for size in (1_001, 1_001, 1_001, 1_000, 1_000)]
    cell_counts = sharded.groupby(
        [sharded.id % 5_000 // 1_000, "shard", sharded.slot % 1_000 // 250]
    ).size()
    assert 50 < ((cell_counts - 50) ** 2 / 50).sum() < 120
    assert frame(
        shuffle_into_shards(spark.range(5_003, numPartitions=7), 5), "id"
    ).equals(sharded)
    assert not frame(shuffle_into_shards(spark.range(5_003), 5, seed=1), "id").equals(
        sharded
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(90), 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*/*.parquet"))
    assert [
        n for file in files for n in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(30))


def test_each_edge_case_row_gets_unique_shard_slot(odd_docs):
    sharded_df = shuffle_into_shards(odd_docs, 24)
    assert rows(sharded_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(len(EDGE_CASE_ROWS))
    ]
    assert Counter(row[:4] for row in sharded_df.collect()) == Counter(EDGE_CASE_ROWS)


def test_empty_input_returns_no_shards(no_docs):
    assert shuffle_into_shards(no_docs, 24).isEmpty()
