import numpy as np
from pyspark.sql.functions import col, lit

from hearthmart.models import histograms
from hearthmart.models.histograms import (
    count_rows,
    prepare_training_blocks,
    sample_rows,
)
from hearthmart.models.shared_rows import shared_subsets


def test_subset_is_sampled_and_packed_like_standalone_dataframe(problem, monkeypatch):
    monkeypatch.setattr(histograms, "THRESHOLD_ROWS", 15)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 7)
    with shared_subsets(problem.table, col("segment") == "a", lit(True)) as (subset, _):
        encoded = subset.coded(0)
        num_rows = subset.summary().rows
        sample = sample_rows(encoded, 0, count_rows(encoded, 0), seed=3)
        thresholds = [sample.thresholds(feature, slice(None)) for feature in range(7)]
        labels = [
            block["labels"]
            for block in prepare_training_blocks(encoded, [], thresholds).collect()
        ]
    assert sorted(np.concatenate(labels)) == sorted(problem.y[problem.segments == "a"])
    assert max(map(len, labels)) <= 7
    expected = (
        problem.table.localCheckpoint()
        .filter("segment = 'a'")
        .sample(15 / num_rows, 3)
        .collect()
    )
    assert sample.column(1).tolist() == [row.features[1] for row in expected]
