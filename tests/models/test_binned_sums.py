import numpy as np
import pyarrow as pa
import pytest

from hearthmart.models.histograms import DEFAULT_BINS, PackedRows, pack_residual_stats


@pytest.mark.parametrize("chosen", [0, 40, 3_000, 5_000])
def test_bundled_histograms_and_splits_match_per_feature_results(chosen):
    rng = np.random.default_rng(2)
    x = rng.integers(0, [2, 90, 2, 1, 3, 2, 16, 5, 2, 17], (5_000, 10)) - 1.0
    y = rng.normal(size=len(x))
    weights = rng.integers(1, 4, len(x))
    constant_fields = {"width": 10, "indices": list(range(10)), "seen": [True]}
    columns = {name: [value] * len(x) for name, value in constant_fields.items()}
    unbinned = PackedRows.of(
        pa.record_batch(columns | {"values": x.tolist(), "label": y})
    )
    thresholds = [unbinned.thresholds(feature, slice(None)) for feature in range(10)]
    block = unbinned.binned(thresholds)
    row_indices = np.sort(rng.permutation(len(x))[:chosen])
    for features in (np.arange(10), np.array([1, 4]), np.array([0, 6, 9])):
        histograms = block.node_sums(
            features, row_indices, pack_residual_stats(y, weights)
        )
        for actual, feature in zip(histograms.swapaxes(0, 1), features, strict=True):
            bins = thresholds[feature].searchsorted(x[row_indices, feature])
            expected = [
                np.bincount(bins, w[row_indices], DEFAULT_BINS)
                for w in (weights, weights * y)
            ]
            np.testing.assert_allclose(actual, expected, atol=1e-9)
            for threshold in thresholds[feature]:
                assert (
                    block.beyond(feature, threshold, row_indices)
                    == (x[row_indices, feature] > threshold)
                ).all()
