"""Tests that median forest block histograms are built without allocating an index per value."""

import tracemalloc

import numpy as np

from tillcast.models.median_forest import (
    MedianForest,
    _build_block_histograms,
    _make_leaves,
)


def test_block_histograms_apply_bootstrap_weights_with_bounded_memory():
    rng = np.random.default_rng(0)
    num_rows = 20_000
    num_features = 40
    bins = rng.integers(0, 3, (num_rows, num_features), np.uint8)
    labels = rng.integers(0, 2, num_rows)
    weights = rng.poisson(1, num_rows).astype(np.uint8)
    block = {
        "bins": bins.tobytes(),
        "labels": labels.tobytes(),
        "weights": weights.tobytes(),
    }
    stump = MedianForest(np.arange(1), *_make_leaves([0.0]))
    thresholds = [np.array([0.5, 1.5])] * num_features
    tracemalloc.start()
    histograms = list(_build_block_histograms(block, stump, thresholds, first_open=0))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * bins.nbytes
    one_hot_bins = (bins[:, :, None] == np.arange(3)).reshape(num_rows, -1)
    assert {(node, label): counts.tolist() for node, label, counts in histograms} == {
        (0, label): ((weights * (labels == label)).astype(int) @ one_hot_bins).tolist()
        for label in (0, 1)
    }
