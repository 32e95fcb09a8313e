"""Tests that block histograms match counts and sums computed directly from the rows."""

import numpy as np
import pyarrow as pa
import pytest

from linktime.learning import binned

SIZES = np.array([255, 40, 60, 32, 32, 1, 256, 3])
TRAFFIC = 6


@pytest.fixture(scope="module")
def bins():
    rng = np.random.default_rng(1)
    attribute_bins = rng.integers(SIZES[TRAFFIC:], size=(1500, 2)).repeat(
        rng.integers(1, 6, 1500), 0
    )
    traffic_bins = rng.integers(SIZES[:TRAFFIC], size=(len(attribute_bins), TRAFFIC))
    return np.hstack([traffic_bins, attribute_bins]).astype(np.uint8)


@pytest.fixture(scope="module")
def block(bins):
    feature_groups = {"traffic": bins[:, :TRAFFIC], "attributes": bins[:, TRAFFIC:]}
    batch = pa.record_batch(
        {name: list(map(bytes, group)) for name, group in feature_groups.items()}
    )
    ((_, block),) = binned.to_blocks([batch[:999], batch[999:]])
    return block._replace(residuals=np.random.default_rng(2).normal(size=len(bins)))


def test_histograms_are_exact_for_bundled_features(bins, block):
    assert len(block.codes) == 3
    splits = {1: (6, 20), 2: (2, 29), 3: (0, 254)}
    unit = 2.0**-30
    node_masks = {
        5: (bins[:, 6] <= 20) & (bins[:, 2] > 29),
        6: bins[:, 6] > 20,
        7: bins[:, 0] > 254,
    }
    counts, sums = binned.build_histograms(
        [block, block], splits, list(node_masks), SIZES, unit
    )
    for i, mask in enumerate(node_masks.values()):
        bin_indices = (bins[mask] + SIZES.cumsum() - SIZES).ravel()
        residuals = np.rint(block.residuals[mask] / unit).repeat(len(SIZES))
        assert np.array_equal(
            counts[i], 2 * np.bincount(bin_indices, None, SIZES.sum())
        )
        assert np.array_equal(
            sums[i], 2 * np.bincount(bin_indices, residuals, SIZES.sum())
        )
