"""Test the storage format and layout of training rows between passes."""

import pickle

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal
from foldwise.learning.blocks import Blocks, Packed, Partition
from foldwise.learning.cuts import Cuts
from foldwise.learning.patterns import BitPatterns
from foldwise.learning.study import Block


def make_mixed_features(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return np.hstack([rng.normal(size=(num_rows, 3)), rng.random((num_rows, 60)) < 0.3])


def test_indicators_are_bit_packed_losslessly():
    features = make_mixed_features(500)
    pickled = pickle.dumps(Packed.of(features))
    assert_array_equal(pickle.loads(pickled).dense(), features)
    assert len(pickled) < features.nbytes / 8


def test_large_nodes_are_aggregated_by_pattern_without_expanding_rows(monkeypatch):
    features = make_mixed_features(9000)
    rng = np.random.default_rng(2)
    cuts = Cuts.fit(
        Partition([Block(None, features, None, np.ones((1, 9000), bool), None)]), 16
    )
    row_indices = rng.integers(0, 9000, 20_000)
    node_ids = rng.integers(-1, 3, 20_000)
    values = rng.random((2, 20_000))
    expected = [
        (values * (node_ids == node)) @ cuts.sides(features)[row_indices]
        for node in range(4)
    ]
    monkeypatch.delattr(Cuts, "expand")
    assert_allclose(
        BitPatterns(cuts, cuts.bits(features)).sums(row_indices, node_ids, values, 4),
        expected,
        rtol=1e-12,
    )
