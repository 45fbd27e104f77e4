"""Test split search in deep trees, where each level has many nodes of widely varying sizes."""

import pickle

import numpy as np
from numpy.testing import assert_allclose

from foldwise.learning import patterns
from foldwise.learning.blocks import Partition
from foldwise.learning.cuts import Cuts
from foldwise.learning.study import Block


def test_only_small_nodes_are_aggregated_row_by_row(monkeypatch):
    rng = np.random.default_rng(6)
    expanded_row_counts = []
    original_expand = Cuts.expand
    features = np.hstack([rng.normal(size=(3000, 3)), rng.random((3000, 40)) < 0.3])
    cuts = Cuts.fit(
        Partition([Block(None, features, None, np.ones((1, 3000), bool), None)]), 16
    )
    node_ids = np.repeat(
        np.arange(340), rng.permutation([2500] + [40] * 39 + [0, 1, 2] * 100)
    )
    row_indices = rng.integers(0, 3000, len(node_ids))
    values = rng.random((2, len(node_ids)))
    expected = [
        values[:, node_ids == node]
        @ cuts.sides(features[row_indices[node_ids == node]])
        for node in range(340)
    ]

    def expand_spy(self, bits):
        expanded_row_counts.append(len(bits))
        return original_expand(self, bits)

    monkeypatch.setattr(Cuts, "expand", expand_spy)
    monkeypatch.setattr(patterns, "CHUNK_ROWS", 1000)
    unpickled = pickle.loads(
        pickle.dumps(patterns.CompactBitPatterns(cuts, cuts.bits(features)))
    )
    assert_allclose(
        unpickled.ordered_sums(row_indices, node_ids, values, 340), expected, rtol=1e-12
    )
    assert sum(expanded_row_counts) == 300
