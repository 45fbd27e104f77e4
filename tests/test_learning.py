"""Test distributed learners against brute force on small tables with ties, duplicates and uninformative columns."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from foldwise.learning import blocks, silhouette
from foldwise.learning.mixture import fit_mixtures
from foldwise.learning.study import cross_validation_fits
from foldwise.storage import create_inline_table
from tests import brute_force
from tests.helpers import to_pandas

ALL_ROWS_FILTERS = "true", "true"
TWO_FOLD_FILTERS = cross_validation_fits(2, "row_id % 2 + 1")


@pytest.fixture
def random():
    return np.random.default_rng(5)


@pytest.fixture
def lattice(random):
    """Return low-cardinality features, including a constant column, and a target with an interaction term."""
    features = np.column_stack(
        [random.integers(0, 6, (900, 3)), random.random((900, 2)) < 0.3, np.ones(900)]
    )
    signal = np.sin(features[:, 0]) + 0.2 * features[:, 1] * features[:, 3]
    return features, signal + random.normal(0, 0.3, 900)


@pytest.fixture
def rings(random):
    """Return features and labels for two concentric classes that are not linearly separable."""
    features = random.normal(size=(1600, 2))
    return features, (np.linalg.norm(features, axis=1) > 1.2) * 1


def test_aggregation_merges_partitions_in_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    df = spark.range(0, 70, 1, 7).where("id < 20 OR id >= 40")
    with blocks.Blocks(df, lambda batch: batch[0].to_numpy()) as packed:
        assert packed.total(np.ndarray.tolist, merge=list.__add__) == [
            *range(20),
            *range(40, 70),
        ]


def test_blocks_are_recomputed_after_cache_eviction(spark):
    with blocks.Blocks(
        spark.range(0, 10, 1, 2), lambda batch: batch[0].to_numpy()
    ) as packed:
        for _ in range(blocks.UPDATES_PER_CHECKPOINT + 2):
            packed.update(lambda block: block + 1)
            expected = packed.total(np.sum)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert (
            packed.total(np.sum)
            == expected
            == 45 + 10 * (blocks.UPDATES_PER_CHECKPOINT + 2)
        )


def test_silhouette_of_two_collinear_clusters(spark):
    points_df = create_inline_table(
        spark, [(0, 0, 1), (1, 0, 1), (4, 0, 2), (6, 0, 2)], "x double, y double, c int"
    )
    assert to_pandas(silhouette.with_silhouettes(points_df, "x", "y", "c"))[
        "silhouette"
    ].mean() == pytest.approx(0.653734)
    assert (
        to_pandas(silhouette.with_silhouettes(points_df.where("c = 1"), "x", "y", "c"))[
            "silhouette"
        ]
        .isna()
        .all()
    )


def test_gaussian_mixture_converges_to_maximum_likelihood(spark, random):
    labels = (random.random(3000) < 0.3) * 1
    samples = random.normal(size=(3000, 2)) * np.array([[1, 0.5], [0.6, 1.2]])[
        labels
    ] + np.outer(labels, [1.8, 0.3])
    points_df = spark.createDataFrame(pd.DataFrame(samples, columns=["x", "y"]))
    [mixture] = fit_mixtures(points_df, points_df.columns, [2])
    expected_params = brute_force.fit_gaussian_mixture(samples, np.eye(2)[labels], 1000)
    for actual, expected in zip(
        (mixture.weights, mixture.means, mixture.variances), expected_params
    ):
        assert_allclose(actual, expected, atol=2e-3)
