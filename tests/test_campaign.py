"""Test invariants and held-out accuracy for campaign queries that have no fixed expected output."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldwise.plans.campaign import features, similarity, sql
from tests import brute_force
from tests.helpers import dense, to_pandas, run_sql


@pytest.fixture(scope="module")
def train(odd):
    """Return the training calls sorted by ID and their feature vectors."""
    calls = (
        run_sql(sql.CAMPAIGN_FEATURE_MATRIX, odd)
        .to_pandas()
        .query("split == 'train'")
        .sort_values("call_id")
    )
    return calls, dense(calls, list(calls.columns[3:10]))


def test_profile_and_correlations_use_training_split(spark, odd, train):
    calls = (
        pd.read_parquet(f"{odd}/campaign_calls.parquet")
        .set_index("call_id")
        .loc[train[0]["call_id"]]
    )
    log_campaign = np.log(calls["campaign"][calls["campaign"] > 0])
    skewness = to_pandas(features.campaign_numeric_profile(spark, odd)).set_index(
        "column_name"
    )["skewness"]
    assert_allclose(
        skewness[["campaign", "log_campaign"]],
        [calls["campaign"].skew(), log_campaign.skew()],
    )
    correlations = to_pandas(features.campaign_correlations(spark, odd)).set_index(
        ["column_a", "column_b"]
    )["r"]
    assert correlations["age", "log_campaign"] == pytest.approx(
        calls["age"].corr(log_campaign)
    )
    pair_counts = (
        to_pandas(features.campaign_pair_density(spark, odd))
        .groupby(["column_a", "column_b"])["calls"]
        .sum()
    )
    assert len(pair_counts) == 21 and pair_counts["age", "campaign"] == len(
        calls[["age", "campaign"]].dropna()
    )


def test_approximate_neighbours_have_high_recall(spark, medium):
    max_sq_distance = (
        run_sql(sql.CAMPAIGN_NEIGHBOURS, medium)
        .to_pandas()
        .groupby("call_id")["sq_distance"]
        .max()
    )
    actual = to_pandas(similarity.campaign_neighbours_approx(spark, medium))
    assert actual.groupby("call_id")["neighbour_id"].nunique().tolist() == [5] * len(
        max_sq_distance
    )
    assert (
        actual["sq_distance"] <= actual["call_id"].map(max_sq_distance)
    ).mean() >= 0.9


def test_oversampling_interpolates_between_minority_neighbours(spark, odd, train):
    calls, vectors = train
    minority_ids = calls["call_id"][calls["label"] == 1].to_numpy()
    vectors = vectors[calls["label"] == 1]
    synthetic = to_pandas(similarity.campaign_oversampling(spark, odd), "synthetic_no")
    assert synthetic["synthetic_no"].tolist() == list(
        range(1, len(calls) - 2 * len(minority_ids) + 1)
    )
    source_idx, neighbour_idx = (
        np.searchsorted(minority_ids, synthetic[name])
        for name in ("source_id", "neighbour_id")
    )
    assert (
        (
            brute_force.find_neighbours_excluding_self(vectors, 5)[source_idx]
            == neighbour_idx[:, None]
        )
        .any(1)
        .all()
    )
    expected = vectors[source_idx] + synthetic[["gap"]].to_numpy() * (
        vectors[neighbour_idx] - vectors[source_idx]
    )
    assert_allclose(np.vstack(synthetic["features"]), expected, atol=1e-9)
    assert (
        synthetic["gap"].between(0, 1, "left").all()
        and 0.4 < synthetic["gap"].mean() < 0.6
    )


def test_rebalancing_removes_exactly_the_tomek_links(spark, odd, train):
    calls, vectors = train
    actual = to_pandas(similarity.campaign_rebalancing(spark, odd), "row_no")
    assert actual["row_no"].tolist() == list(range(1, len(actual) + 1))
    assert_array_equal(actual["call_id"][: len(calls)], calls["call_id"])
    synthetic = actual[len(calls) :]
    source, neighbour = (
        vectors[calls["call_id"].searchsorted(synthetic[name])]
        for name in ("source_id", "neighbour_id")
    )
    points = np.vstack(
        [vectors, source + synthetic[["gap"]].to_numpy() * (neighbour - source)]
    )
    assert_array_equal(
        actual["removed"], brute_force.is_tomek_link(points, actual["label"].to_numpy())
    )
    assert actual["label"][~actual["removed"]].mean() == 0.5
