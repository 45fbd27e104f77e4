"""Compare the segmentation queries with a NumPy reference implementation."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldwise.plans.deliveries.sql import SPEND_RECORDS
from foldwise.plans.segments import intake, segmentation, spend, sql
from foldwise.sources.outputs import get_current_path
from foldwise.sources.schemas import SPEND_CATEGORIES
from tests import brute_force
from tests.helpers import to_pandas, run_sql

AMOUNTS = list(SPEND_CATEGORIES)
PLACE = ["dim1", "dim2"]


@pytest.fixture(scope="module")
def known(odd):
    buyers = pd.read_parquet(f"{odd}/buyer_spend.parquet").sort_values(
        "buyer_id", ignore_index=True
    )
    log_spend = np.log(buyers[AMOUNTS].where(buyers[AMOUNTS] > 0)).to_numpy()
    is_clean = (
        buyers["buyer_id"]
        .isin(run_sql(sql.SPEND_CLEAN_TABLE, odd)["buyer_id"].to_numpy())
        .to_numpy()
    )
    log_mean = log_spend[is_clean].mean(0)
    _, singular_values, components = np.linalg.svd(
        log_spend[is_clean] - log_mean, full_matrices=False
    )
    components *= np.sign(components[range(6), np.abs(components).argmax(1)])[:, None]
    pca_scores = (log_spend - log_mean) @ components[:2].T
    mixture = brute_force.fit_gaussian_mixture(
        pca_scores[is_clean], np.eye(2)[(pca_scores[is_clean, 0] > 0) * 1], 1000
    )
    return SimpleNamespace(
        buyers=buyers,
        kept=is_clean,
        centre=log_mean,
        spreads=singular_values,
        axes=components,
        places=pca_scores,
        mixture=mixture,
    )


def parameters(mixture_pdf: pd.DataFrame) -> list[np.ndarray]:
    return [
        mixture_pdf[cols].to_numpy()
        for cols in ("weight", ["mean1", "mean2"], ["variance1", "variance2"])
    ]


def test_principal_components_and_projection(spark, odd, known):
    components = to_pandas(spend.spend_principal_components(spark, odd), "dimension")
    assert_allclose(components[AMOUNTS], known.axes, atol=1e-10)
    assert_allclose(
        components["explained_variance"], known.spreads**2 / (known.spreads**2).sum()
    )
    is_usable = ~np.isnan(known.places[:, 0])
    projected = to_pandas(spend.spend_projection(spark, odd), "buyer_id")
    assert_array_equal(projected["kept"], known.kept[is_usable])
    assert_allclose(projected[PLACE], known.places[is_usable], atol=1e-10)
    assert_allclose(
        projected[AMOUNTS],
        np.exp(known.centre + known.places[is_usable] @ known.axes[:2]),
    )


def test_tracked_buyers_are_returned_in_requested_order(spark, odd, known):
    positions = [90, 60, int(np.isnan(known.places[:, 0]).argmax())]
    actual = to_pandas(
        spend.tracked_buyers(spark, odd, [*positions, 5000]), "sample_no"
    )
    assert_array_equal(
        actual[["buyer_id", *AMOUNTS]],
        known.buyers.loc[positions, ["buyer_id", *AMOUNTS]],
    )
    assert_allclose(actual[PLACE], known.places[positions])


def test_mixture_and_channel_agreement(spark, odd, known):
    mixture = to_pandas(segmentation.segment_mixture(spark, odd), "segment")
    for actual_param, expected_param in zip(parameters(mixture), known.mixture):
        assert_allclose(actual_param, expected_param, atol=1e-3)
    segments = brute_force.mixture_posteriors(
        known.places[known.kept], *parameters(mixture)
    ).argmax(1)
    assert_array_equal(mixture["buyers"], np.bincount(segments))
    channels = known.buyers["channel"][known.kept]
    agreement = to_pandas(
        segmentation.segment_channel_agreement(spark, odd), "segment", "channel_name"
    )
    expected = pd.crosstab(
        segments, channels.where(channels.isin([1, 2]), 3)
    ).to_numpy()
    assert_array_equal(agreement["buyers"], expected.ravel())
    assert_allclose(
        agreement["segment_share"], (expected / expected.sum(1, keepdims=True)).ravel()
    )


def test_buyer_segmentation_end_to_end(spark, odd, known, tmp_path):
    actual = to_pandas(
        segmentation.buyer_segmentation(spark, odd, str(tmp_path)), "buyer_id"
    )
    is_usable = ~np.isnan(known.places[:, 0])
    assert_array_equal(
        actual["status"],
        np.select([known.kept, is_usable], ["kept", "outlier"], "unusable"),
    )
    assert actual[~is_usable].iloc[:, 2:].isna().all(axis=None)
    posteriors = brute_force.mixture_posteriors(known.places[is_usable], *known.mixture)
    assert_allclose(actual["probability"][is_usable], posteriors.max(1), atol=2e-3)
    assert_array_equal(actual["segment"][is_usable], posteriors.argmax(1))

    summary = to_pandas(segmentation.segment_summary(spark, odd), "segment")
    assert_allclose(
        summary[["mean_dim1", "mean_dim2"]],
        actual[known.kept].groupby("segment")[PLACE].mean(),
    )

    saved_df = spark.read.csv(
        get_current_path(spark, f"{tmp_path}/profiles"), header=True, inferSchema=True
    )
    centres = np.exp(known.centre + known.mixture[1] @ known.axes[:2])
    for profiles_df in (saved_df, segmentation.segment_profiles(spark, odd)):
        expected = [*centres, known.buyers[AMOUNTS].mean()]
        assert_allclose(
            to_pandas(profiles_df, "profile")[AMOUNTS], expected, rtol=1e-3, atol=0.5
        )


def test_scores_for_all_six_principal_components(spark, odd, known):
    actual = to_pandas(segmentation.spend_component_scores(spark, odd), "buyer_id")
    is_usable = ~np.isnan(known.places[:, 0])
    log_spend = np.log(
        known.buyers[AMOUNTS].where(known.buyers[AMOUNTS] > 0)
    ).to_numpy()
    assert_allclose(
        actual.filter(like="dim"), (log_spend - known.centre) @ known.axes.T, atol=1e-9
    )
    assert (
        actual["sample_no"].dropna().to_dict() == {90: 0, 60: 1, 437: 2}
        and actual["segment"][~is_usable].isna().all()
    )
    posteriors = brute_force.mixture_posteriors(known.places[is_usable], *known.mixture)
    assert_array_equal(actual["segment"][is_usable], posteriors.argmax(1))


def test_streamed_buyers_are_assigned_to_saved_segments(spark, odd, known):
    actual = to_pandas(intake.stream_buyer_assignment(spark, odd), "file_id", "line_no")
    records = run_sql(f"{SPEND_RECORDS} ORDER BY file_id, line_no", odd).to_pandas()
    log_spend = np.log(records[AMOUNTS].where(records[AMOUNTS] > 0))
    is_usable = records["usable"]
    q1, q3 = (
        np.log(known.buyers[AMOUNTS][~np.isnan(known.places[:, 0])])
        .quantile([0.25, 0.75])
        .to_numpy()
    )
    is_outlier = (
        (log_spend < q1 - 1.5 * (q3 - q1)) | (log_spend > q3 + 1.5 * (q3 - q1))
    ).any(axis=1)
    statuses = np.select(
        [~records["accepted"], ~is_usable, is_outlier],
        ["rejected", "unusable", "outlier"],
        "regular",
    )
    assert_array_equal(actual["status"], statuses)
    pca_scores = (log_spend[is_usable].to_numpy() - known.centre) @ known.axes[:2].T
    assert_allclose(actual[PLACE][is_usable], pca_scores, atol=1e-9)
    posteriors = brute_force.mixture_posteriors(pca_scores, *known.mixture)
    assert_allclose(actual["probability"][is_usable], posteriors.max(1), atol=2e-3)
    assert actual[~is_usable].iloc[:, 3:].isna().all(axis=None)


def test_segment_count_sweep_reports_local_optima_and_silhouette_scores(
    spark, odd, known
):
    actual = to_pandas(segmentation.segment_count_sweep(spark, odd), "k", "segment")
    points = known.places[known.kept]
    assert actual["is_best"].equals(actual["silhouette"] == actual["silhouette"].max())
    for k, mixture in actual.groupby("k"):
        posteriors = brute_force.mixture_posteriors(points, *parameters(mixture))
        assert mixture["mean1"].is_monotonic_increasing
        assert_allclose(mixture["weight"], posteriors.mean(0), atol=1e-3)
        assert_array_equal(
            mixture["buyers"], np.bincount(posteriors.argmax(1), minlength=k)
        )
        assert_allclose(
            mixture["silhouette"],
            brute_force.silhouette_scores(points, posteriors.argmax(1)).mean(),
            atol=0.02,
        )


def test_channel_silhouette_scores(spark, odd, known):
    is_included = known.kept & known.buyers["channel"].isin([1, 2])
    channels = known.buyers["channel"][is_included].to_numpy()
    expected = brute_force.silhouette_scores(known.places[is_included], channels)
    exact = to_pandas(segmentation.channel_silhouette(spark, odd), "buyer_id")
    assert_allclose(exact["silhouette"], expected, atol=1e-11)
    assert_allclose(exact["mean_silhouette"], expected.mean())
    expected_means = [
        expected[channels == 1].mean(),
        expected[channels == 2].mean(),
        expected.mean(),
    ]
    approximate = to_pandas(segmentation.channel_silhouette_approx(spark, odd), "scope")
    assert_allclose(approximate["mean_silhouette"], expected_means, atol=0.02)


def test_detergent_spend_is_predictable_from_other_categories(spark, medium):
    predictions = to_pandas(spend.spend_feature_relevance(spark, medium))
    actual = predictions["actual"]
    errors = predictions["predicted"] - predictions["actual"]
    assert errors.abs().mean() < 0.7 * (actual - actual.median()).abs().mean()
    assert_allclose(predictions["r2"], 1 - (errors**2).mean() / actual.var(ddof=0))


@pytest.mark.parametrize(
    "query",
    [
        spend.spend_principal_components,
        spend.spend_projection,
        segmentation.segment_mixture,
        segmentation.segment_count_sweep,
        segmentation.channel_silhouette,
        segmentation.channel_silhouette_approx,
    ],
)
def test_zero_variance_spend_returns_no_rows(spark, tmp_path, query):
    identical_buyers = pd.DataFrame(
        {"buyer_id": range(5), "channel": 1, "region_code": 1}
        | dict.fromkeys(AMOUNTS, 7)
    )
    identical_buyers.to_parquet(tmp_path / "buyer_spend.parquet")
    assert query(spark, str(tmp_path)).collect() == []
