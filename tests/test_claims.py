"""Test claim models against brute force where the result is unique, and by held-out error otherwise."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from foldwise.plans.claims import profile, sql
from foldwise.plans.claims.features import (
    SELECTED_NUMERIC_COLUMNS,
    claim_feature_matrix,
)
from foldwise.sources.outputs import read_output
from tests.helpers import dense, to_pandas, run_sql, to_dense_matrix


@pytest.fixture(scope="module")
def known(odd):
    """Return the labelled and test claims sorted by ID, each with their feature vectors."""
    matrix = run_sql(sql.CLAIM_FEATURE_MATRIX, odd).to_pandas().sort_values("claim_id")
    vectors = dense(matrix, list(SELECTED_NUMERIC_COLUMNS))
    is_labelled = matrix["target"].notna()
    is_test = matrix["split"] == "test"
    return matrix[is_labelled], vectors[is_labelled], matrix[is_test], vectors[is_test]


@pytest.fixture(scope="module")
def costs(medium):
    return (
        pd.read_parquet(f"{medium}/claims_train.parquet")
        .set_index("claim_id")["loss"]
        .dropna()
    )


@pytest.fixture(scope="module")
def median_error(costs):
    return (costs - costs.median()).abs().mean()


def test_approximate_quartiles_are_within_rank_error_bound(spark, medium):
    claims = pd.read_parquet(f"{medium}/claims_train.parquet")
    quartiles = profile.claim_quartiles_approx(spark, medium).collect()
    assert len(quartiles) == 45
    for column, percentile, n, estimate in quartiles:
        values = claims[column][np.isfinite(claims[column])]
        assert (
            n == len(values)
            and (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        )
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_written_vectors_align_with_feature_names(spark, odd, tmp_path):
    claim_feature_matrix(spark, odd, str(tmp_path))
    features_pdf, names_pdf = (
        to_pandas(read_output(spark, f"{tmp_path}/{name}"))
        for name in ("features", "feature_names")
    )
    names = names_pdf.sort_values("index")["name"].to_numpy()
    vectors = to_dense_matrix(features_pdf["features"], len(names_pdf))
    assert [list(names[:-10][row == 1]) for row in vectors[:, :-10]] == features_pdf[
        "indicators"
    ].map(list).tolist()
    assert_array_equal(vectors[:, -10:], features_pdf[names[-10:]])
