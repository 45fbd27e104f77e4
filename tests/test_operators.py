"""Tests for the shared operators, covering known results and code paths used only for large datasets."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.functions import metrics
from foldwise.functions.text import split_fields
from foldwise.functions.vectors import sparse_vector, to_array
from foldwise.operators.density import histograms
from foldwise.operators.encoding import (
    FeatureEncoder,
    fit_shared_categories,
    fit_standard_scaling,
)
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import (
    rows_at,
    rows_between,
    with_row_index,
    with_rank,
    with_rolling_means,
)
from foldwise.operators.outliers import Fences, grouped_box_plot_stats
from foldwise.operators.profile import correlations, describe
from foldwise.operators.quantiles import approximate_quantiles, exact_quantiles
from foldwise.operators.splits import (
    fold_by_order,
    shuffled_split,
    with_consecutive_folds,
)
from foldwise.storage import create_inline_table
from tests.helpers import assert_same_rows, to_pandas


def column(spark, values, data_type="double"):
    return create_inline_table(spark, [(value,) for value in values], f"x {data_type}")


def test_describe_interpolates_quartiles_and_corrects_skewness_bias(spark):
    row = describe(
        column(spark, [1, 2, 3, 10, None, math.nan, math.inf]), ["x"]
    ).first()
    assert (row.n, row.q1, row.median, row.q3) == (4, 1.75, 2.5, 4.75)
    assert row.skewness == pytest.approx(1.763633)


def test_constant_column_has_histogram_but_null_skewness_and_correlation(spark):
    df = column(spark, [0.1] * 7).withColumn("y", F.monotonically_increasing_id())
    assert describe(df, ["x"]).first().skewness is None
    assert {(a, b): r for a, b, _, r in correlations(df, ["x", "y"]).collect()} == {
        ("x", "x"): None,
        ("x", "y"): None,
        ("y", "x"): None,
        ("y", "y"): 1.0,
    }
    assert (
        to_pandas(histograms(df, ["x"], 10), "bin")["rows"].tolist()
        == [0] * 5 + [7] + [0] * 4
    )


def test_fences_flag_only_values_strictly_out_of_bounds(spark):
    fences = Fences.fit(column(spark, [1, 2, 3, 10]), ["x"])
    assert fences.limits == {"x": (-2.75, 9.25)}
    test_df = column(spark, [-2.75, 9.25, 10]).withColumn("key", F.col("x"))
    assert [row.value for row in fences.breaches(test_df, "key").collect()] == [10]


def test_quantiles_stay_exact_with_repeated_bracket_refinement(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(0, 3, 60_001),
            "lumpy": np.where(rng.random(60_001) < 0.4, 0.3, rng.random(60_001)),
            "two_values": np.arange(60_001) % 2.0,
        }
    )
    probabilities = (0, 0.00001, 0.18, 0.25, 0.5, 0.500005, 0.75, 1)
    actual = exact_quantiles(
        spark.createDataFrame(pdf).checkpoint(),
        list(pdf),
        probabilities,
        bracket_values=20,
    )
    for name in pdf:
        assert actual[name] == pytest.approx(
            np.quantile(pdf[name], probabilities), rel=1e-9
        )


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(50_000).select(
        (F.col("id") * 7919 % 50_000).alias("x"), F.lit(math.nan).alias("none")
    )
    for name, percent, n, estimate in approximate_quantiles(
        df, df.columns, (25, 75), 0.001
    ).collect():
        if name == "none":
            assert (n, estimate) == (0, None)
        else:
            assert n == 50_000 and abs(estimate - 500 * percent) <= 51


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000 * 3 - 50).alias("key"))
    assert to_pandas(with_row_index(df, ["key"]), "key")["position"].tolist() == list(
        range(1000)
    )
    assert sorted(rows_between(df, ["key"], 2, 4).collect()) == [(-44, 2), (-41, 3)]
    assert to_pandas(rows_at(df, ["key"], [9, 200_000, 0, 9]), "request_no")[
        "key"
    ].tolist() == [-23, -50, -23]


def test_ties_share_a_rank(spark):
    ranked_df = with_rank(column(spark, [5, 9, 5, 1, 9, 9]), F.col("x"), "place")
    assert sorted(ranked_df.collect()) == [
        (1, 6),
        (5, 4),
        (5, 4),
        (9, 1),
        (9, 1),
        (9, 1),
    ]


@pytest.mark.parametrize("block_rows", [10, 13, 1000])
def test_rolling_means_span_block_boundaries(spark, block_rows):
    pdf = pd.DataFrame(
        {"key": [0] * 150 + [1] * 9 + [2] * 41, "step": np.arange(200) ** 2}
    )
    pdf["x"] = np.where(pdf.index % 47 == 30, np.nan, np.sin(pdf.index))
    rolling_df = with_rolling_means(
        spark.createDataFrame(pdf),
        ["key"],
        ["step"],
        {"mean": F.col("x")},
        10,
        block_rows,
    )
    np.testing.assert_allclose(
        to_pandas(rolling_df, "step")["mean"],
        pdf.groupby("key")["x"].rolling(10).mean(),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 ELSE nullif(id, 7) END AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("int(id) AS key", "id * 10 AS value")
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how, broadcast_rows=0),
        skewed_df.join(lookup_df, "key", how),
    )


def test_split_has_exact_sizes_and_ignores_input_order(spark):
    df = spark.range(101).withColumn("label", (F.col("id") % 10 == 0).cast("int"))
    split = shuffled_split(df, "id", Fraction(3, 10), 1, "label")
    assert split.train_counts == {0: 62, 1: 8}
    assert to_pandas(split.train, "position")["position"].tolist() == list(range(70))
    assert_same_rows(
        shuffled_split(df.repartition(7), "id", Fraction(3, 10), 1, "label").rows,
        split.rows,
    )


@pytest.mark.parametrize(("size", "expected"), [(23, [3] * 3 + [2] * 7), (4, [1] * 4)])
def test_remainder_rows_are_assigned_to_first_folds(spark, size, expected):
    df = spark.range(size)
    folds = to_pandas(
        with_consecutive_folds(df, "id", 10).withColumn(
            "again", fold_by_order(df, df.id, 10)
        )
    )
    assert folds.groupby("fold").size().tolist() == expected
    assert folds["fold"].equals(folds["again"])


def test_standard_scaling_uses_population_stddev(spark):
    [feature] = fit_standard_scaling(column(spark, [0, 1, 4, 6, None]), ["x"])
    assert (feature.centre, feature.scale) == pytest.approx((2.75, 2.384848))


def test_level_is_rare_at_1_percent_and_not_dominant_at_99_percent(spark):
    train_df = spark.range(100).selectExpr(
        "if(id = 0, 'B', 'A') AS kept", "'A' AS dominated"
    )
    encoder = FeatureEncoder(
        [], fit_shared_categories({"train": train_df}, train_df.columns)["train"]
    )
    assert encoder.feature_names == ["kept_A", "kept_rare"]
    test_df = column(spark, ["A", "B", "new", None], "string").toDF("kept")
    assert [
        row.features.indices for row in test_df.select(encoder.features()).collect()
    ] == [[0], [1], [1], []]


@pytest.mark.parametrize(
    ("trusting", "expected"), [(False, ["x_A"]), (True, ["x_A", "x_B", "x_C"])]
)
def test_encoding_of_levels_present_in_only_one_table(spark, trusting, expected):
    tables = {
        "train": column(spark, "AB", "string"),
        "test": column(spark, "AC", "string"),
    }
    assert [
        category.names
        for [category] in fit_shared_categories(tables, ["x"], trusting).values()
    ] == [expected] * 2


def test_box_plot_stats_for_multi_partition_and_single_value_groups(spark):
    values = [("wide", value) for value in (-50, *range(1, 8), 14, 99)] + [
        ("single", 3)
    ]
    stats_df = grouped_box_plot_stats(
        create_inline_table(spark, values, "name string, x double"), ["name"], "x"
    )
    assert sorted(stats_df.collect()) == [
        ("single", 1, 3, 3, 3, 3, 3, 0, 0),
        ("wide", 10, 2.25, 4.5, 6.75, 1, 7, 1, 2),
    ]


def test_sparse_vectors_convert_to_dense_arrays(spark):
    df = create_inline_table(
        spark,
        [([], []), ([0, 3], [1, 2]), ([1, 2], [3, 4])],
        "at array<int>, x array<double>",
    )
    actual = df.select(to_array(sparse_vector(df["at"], df["x"]), 4)).collect()
    assert [row[0] for row in actual] == [[0, 0, 0, 0], [1, 0, 0, 2], [0, 3, 4, 0]]


def test_regression_metrics(spark):
    df = create_inline_table(spark, [(1, 1), (2, 2), (3, 4)], "y double, p double")
    assert df.agg(metrics.r2(df.y, df.p), metrics.r2(F.lit(0.1), df.p)).first() == (
        0.5,
        None,
    )
    assert tuple(
        df.select(*metrics.fair_derivatives(F.lit(0.7))).first()
    ) == pytest.approx((0.35, 0.25))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,;" \\\né', max_size=6), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_quoted_fields_survive_a_round_trip(spark, records):
    def quote_field(field: str) -> str:
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"é') else field
        )

    lines_df = column(
        spark, [",".join(map(quote_field, record)) for record in records], "string"
    )
    actual = [
        row[0] for row in lines_df.select(split_fields(F.col("x"), ",")).collect()
    ]
    assert actual == records
