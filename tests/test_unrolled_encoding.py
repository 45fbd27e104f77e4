"""Tests for the unrolled FeatureEncoder expression."""

from foldwise.operators.encoding import (
    CategoricalFeature,
    FeatureEncoder,
    NumericFeature,
)
from foldwise.storage import create_inline_table


def test_unrolled_features_match_lookup_without_higher_order_functions(spark):
    # These synthetic levels resemble malformed SQL to exercise escaping.
    levels = ["it's", "back\\slash", "", "é", "${x}", "ignored"]
    level_to_feature = {level: f"a_{level}" for level in levels[:-1]}
    categories = [
        CategoricalFeature(
            "a",
            [*level_to_feature.values(), "other"],
            level_to_feature | {"ignored": None},
            "other",
        ),
        CategoricalFeature("b", [], {}),
    ]
    df = create_inline_table(
        spark,
        [(level, level, 2.5) for level in [*levels, "new", None]],
        "a string, b string, x double",
    )
    for encoder in FeatureEncoder(
        [NumericFeature("x")], categories, indicators_first=True
    ), FeatureEncoder([NumericFeature("x")], []):
        assert (
            df.select(encoder.unrolled_features()).collect()
            == df.select(encoder.features()).collect()
        )
        assert "->" not in str(encoder.unrolled_features())
