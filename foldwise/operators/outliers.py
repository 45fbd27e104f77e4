"""Detect, filter and summarise outliers using Tukey's fences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.columns import melt_finite
from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_group_row_number
from foldwise.operators.quantiles import exact_quantiles
from foldwise.storage import checkpoint_dataframe, create_inline_table

# Distance from the quartiles to the fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5
# Whiskers include values that fall just outside a fence due to floating-point rounding.
WHISKER_TOLERANCE = 1e-12
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _tukey_fences[Value: (float, Column)](q1: Value, q3: Value) -> tuple[Value, Value]:
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


@dataclass(frozen=True)
class Fences:
    """The lower and upper fence of each column; both are None for a column without values."""

    limits: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Fences":
        quartiles = exact_quantiles(df, columns, (0.25, 0.75))
        limits = {name: _tukey_fences(*pair) for name, pair in quartiles.items()}
        return cls(dict.fromkeys(columns, (None, None)) | limits)

    def encloses(self, values: Sequence[Column] = ()) -> Column:
        """Return whether all the fitted columns, or ``values`` if given, lie within the fences."""
        in_bounds = F.lit(True)
        for value, (lower, upper) in zip(
            values or map(F.col, self.limits), self.limits.values()
        ):
            in_bounds &= value.between(lower, upper)
        return in_bounds

    def breaches(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per outlier value; ``flags`` is the number of outliers in the same input row."""
        value_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("double").alias("value"),
                F.lit(lower).cast("double").alias("lower_fence"),
                F.lit(upper).cast("double").alias("upper_fence"),
            )
            for name, (lower, upper) in self.limits.items()
        ]
        outliers = F.filter(
            F.array(*value_structs),
            lambda x: ~x.value.between(x.lower_fence, x.upper_fence),
        )
        flagged_df = df.filter(~self.encloses()).select(key, outliers.alias("outside"))
        return flagged_df.select(
            key, F.inline("outside"), F.size("outside").alias("flags")
        )


def _whiskers(value: Column, tolerance: float) -> list[Column]:
    """Return whisker and outlier count aggregates. Input rows must include their group's ``q1`` and ``q3``."""
    lower, upper = _tukey_fences(F.col("q1"), F.col("q3"))
    is_below = value < lower - tolerance
    is_above = value > upper + tolerance
    inlier = F.when(~is_below & ~is_above, value)
    return [
        F.min(inlier).alias("low_whisker"),
        F.max(inlier).alias("high_whisker"),
        F.count_if(is_below).alias("low_outliers"),
        F.count_if(is_above).alias("high_outliers"),
    ]


def box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per column: quartiles, whiskers and outlier counts."""
    quartile_rows = [
        (columns.index(name), name, *quartiles)
        for name, quartiles in exact_quantiles(df, columns).items()
    ]
    schema = "column_no int, column_name string, q1 double, median double, q3 double"
    joined_df = melt_finite(df, columns).join(
        F.broadcast(create_inline_table(df.sparkSession, quartile_rows, schema)),
        "column_no",
    )
    return joined_df.groupBy("column_name", *QUARTILES).agg(
        *_whiskers(F.col("value"), WHISKER_TOLERANCE)
    )


def grouped_box_plot_stats(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    tolerance: float = WHISKER_TOLERANCE,
) -> DataFrame:
    """Compute box plot statistics and the count ``n`` of a finite column for any number of groups of any size."""
    ranked_df = with_group_row_number(
        df, group_by, [column, *df.drop(*group_by, column).columns], group_size="n"
    )
    value, rank = F.col(column), F.col("place") - 1

    def interpolate_quantile(probability: float) -> Column:
        target_rank = probability * (F.col("n") - 1)
        lower, upper = (
            F.max(F.when(rank == round_fn(target_rank), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (target_rank - F.floor(target_rank)) * (upper - lower)

    quartiles_df = ranked_df.groupBy(*group_by, "n").agg(
        *(interpolate_quantile(p).alias(name) for name, p in QUARTILES.items())
    )
    joined_df = join_lookup(
        ranked_df.drop("n"), checkpoint_dataframe(quartiles_df), group_by
    )
    return joined_df.groupBy(*group_by, "n", *QUARTILES).agg(
        *_whiskers(value, tolerance)
    )
