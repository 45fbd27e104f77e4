"""Exact quantiles without a global sort or shuffling a column into a single task.

A mergeable sketch with a known rank error brackets each target rank. Brackets that still hold many
values are sketched again, shrinking by a factor of about 300 per scan. Only the few distinct values
inside the final brackets are collected, so two scans are enough for up to several million rows.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.vectors import vector
from foldwise.operators.columns import melt_finite
from foldwise.storage import create_inline_table

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10_000
SKETCH_STEPS = 1_000
BRACKET_VALUES = 20_000


@dataclass
class _Bracket:
    """A closed interval known to contain the values on both sides of a fractional, 0-based rank."""

    column_no: int
    rank: float
    low: float = -math.inf
    high: float = math.inf
    most_inside: float = math.inf

    def narrow(
        self, preceding_count: int, interior_count: int, sketch: list[float] | None
    ) -> None:
        """Tighten the bounds, given a sketch of the values strictly inside and the count of preceding values."""
        if not interior_count:
            self.most_inside = 0
            return
        rank_error = interior_count / SKETCH_ACCURACY + 2
        low_index = math.floor(
            (self.rank - preceding_count - rank_error) / interior_count * SKETCH_STEPS
        )
        high_index = math.ceil(
            (self.rank - preceding_count + 1 + rank_error)
            / interior_count
            * SKETCH_STEPS
        )
        if low_index >= 0:
            self.low = sketch[min(low_index, SKETCH_STEPS)]
        if high_index <= SKETCH_STEPS:
            self.high = sketch[max(high_index, 0)]
        self.most_inside = (
            high_index - low_index
        ) * interior_count / SKETCH_STEPS + 2 * rank_error

    def interpolate(self, counts: list[tuple[float, int]]) -> float:
        """Interpolate the quantile from sorted value counts that cover all ranks up to the upper bound."""
        lower = _value_at_rank(counts, math.floor(self.rank))
        upper = _value_at_rank(counts, math.ceil(self.rank))
        return lower + (upper - lower) * (self.rank % 1)


def _value_at_rank(counts: list[tuple[float, int]], rank: int) -> float:
    for value, count in counts:
        rank -= count
        if rank < 0:
            return value
    raise RuntimeError("the table changed between two scans")


def _quantile_sketch(value: Column) -> Column:
    probabilities = vector(step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    return F.percentile_approx(value, probabilities, SKETCH_ACCURACY).alias("marks")


def _filter_by_upper_bounds(
    values_df: DataFrame, brackets: list[_Bracket]
) -> DataFrame:
    bounds_df = create_inline_table(
        values_df.sparkSession,
        [
            (bracket_no, b.column_no, b.low, b.high)
            for bracket_no, b in enumerate(brackets)
        ],
        "bracket int, column_no int, low double, high double",
    )
    return values_df.join(F.broadcast(bounds_df), "column_no").filter("value <= high")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    bracket_values: int = BRACKET_VALUES,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of the finite values, omitting columns that have none."""
    values_df = melt_finite(df, columns)
    value = F.col("value")
    brackets = []
    for column_no, n, sketch in (
        values_df.groupBy("column_no")
        .agg(F.count("*"), _quantile_sketch(value))
        .collect()
    ):
        for probability in probabilities:
            brackets.append(_Bracket(column_no, probability * (n - 1)))
            brackets[-1].narrow(0, n, sketch)

    while oversized := [
        bracket for bracket in brackets if bracket.most_inside > bracket_values
    ]:
        interior_value = F.when((value > F.col("low")) & (value < F.col("high")), value)
        agg_exprs = (
            F.count_if(value <= F.col("low")),
            F.count(interior_value),
            _quantile_sketch(interior_value),
        )
        for bracket_no, *stats in (
            _filter_by_upper_bounds(values_df, oversized)
            .groupBy("bracket")
            .agg(*agg_exprs)
            .collect()
        ):
            oversized[bracket_no].narrow(*stats)

    bucketed_value = F.when(value < F.col("low"), -math.inf).otherwise(value)
    counts = defaultdict(list)
    for bracket_no, *value_count in (
        _filter_by_upper_bounds(values_df, brackets)
        .groupBy("bracket", bucketed_value)
        .count()
        .collect()
    ):
        counts[bracket_no].append(value_count)
    quantiles = defaultdict(list)
    for bracket_no, bracket in enumerate(brackets):
        quantiles[columns[bracket.column_no]].append(
            bracket.interpolate(sorted(counts[bracket_no]))
        )
    return {name: quantiles[name] for name in columns if name in quantiles}


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return ``(column_name, percent, n, estimate)`` from a single scan, with a bounded relative rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", probabilities, math.ceil(2 / rank_error))
    sketches_df = (
        melt_finite(df, columns)
        .groupBy("column_no")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    percentiles_df = create_inline_table(
        df.sparkSession,
        [
            (*column, *percentile)
            for column in enumerate(columns)
            for percentile in enumerate(percentiles)
        ],
        "column_no int, column_name string, place int, percent int",
    )
    return percentiles_df.join(F.broadcast(sketches_df), "column_no", "left").select(
        "column_name",
        "percent",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.get("estimates", F.col("place")).alias("estimate"),
    )
