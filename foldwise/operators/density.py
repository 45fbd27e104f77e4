"""Aggregations for histograms, scatter matrices and kernel density estimates.

Only per-column range and dispersion statistics are broadcast or collected.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import equal_width_bin
from foldwise.functions.vectors import nested_literal
from foldwise.operators.columns import (
    aggregate_columns,
    finite_array,
    melt_finite,
    column_name_at,
)
from foldwise.running import get_compute_partition_count
from foldwise.storage import ship_library

KERNEL_CHUNK_VALUES = 128
# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 39


def bin_indices(df: DataFrame, columns: Sequence[str], bins: int) -> Column:
    """Return an array with the row's equal-width bin index for each column; null for missing values."""
    ranges = nested_literal(
        aggregate_columns(df, columns, F.min("value"), F.max("value")),
        "array<array<double>>",
    )
    return F.zip_with(
        finite_array(columns),
        ranges,
        lambda x, bounds: F.when(
            x.isNotNull(), equal_width_bin(x, bounds[0], bounds[1], bins)
        ),
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count values per equal-width bin, including empty bins. A constant column gets a range of 1."""
    values_df = melt_finite(df, columns)
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy("column_no").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    counts_df = (
        values_df.join(F.broadcast(bounds_df), "column_no")
        .withColumn("bin", equal_width_bin(F.col("value"), low, high, bins))
        .groupBy("column_no", "low", "high")
        .agg(
            F.array(*(F.count_if(bin_index == i) for i in range(bins))).alias("counts")
        )
    )
    return counts_df.select("*", F.posexplode("counts").alias("bin", "rows")).select(
        column_name_at(columns).alias("column_name"),
        "bin",
        (low + bin_index * (high - low) / bins).alias("lower_edge"),
        (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
        "rows",
    )


def pair_density(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a 2D histogram for every pair of columns, omitting empty bins."""
    return (
        df.select(bin_indices(df, columns, bins).alias("bins"))
        .select("bins", F.posexplode("bins").alias("b", "bin_b"))
        .select(
            F.posexplode(F.slice("bins", 1, F.col("b"))).alias("a", "bin_a"),
            "b",
            "bin_b",
        )
        .dropna()
        .groupBy("a", "b", "bin_a", "bin_b")
        .agg(F.count("*").alias("rows"))
        .select(
            column_name_at(columns, "a").alias("column_a"),
            column_name_at(columns, "b").alias("column_b"),
            "bin_a",
            "bin_b",
            "rows",
        )
    )


def _kernel_sums(
    grid: np.ndarray, width: float, values: np.ndarray, counts: np.ndarray
):
    """Sum count-weighted Gaussian kernels at each grid point, skipping zero terms. ``values`` must be sorted."""
    sums = np.zeros(len(grid))
    for start in range(0, len(values), KERNEL_CHUNK_VALUES):
        chunk = slice(start, start + KERNEL_CHUNK_VALUES)
        support = (
            values[chunk][0] - KERNEL_CUTOFF * width,
            values[chunk][-1] + KERNEL_CUTOFF * width,
        )
        grid_slice = slice(*np.searchsorted(grid, support))
        sums[grid_slice] += (
            np.exp(-0.5 * ((grid[grid_slice, None] - values[chunk]) / width) ** 2)
            @ counts[chunk]
        )
    return sums


def kernel_density(df: DataFrame, columns: Sequence[str], points: int) -> DataFrame:
    """Compute a Gaussian KDE over each non-constant column's range, using Scott's bandwidth for its ``n`` values.

    Duplicate values are pre-aggregated into counts. Each task then reduces its values to partial curves,
    which avoids materialising a row per value and grid point.
    """
    ship_library(df.sparkSession)
    values_df = melt_finite(df, columns)
    stats_df = values_df.groupBy("column_no").agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev_samp("value")
    )
    kde_params = {
        column_no: (np.linspace(low, high, points), stddev * n**-0.2, n)
        for column_no, n, low, high, stddev in stats_df.collect()
        if low < high
    }

    def compute_partial_densities(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for column_no, group in batch.groupby("column_no"):
                grid, bandwidth, n = kde_params[column_no]
                sums = _kernel_sums(
                    grid,
                    bandwidth,
                    group["value"].to_numpy(),
                    group["count"].to_numpy(),
                )
                curve = {
                    "column_no": column_no,
                    "point": range(points),
                    "n": n,
                    "x": grid,
                    "bandwidth": bandwidth,
                }
                yield pd.DataFrame(
                    curve | {"part": sums / (n * bandwidth * math.sqrt(math.tau))}
                )

    return (
        values_df.where(F.col("column_no").isin(list(kde_params)))
        .groupBy("column_no", "value")
        .count()
        .repartition(get_compute_partition_count(df.sparkSession), "value")
        .sortWithinPartitions("column_no", "value")
        .mapInPandas(
            compute_partial_densities,
            "column_no int, point int, n bigint, x double, bandwidth double, part double",
        )
        .groupBy(
            column_name_at(columns).alias("column_name"), "point", "n", "x", "bandwidth"
        )
        .agg(F.sum("part").alias("density"))
    )
