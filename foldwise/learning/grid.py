"""Aggregate any number of low-dimensional points into a fixed-size grid summary."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.density import bin_indices

GRID_CELLS = 48**2


def summarize_grid(
    points_df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> pd.DataFrame:
    """Compute the count, means and variances per group and non-empty cell of a uniform grid.

    The result is collected to the driver, so the number of groups should be small.
    """
    num_bins = max(2, int(GRID_CELLS ** (1 / len(columns))))
    cell_id = F.aggregate(
        bin_indices(points_df, columns, num_bins),
        F.lit(0),
        lambda acc, index: acc * num_bins + index,
    )
    cells_df = (
        points_df.withColumn("cell", cell_id)
        .groupBy(*group_by, "cell")
        .agg(
            F.count("*").alias("count"),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*map(F.var_pop, columns)).alias("variances"),
        )
    )
    return cells_df.toArrow().to_pandas().sort_values([*group_by, "cell"])


def cells_to_arrays(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return cell counts, means and variances as arrays, rounded to be independent of input row order."""
    means, variances = (
        np.vstack(cells[name]).round(9) for name in ("means", "variances")
    )
    return cells["count"].to_numpy(), means, variances
