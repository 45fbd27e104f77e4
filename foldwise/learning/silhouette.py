"""Silhouette scores using true Euclidean distance; MLlib offers only the squared variant.

A point's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its cluster
and ``b`` is its lowest mean distance to another cluster. A point in a singleton cluster scores 0, and
the score is null if there is only one cluster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.vectors import nested_literal
from foldwise.learning.distance_sums import compute_distance_sums
from foldwise.learning.grid import cells_to_arrays, summarize_grid
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe, create_inline_table

CHUNK_CELLS = 64


def with_silhouettes(
    points_df: DataFrame, x_col: str, y_col: str, cluster_col: str
) -> DataFrame:
    """Add ``own_distance``, ``other_distance`` and ``silhouette`` columns. Assumes a small number of clusters."""
    cluster_sizes = dict(sorted(points_df.groupBy(cluster_col).count().collect()))
    if not cluster_sizes:
        null_double = F.lit(None).cast("double")
        return points_df.withColumns(
            dict.fromkeys(("own_distance", "other_distance", "silhouette"), null_double)
        )
    counts = F.array(
        *(
            F.count_if(F.col(cluster_col) == label).cast("double")
            for label in cluster_sizes
        )
    )
    coords_df = (
        points_df.groupBy(x_col, y_col)
        .agg(counts.alias("counts"))
        .select(F.array(x_col, y_col).alias("features"), "counts")
    )
    sums_df = checkpoint_dataframe(
        compute_distance_sums(checkpoint_dataframe(coords_df))
    ).toDF(x_col, y_col, "_sums")

    cluster_index = (
        F.array_position(F.lit(list(cluster_sizes)), F.col(cluster_col)) - 1
    ).cast("int")
    size_array = nested_literal(list(cluster_sizes.values()), "array<bigint>")
    other_distances = F.transform(
        "_sums", lambda total, i: F.when(i != cluster_index, total / size_array[i])
    )
    a = F.col("own_distance")
    b = F.col("other_distance")
    score = F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
    return (
        join_lookup(points_df, sums_df, [x_col, y_col])
        .withColumn(
            "own_distance",
            F.try_divide(F.col("_sums")[cluster_index], size_array[cluster_index] - 1),
        )
        .withColumn("other_distance", F.array_min(other_distances))
        .withColumn("silhouette", F.when(b.isNotNull(), score))
        .drop("_sums")
    )


def _cluster_silhouettes(cells: pd.DataFrame) -> Iterator[tuple]:
    counts, means, variances = cells_to_arrays(cells)
    labels, cluster_indices = np.unique(cells["cluster"], return_inverse=True)
    is_member = cluster_indices[:, None] == np.arange(len(labels))
    weights = is_member * counts[:, None].astype(float)
    squared_norms = (means**2 + variances).sum(1)
    sums = np.zeros_like(weights)
    cluster_sizes = weights.sum(0)
    for start in range(0, len(cells), CHUNK_CELLS):
        rows = slice(start, start + CHUNK_CELLS)
        sums[rows] = (
            np.sqrt(
                np.abs(
                    squared_norms[rows, None]
                    + squared_norms
                    - 2 * means[rows] @ means.T
                )
            )
            @ weights
        )
    a = sums[is_member] / np.maximum(cluster_sizes[cluster_indices] - 1, 1)
    b = np.where(is_member, np.finfo(float).max, sums / cluster_sizes).min(1)
    scores = (
        (cluster_sizes[cluster_indices] > 1)
        * (b - a)
        / np.maximum(np.maximum(a, b), 1e-6)
    )
    for label, size, total in zip(labels.tolist(), cluster_sizes, scores @ weights):
        yield label, int(size), total / size if len(labels) > 1 else None


def approximate_silhouettes(points_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``points`` count and mean ``silhouette`` per ``clustering`` and ``cluster`` from one grid summary.

    Every point is included through its grid cell, so the error in a distance is less than one cell width.
    """
    cells = summarize_grid(points_df, columns, ["clustering", "cluster"])
    rows = [
        (key, *row)
        for key, group in cells.groupby("clustering")
        for row in _cluster_silhouettes(group)
    ]
    schema = "clustering int, cluster int, points bigint, silhouette double"
    return create_inline_table(points_df.sparkSession, rows, schema)
