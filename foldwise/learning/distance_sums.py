"""Compute each 2D point's sum of distances to all other points in near-linear time.

The plane is partitioned into cells, and exact pairwise distances are computed only between neighbouring
cells. A box farther away than its own width is approximated by a 16 by 16 Chebyshev grid of weighted proxy
points, accurate to about thirteen digits (Wang, Krasny and Tlupova 2020). A few such grids cover the far
field, so every pair contributes to the sum without distant pairs being materialised.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.vectors import from_array
from foldwise.learning.cells import Cells
from foldwise.operators.joins import join_lookup
from foldwise.running import repartition_and_group
from foldwise.storage import checkpoint_dataframe, create_inline_table

CELL_POINTS = 1024
GRID_SIDE = 16
GRID_ANGLES = np.pi * (np.arange(GRID_SIDE) + 0.5) / GRID_SIDE
BROADCAST_GRIDS = 2000
CHUNK_POINTS = 32
# Cells that the tree could not split further are hashed into parts to bound the tile size.
TILE = ("cell", "part")


def _compute_grid_weights(cells: Cells, tile: pd.DataFrame) -> pd.DataFrame:
    """Compute a tile's contribution to the proxy weights of every node from the root to its leaf."""
    coords = np.vstack(tile["features"])
    counts = np.vstack(tile["counts"])
    degrees = np.arange(GRID_SIDE)
    to_grid = (
        np.cos(np.outer(degrees, GRID_ANGLES))
        * np.where(degrees, 2, 1)[:, None]
        / GRID_SIDE
    )
    node, contributions = 0, []
    while True:
        extent = cells.high[node] - cells.low[node]
        scaled_coords = (
            2 * (coords - cells.low[node]) / np.where(extent > 0, extent, 1) - 1
        )
        basis_x, basis_y = (
            np.polynomial.chebyshev.chebvander(scaled_coords.T, GRID_SIDE - 1) @ to_grid
        )
        weights = np.stack(
            [(basis_x.T * count) @ basis_y for count in counts.T], -1
        ).ravel()
        contributions.append(
            pd.DataFrame({"node": node, "slot": range(len(weights)), "weight": weights})
        )
        if not cells.child[node]:
            return pd.concat(contributions)
        node = cells.child[node] + (coords[0, cells.axis[node]] > cells.cut[node])


def _build_grids(tiled_df: DataFrame, cells: Cells) -> DataFrame:
    """Aggregate the proxy weights of each tree ``node``, ordered by grid point and cluster."""
    return checkpoint_dataframe(
        repartition_and_group(tiled_df, *TILE)
        .applyInPandas(
            lambda tile: _compute_grid_weights(cells, tile),
            "node int, slot int, weight double",
        )
        .groupBy("node", "slot")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "weight")))["weight"].alias(
                "values"
            )
        )
    )


def _build_proxy_points(cells: Cells, node: int, weights: np.ndarray) -> np.ndarray:
    """Return a node's proxy points in the same layout as real points: x, y and one weight per cluster."""
    x, y = (
        cells.low[node]
        + np.outer(np.cos(GRID_ANGLES) + 1, cells.high[node] - cells.low[node]) / 2
    ).T
    return np.column_stack(
        [
            np.repeat(x, GRID_SIDE),
            np.tile(y, GRID_SIDE),
            weights.reshape(GRID_SIDE**2, -1),
        ]
    )


def _find_tile_sources(
    cells: Cells, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each tile's near-field leaves and far-field nodes, which cover every point exactly once."""
    widths = (cells.high - cells.low).max(1)
    for tiles in batches:
        low = cells.low[tiles["cell"]]
        high = cells.high[tiles["cell"]]
        tile_indices, nodes, is_near = cells.walk(
            low, high, lambda _, node, dist_sq: dist_sq <= widths[node] ** 2
        )
        yield tiles.iloc[tile_indices].assign(node=nodes, near=is_near)


def _sum_tile_distances(
    cells: Cells, tile: pd.DataFrame, sources: pd.DataFrame
) -> pd.DataFrame:
    x, y = np.vstack(tile["features"]).T.copy()
    sums = np.zeros((len(tile["counts"].iloc[0]), len(tile)))
    for node, is_near, values in zip(
        sources["node"], sources["near"], sources["values"]
    ):
        points = (
            values.reshape(-1, 2 + len(sums))
            if is_near
            else _build_proxy_points(cells, node, values)
        )
        for start in range(0, len(points), CHUNK_POINTS):
            chunk = points[start : start + CHUNK_POINTS]
            sums += chunk[:, 2:].T @ np.sqrt(
                (chunk[:, :1] - x) ** 2 + (chunk[:, 1:2] - y) ** 2
            )
    return pd.DataFrame({"x": x, "y": y, "sums": list(sums.T)})


def compute_distance_sums(coords_df: DataFrame) -> DataFrame:
    """Sum the Euclidean distances from each location to the points of each cluster.

    ``coords_df`` has one row per distinct (x, y) location in ``features``, with the number of points per
    cluster at that location in ``counts``. Returns ``x``, ``y`` and ``sums``, an array indexed by cluster.
    """
    cells = Cells.fit(
        coords_df.select(from_array("features").alias("features")),
        2,
        min(CELL_POINTS, coords_df.count() // 4),
    )
    leaves = np.flatnonzero(cells.child == 0)
    part_counts = zip(leaves, (cells.size[leaves] - 1) // CELL_POINTS + 1)
    tiled_df = checkpoint_dataframe(
        coords_df.withColumn("cell", cells.leaf_of(from_array("features")))
        .join(
            F.broadcast(
                create_inline_table(
                    coords_df.sparkSession, part_counts, "cell int, parts int"
                )
            ),
            "cell",
        )
        .withColumn("part", F.pmod(F.hash("features"), "parts"))
    )
    tile_keys_df = tiled_df.select(*TILE).distinct()
    sources_df = checkpoint_dataframe(
        tile_keys_df.mapInPandas(
            partial(_find_tile_sources, cells),
            "cell int, part int, node int, near boolean",
        )
    )
    points_df = tiled_df.groupBy(*TILE).agg(
        F.flatten(F.collect_list(F.concat("features", "counts")))
    )
    near_df = sources_df.where("near").join(
        points_df.drop("part").toDF("node", "values"), "node"
    )
    far_df = join_lookup(
        sources_df.where("NOT near"),
        _build_grids(tiled_df, cells),
        ["node"],
        "inner",
        BROADCAST_GRIDS,
    )
    cogrouped = repartition_and_group(tiled_df, *TILE).cogroup(
        repartition_and_group(near_df.unionByName(far_df), *TILE)
    )
    schema = "x double, y double, sums array<double>"
    return cogrouped.applyInPandas(
        lambda tile, sources: _sum_tile_distances(cells, tile, sources), schema
    )
