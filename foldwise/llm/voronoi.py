"""Exact set-similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

A small region is joined in a single task. In a large region, pivots are selected and each member is assigned to
its nearest pivot's cell, or to an outer cell if no pivot is close. By the triangle inequality, a member can link
to another cell only if it lies in a window along their boundary, in which case it is replicated to that cell
(``is_guest``). The cells become the next level's regions. A region that pivots can no longer split is joined in
tiles of bounded size.

Each member has a ``marks`` bitmask, and members that share a bit are not compared. Replicas in the same cell share
a bit, since their pairs are handled in another cell. If only connectivity is needed, members already connected to
the cell's pivot also share one. A dense cluster of near-duplicates then costs only a few comparisons per member.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.arrays import Ragged, run_start_mask
from foldwise.llm.bloom import split_by_bloom_filter
from foldwise.storage import checkpoint_dataframe

# Bit 0 of marks is reserved for the initial regions. Each level uses two more bits, and tiles use the last two.
MAX_LEVELS = 30
TILE_FLAGS = (1 << 61, 1 << 62)
MATRIX_CELLS = 2**22
LINKS_SCHEMA = "doc_id bigint, other_id bigint, similarity double"


def intersection_sizes(sets: Ragged, num_leading: int) -> np.ndarray:
    """Compute the size of each set's intersection with each of the first ``num_leading`` sets."""
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    rows = sets.row_numbers()[order]
    run_ids = np.cumsum(is_run_start) - 1
    is_shared = (
        (np.bincount(run_ids) > 1) & (np.bincount(run_ids, rows < num_leading) > 0)
    )[run_ids]
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sets), num_leading), np.int64)
    chunk_width = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        low, high = np.searchsorted(columns, [start, start + chunk_width])
        incidence = np.zeros((len(sets), columns[high - 1] - start + 1), np.float32)
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersections += (incidence @ incidence[:num_leading].T).astype(np.int64)
    np.fill_diagonal(intersections, sets.lengths[:num_leading])
    return intersections


def _select_pivots(distances: np.ndarray, min_distance: float) -> list[int]:
    """Greedily select pivots that are more than ``min_distance`` apart.

    Closer pivots would produce cells that lie entirely within the boundary window.
    """
    pivots = []
    for candidate, row in enumerate(distances):
        if (row[pivots] > min_distance).all():
            pivots.append(candidate)
    return pivots


def assign_voronoi_cells(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return member indices, cell indices and replica flags, given the member-to-pivot distances.

    Cell 0 is the outer cell, for members more than ``2 * radius`` from every pivot; the pivots' cells follow.
    Two members within ``radius`` of each other are compared in the lower-numbered of their cells, so members are
    only replicated to lower-numbered cells.
    """
    nearest = distances.min(axis=1, keepdims=True)
    padded_radius = radius + 1e-9
    primary_cell = np.where(
        nearest <= 2 * radius, 1 + distances.argmin(axis=1, keepdims=True), 0
    )
    in_window = np.hstack(
        [
            nearest + padded_radius > 2 * radius,
            distances <= np.minimum(nearest + radius, 2 * radius) + padded_radius,
        ]
    )
    cells = np.arange(in_window.shape[1])
    member_idx, cell_idx = np.nonzero(
        (cells == primary_cell) | (in_window & (cells < primary_cell))
    )
    return member_idx, cell_idx, cell_idx != primary_cell[member_idx, 0]


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def find_joinable_regions(members: DataFrame) -> DataFrame:
    """Return ``region``, ``members`` (count) and ``mass`` (total set size) for regions with a pair to compare."""
    agg_exprs = [
        F.count("*").alias("members"),
        F.sum("size").alias("mass"),
        F.bit_and("marks").alias("common_marks"),
    ]
    return (
        members.groupBy("region")
        .agg(*agg_exprs)
        .filter("members > 1 AND common_marks = 0")
        .drop("common_marks")
    )


@dataclass(frozen=True)
class RegionSizes:
    """Partitioning settings, which do not affect the result.

    Regions larger than ``leaf_members`` use ``pivots`` members as pivot candidates. A task holds one or two blocks
    of about ``block_members`` sets or ``block_values`` values, whichever limit is reached first.
    """

    leaf_members: int = 64
    pivots: int = 32
    block_members: int = 512
    block_values: int = 2**20

    def blocks(self) -> Column:
        """Compute the number of blocks required from the ``members`` and ``mass`` columns."""
        num_blocks = F.greatest(
            F.col("members") / self.block_members, F.col("mass") / self.block_values
        )
        return F.least(F.ceil(num_blocks), F.col("members"))


@dataclass(frozen=True)
class VoronoiJoin:
    """Finds pairs of sets with similarity of at least ``threshold``: all pairs, or enough to preserve connectivity."""

    threshold: Fraction
    every_link: bool
    sizes: RegionSizes

    @property
    def _reach(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - float(self.threshold)

    def _compare(
        self, table: pa.Table, num_leading: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's Jaccard similarity to the first ``num_leading`` rows and whether it meets the threshold."""
        sets = Ragged.from_binary(table["set"], np.uint64)
        intersections = intersection_sizes(sets, num_leading)
        unions = sets.lengths[:, None] + sets.lengths[:num_leading] - intersections
        return (
            intersections / unions,
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator,
        )

    def _join_leaf(self, table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        doc_ids = table["doc_id"].to_numpy()
        bitmasks = table["marks"].to_numpy()
        similarity, is_linked = self._compare(table, len(table))
        if self.every_link:
            left, right = np.nonzero(
                np.triu(is_linked & (bitmasks[:, None] & bitmasks == 0), 1)
            )
        else:
            roots = _component_labels(is_linked)
            right = np.flatnonzero(roots != np.arange(len(table)))
            left = roots[right]
        return pa.table(
            {
                "doc_id": doc_ids[left],
                "other_id": doc_ids[right],
                "similarity": similarity[left, right],
            }
        )

    def _assign(self, table: pa.Table) -> pa.Table:
        """Assign a block of members to cells. Links to the pivots are returned as extra rows with a null ``cell``."""
        table = table.sort_by(
            [
                ("on_trial", "descending"),
                ("oddness", "ascending"),
                ("doc_id", "ascending"),
            ]
        )
        num_candidates = int(table["on_trial"].to_numpy().sum())
        similarity, is_linked = self._compare(table, num_candidates)
        pivots = _select_pivots(1 - similarity[:num_candidates], 2 * self._reach)
        member_idx, cell_idx, is_replica = assign_voronoi_cells(
            1 - similarity[num_candidates:, pivots], self._reach
        )

        # Each connected component of candidates is represented by its first candidate.
        roots = _component_labels(is_linked[:num_candidates])
        is_connected = is_linked[num_candidates:] @ (
            roots[:, None] == np.arange(num_candidates)
        ) & (not self.every_link)
        in_pivot_component = (cell_idx > 0) & is_connected[
            member_idx, roots[pivots][cell_idx - 1]
        ]
        members = table.select(["region", "doc_id", "size", "marks", "oddness"])[
            num_candidates:
        ]
        assignments = (
            members.take(member_idx)
            .append_column("cell", [cell_idx])
            .append_column("is_guest", [is_replica])
        )
        connected_idx, root_idx = np.nonzero(is_connected)
        links = members.take(connected_idx).append_column(
            "other_id", table["doc_id"].take(root_idx)
        )
        return pa.concat_tables(
            [assignments.append_column("is_settled", [in_pivot_component]), links],
            promote_options="default",
        )

    def _split(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Partition each region into blocks and apply :meth:`_assign` to every block."""
        sets, _ = split_by_bloom_filter(sets, members, F.col("doc_id"))
        members = members.withColumn("blocks", self.sizes.blocks()).drop(
            "members", "mass", "divisible"
        )
        sample_hash = F.xxhash64("region", "doc_id")
        candidates = (
            members.groupBy(
                "region", "blocks", F.pmod(sample_hash, F.lit(self.sizes.pivots))
            )
            .agg(
                F.min_by(
                    F.struct("oddness", "doc_id", "size", "marks"),
                    F.struct("oddness", sample_hash),
                ).alias("best")
            )
            .select(
                "region",
                "best.*",
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            )
        )
        bucketed = members.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), "blocks")
        ).drop("blocks")
        block_rows = _union_all(
            [
                candidates.withColumn("on_trial", F.lit(True)),
                bucketed.withColumn("on_trial", F.lit(False)),
            ]
        )
        output_schema = (
            "region bigint, doc_id bigint, size bigint, marks bigint, oddness double, "
            "cell bigint, is_guest boolean, is_settled boolean, other_id bigint"
        )
        blocks = (
            checkpoint_dataframe(block_rows)
            .join(sets, "doc_id")
            .groupBy("region", "block")
        )
        return checkpoint_dataframe(
            blocks.applyInArrow(lambda block: self._assign(block), output_schema)
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Create one small region for each pair of member blocks whose ``marks`` have no bits in common."""
        mask_groups = members.groupBy("region", "marks").agg(
            F.count("*").alias("members"), F.sum("size").alias("mass")
        )
        mask_groups = mask_groups.select(
            "region", "marks", self.sizes.blocks().alias("blocks")
        )
        group_pairs = mask_groups.join(
            mask_groups.toDF("region", "their_marks", "their_blocks"), "region"
        )
        group_pairs = checkpoint_dataframe(
            group_pairs.filter("marks & their_marks = 0")
        )
        left_block = F.struct(
            "marks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
        )
        right_block = F.struct(F.col("their_marks").alias("marks"), "block")
        side_flag = (
            F.when(left_block < right_block, TILE_FLAGS[0])
            .when(left_block > right_block, TILE_FLAGS[1])
            .otherwise(0)
        )
        tile_id = F.xxhash64(
            "region",
            F.least(left_block, right_block),
            F.greatest(left_block, right_block),
        )
        return (
            members.join(group_pairs, ["region", "marks"])
            .withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.col("their_blocks") - 1))
            )
            .select(tile_id.alias("region"), "doc_id", side_flag.alias("marks"))
        )

    def links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return links as ``doc_id``, ``other_id`` and ``similarity`` (only meaningful with ``every_link``).

        A link found in several regions is returned once per region.

        ``members`` has ``region``, ``doc_id``, ``size``, ``marks`` and ``oddness``, which is low for sets that
        make good pivots. ``sets`` has ``doc_id`` and ``set``, which holds sorted uint64 values encoded as bytes.
        """
        leaves, unsplit, pivot_links = [], [], []
        regions = checkpoint_dataframe(
            find_joinable_regions(members).withColumn("divisible", F.lit(True))
        )
        is_leaf = (F.col("members") <= self.sizes.leaf_members) & (
            self.sizes.blocks() <= 2
        )
        for level in range(MAX_LEVELS + 1):
            members = checkpoint_dataframe(members.join(regions, "region"))
            should_split = ~is_leaf & F.col("divisible") & F.lit(level < MAX_LEVELS)
            leaves.append(members.filter(is_leaf).select("region", "doc_id", "marks"))
            unsplit.append(members.filter(~is_leaf & ~should_split))
            if not regions.filter(should_split).count():
                break
            assignments = self._split(members.filter(should_split), sets)
            pivot_links.append(
                assignments.filter("cell IS NULL").selectExpr(
                    "doc_id", "other_id", "double(null) AS similarity"
                )
            )
            members, regions = self._next_level(
                assignments.filter("cell IS NOT NULL"), regions, level
            )
        join_input = checkpoint_dataframe(
            _union_all([*leaves, self._tiles(_union_all(unsplit))])
        ).join(sets, "doc_id")
        return _union_all(
            [
                join_input.groupBy("region").applyInArrow(
                    lambda leaf: self._join_leaf(leaf), LINKS_SCHEMA
                ),
                *pivot_links,
            ]
        )

    @staticmethod
    def _next_level(
        assignments: DataFrame, parents: DataFrame, level: int
    ) -> tuple[DataFrame, DataFrame]:
        """Build the next level's members and regions. A cell is split again only if its parent's split was effective."""
        new_bits = (
            F.col("is_guest").cast("bigint") + 2 * F.col("is_settled").cast("bigint")
        ) * (2 << 2 * level)
        members = assignments.withColumns(
            {
                "parent": F.col("region"),
                "region": F.xxhash64("region", "cell"),
                "marks": F.col("marks") + new_bits,
            }
        )
        splits = members.groupBy("parent").agg(
            F.count("*").alias("after"), F.collect_set("region").alias("cells")
        )
        splits = splits.join(
            parents.selectExpr("region AS parent", "members AS before"), "parent"
        )
        parent_counts = splits.select(
            F.explode("cells").alias("region"), "before", "after"
        ).dropDuplicates(["region"])
        is_divisible = F.expr("after <= 2 * before AND members <= 0.9 * before").alias(
            "divisible"
        )
        regions = (
            find_joinable_regions(members)
            .join(parent_counts, "region")
            .select("region", "members", "mass", is_divisible)
        )
        return members.select(
            "region", "doc_id", "size", "marks", "oddness"
        ), checkpoint_dataframe(regions)
