"""Shared utilities for tree learners: candidate splits, per-node split statistics and split selection."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np

from foldwise.learning.blocks import Blocks
from foldwise.learning.study import MAX_SHARD_BYTES, Block, joined
from foldwise.running import MAX_CONCURRENT_JOBS

SKETCH_QUANTILES = 513
# Unpack rows in chunks of about this many split indicators so that each chunk fits in the CPU cache.
CHUNK_SIDES = 1 << 16
# Gains within this relative tolerance are treated as ties that differ only by summation order.
TIE_TOLERANCE = 1e-9
# A row is used by several trees. Approximate number of (row, tree) pairs per compressed block, and bytes per pair.
BLOCK_ROLES, ROLE_BYTES = 1 << 19, 10
# Task startup costs more than summing TASK_ROWS rows. A pass that would fit in fewer tasks uses up to PASS_TASKS.
TASK_ROWS, PASS_TASKS = 20_000, 12


def uniform_row_draws(ids: np.ndarray, streams: np.ndarray) -> np.ndarray:
    """Return a uniform sample from [0, 1) for each stream and row id, independent of partitioning."""

    def splitmix64(values: np.ndarray, salt: int) -> np.ndarray:
        # The finaliser of SplitMix64 (Steele, Lea and Flood 2014).
        x = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
        x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> 31)

    hashes = (splitmix64(streams, 1)[:, None] | 1) * splitmix64(ids, 2)
    return (hashes >> 40).astype(np.int32).astype(np.float32) / 2**24


def _sketch(block: Block) -> tuple[int, np.ndarray]:
    """Build a quantile sketch of the training rows: their count and evenly spaced order statistics per feature."""
    values = block.features[block.trains.any(0)]
    count = len(values)
    zeros = (values == 0).sum(0)
    ones = (values == 1).sum(0)
    ranks = (
        np.linspace(0, count - 1, SKETCH_QUANTILES if count else 0).round().astype(int)
    )
    non_binary = zeros + ones < count
    quantiles = (ranks >= zeros[:, None]).astype(float)
    quantiles[non_binary] = np.sort(values.T[non_binary])[:, ranks]
    return count, quantiles


def _merge_sketches(a: tuple, b: tuple) -> tuple[int, np.ndarray]:
    if not (a[0] and b[0]):
        return a if a[0] else b
    quantiles = np.hstack([a[1], b[1]])
    order = np.argsort(quantiles, kind="stable")
    cum_weights = np.cumsum(np.where(order < SKETCH_QUANTILES, a[0], b[0]), axis=1)
    indices = np.array(
        [
            np.searchsorted(row, np.linspace(0, row[-1], SKETCH_QUANTILES))
            for row in cum_weights
        ]
    )
    return a[0] + b[0], np.take_along_axis(
        quantiles, np.take_along_axis(order, indices, 1), 1
    )


@dataclass(frozen=True)
class Cuts:
    """Candidate splits of the form ``feature > threshold``. Split 0 is true for every row and means no split."""

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def fit(cls, blocks: Blocks, max_bins: int) -> "Cuts":
        """Place splits between distinct values for low-cardinality features, and at quantiles otherwise."""
        _, sketches = blocks.total(_sketch, merge=_merge_sketches)
        splits = [(0, -np.inf)]
        for feature, sketch in enumerate(sketches):
            values = np.unique(sketch)
            lower_indices = np.arange(len(values))
            if len(values) > max_bins:
                quantiles = sketch[
                    np.arange(1, max_bins) * SKETCH_QUANTILES // max_bins
                ]
                lower_indices = np.unique(np.searchsorted(values, quantiles))
            lower_indices = lower_indices[lower_indices < len(values) - 1]
            splits += [
                (feature, midpoint)
                for midpoint in (values[lower_indices] + values[lower_indices + 1]) / 2
            ]
        return cls(*map(np.array, zip(*splits)))

    def __len__(self) -> int:
        return len(self.feature)

    def sides(self, features: np.ndarray) -> np.ndarray:
        """Return an indicator per row and split: 1 if the row exceeds the threshold and goes right, otherwise 0."""
        return (features.take(self.feature, axis=1) > self.threshold).view(np.uint8)

    def bits(self, features: np.ndarray) -> np.ndarray:
        """Return the :meth:`sides` indicators packed eight per byte."""
        return np.packbits(self.sides(features), axis=1, bitorder="little")

    def compress(self, block: Block) -> Block:
        """Return the block with its features replaced by one bit per split."""
        return block._replace(features=self.bits(block.features))

    def compact(self, blocks: Blocks, num_trees: int, num_problems: int = 1) -> None:
        """Compress the blocks for training ``num_trees`` trees at once, and repartition for their much smaller size.

        Partitioning depends on the row count, not the cluster's core count. Every task returns sums for all
        nodes, so the task budget is divided among the ``num_problems`` problems that run concurrently.
        """
        task_budget = math.ceil(
            PASS_TASKS / min(max(num_problems, 1), MAX_CONCURRENT_JOBS)
        )

        def get_num_partitions(num_rows: int) -> int:
            required = math.ceil(
                num_rows
                * (len(self) // 4 + ROLE_BYTES * (num_trees + 2))
                / MAX_SHARD_BYTES
            )
            return max(
                2,
                required,
                min(
                    task_budget * math.ceil(required / task_budget),
                    num_rows // TASK_ROWS,
                ),
            )

        blocks.update(self.compress)
        if blocks.partitions > 1:
            blocks.regroup(Block.size, get_num_partitions)
        blocks.rebatch(partial(joined, BLOCK_ROLES // max(num_trees, 8)))

    def expand(self, bits: np.ndarray) -> np.ndarray:
        """Unpack compressed features into :meth:`sides` indicators."""
        return np.unpackbits(bits, axis=1, count=len(self), bitorder="little")

    def sums(
        self,
        bits: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Sum the statistics of the rows that go right, returning an array indexed by node, statistic and split.

        ``rows``, ``nodes`` and the columns of ``stats`` are aligned, and node -1 is skipped. Rows are sorted
        by node and each is added once, so the cost does not grow with the number of nodes.
        """
        active = np.flatnonzero(nodes >= 0)
        active = active[
            np.argsort(
                nodes[active].astype(np.min_scalar_type(num_nodes)), kind="stable"
            )
        ]
        bits = bits.take(rows[active], axis=0)
        nodes = nodes[active]
        stats = stats.take(active, axis=1)
        sums = np.zeros((num_nodes, len(stats), len(self)))
        chunk_size = max(1, CHUNK_SIDES // len(self))
        is_start = np.diff(nodes, prepend=-1) > 0
        is_start[::chunk_size] = True
        for node, (start, stop) in zip(
            nodes[is_start].tolist(),
            pairwise([*np.flatnonzero(is_start).tolist(), len(active)]),
        ):
            if start % chunk_size == 0:
                chunk_start = start
                indicators = self.expand(bits[start : start + chunk_size]).astype(float)
            sums[node] += (
                stats[:, start:stop]
                @ indicators[start - chunk_start : stop - chunk_start]
            )
        return sums


def goes_right(bits: np.ndarray, rows: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Look up each (row, split) pair in the compressed features: 1 if the row goes right, otherwise 0."""
    return bits.take(rows * bits.shape[1] + (splits >> 3)) >> (splits & 7) & 1


def compute_split_gains(
    sums: np.ndarray, min_child_weight: float, l2_penalty: float
) -> np.ndarray:
    """Compute each split's reduction in weighted squared error, or -inf if a child is below ``min_child_weight``."""
    right_weight, right_sum = sums[:, 0], sums[:, 1]
    left_weight = right_weight[:, :1] - right_weight
    left_sum = right_sum[:, :1] - right_sum
    right_score = right_sum * right_sum / (right_weight + l2_penalty)
    gains = (
        right_score
        + left_sum * left_sum / (np.abs(left_weight) + l2_penalty)
        - right_score[:, :1]
    )
    gains[
        np.minimum(right_weight, left_weight) < min_child_weight * (1 - TIE_TOLERANCE)
    ] = -np.inf
    return gains


def find_best_splits(gains: np.ndarray) -> np.ndarray:
    """Return each node's highest-gain split, breaking ties by lowest index, or 0 if no split is valid."""
    max_gain = gains.max(1, keepdims=True)
    return (gains >= max_gain - TIE_TOLERANCE * np.abs(max_gain)).argmax(1)
