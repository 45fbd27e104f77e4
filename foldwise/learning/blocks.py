"""Cached NumPy blocks for iterative training, aggregated once per pass.

A learner sends its parameters to the blocks and receives model-sized statistics; rows never leave
their partition. This is the only module that uses an RDD, because a fit makes hundreds of passes and
a pass over cached blocks avoids query planning and row conversion.
"""

import copy
import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.running import run_concurrently
from foldwise.storage import get_checkpoint_dir, ship_library

FAN_IN = 16
UPDATES_PER_CHECKPOINT = 25
MAX_MATRIX_BYTES = 128 << 20


def to_coo_arrays(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an Arrow column of sparse vectors to COO arrays of row indices, feature indices and values."""
    indices, values = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return rows, indices.flatten().to_numpy(), values.flatten().to_numpy()


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of sparse vectors to a dense matrix."""
    rows, features, values = to_coo_arrays(vectors)
    dense = np.zeros((len(vectors), width))
    dense[rows, features] = values
    return dense


class Packed(NamedTuple):
    """A losslessly compressed matrix: a bitmap of the ones, plus flat indices and values of other nonzero entries."""

    shape: tuple[int, int]
    ones: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, dense: np.ndarray) -> "Packed":
        indices = np.flatnonzero((dense != 0) & (dense != 1)).astype(
            np.min_scalar_type(dense.size)
        )
        return cls(
            dense.shape, np.packbits(dense == 1), indices, dense.ravel()[indices]
        )

    def dense(self) -> np.ndarray:
        flat = np.unpackbits(self.ones, count=math.prod(self.shape)).astype(float)
        flat[self.places] = self.values
        return flat.reshape(self.shape)


def chunk_rows[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, width: int
) -> Iterator[Rows]:
    """Split rows into consecutive chunks small enough to convert to dense matrices of the given width."""
    chunk_size = max(1, MAX_MATRIX_BYTES // (8 * width))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_bytes(rows: np.ndarray) -> pa.Array:
    """Encode each row of a byte matrix as one binary value, which Spark shuffles as opaque bytes."""
    binary_type = pa.binary(rows.shape[1])
    buffer = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(binary_type, len(rows), [None, buffer]).cast(
        pa.binary()
    )


def from_bytes(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Invert :func:`to_bytes`. Requires at least one row."""
    width = len(values[0].as_py())
    array = (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ).cast(pa.binary(width))
    return np.frombuffer(
        array.buffers()[1], np.uint8, len(array) * width, array.offset * width
    ).reshape(-1, width)


def add(a, b):
    """Add two identically shaped nested structures of tuples, lists and arrays element-wise."""
    return (
        [add(x, y) for x, y in zip(a, b, strict=True)]
        if isinstance(a, tuple | list)
        else a + b
    )


class Partition:
    """A task-local view of one partition's blocks, with the same ``total`` and ``update`` as :class:`Blocks`."""

    def __init__(self, blocks: list):
        self._blocks = blocks

    def total(self, map_fn: Callable, *args, merge: Callable = add):
        return reduce(merge, (map_fn(block, *args) for block in self._blocks))

    def update(self, transform: Callable, keep: bool = True) -> None:
        self._blocks = [transform(block) for block in self._blocks]


class Blocks:
    """A DataFrame's Arrow batches, each converted to a block once by ``to_block``. Use as a context manager.

    A lost block is recomputed from the DataFrame, or from the latest checkpoint after :meth:`update`. An empty
    DataFrame is treated as one empty block. ``width`` is the column count of the matrices ``to_block`` builds.
    """

    def __init__(
        self,
        rows: DataFrame,
        to_block: Callable[[pa.RecordBatch], object],
        cache: bool = True,
        width: int = 1,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunk_rows(batch, width):
                    yield pa.record_batch({"block": [pickle.dumps(to_block(chunk))]})

        self.spark = rows.sparkSession
        ship_library(self.spark)
        self._rdd = rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        self._no_rows = to_block(
            pa.RecordBatch.from_pylist([], to_arrow_schema(rows.schema))
        )
        self.partitions = max(1, self._rdd.getNumPartitions())
        self._cached = (
            [self._rdd.persist(StorageLevel.MEMORY_AND_DISK)] if cache else []
        )
        self._updates = 0

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        for rdd in self._cached:
            rdd.unpersist()

    def total(self, map_fn: Callable, *args, merge: Callable = add):
        """Apply ``map_fn(block, *args)`` to every block and merge the results in a single pass."""

        def reduce_partition(blocks: Iterator) -> Iterator:
            results = (map_fn(block, *args) for block in blocks)
            for first in results:
                yield reduce(merge, results, first)

        return self.combine(reduce_partition, merge=merge)

    def combine(self, partition_fn: Callable, *args, merge: Callable = add):
        """Merge the output of ``partition_fn(blocks, *args)``, at most one result per partition, in a single pass.

        Results are tree-reduced ``FAN_IN`` at a time in partition order. This limits how many results any
        one process receives and makes floating-point sums deterministic.
        """

        def run_partition(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
            return ((partition_id, result) for result in partition_fn(blocks, *args))

        def merge_in_order(results: Iterable[tuple]):
            return reduce(
                merge, (result for _, result in sorted(results, key=itemgetter(0)))
            )

        results, num_partitions = (
            self._rdd.mapPartitionsWithIndex(run_partition),
            self.partitions,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            results = results.groupBy(
                lambda pair: pair[0] // FAN_IN, num_partitions
            ).mapValues(merge_in_order)
        merged = merge_in_order(
            results.collect() or run_partition(0, iter([self._no_rows]))
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return merged

    def update(self, transform: Callable, keep: bool = True) -> None:
        """Lazily transform every block on the next pass, checkpointing periodically to truncate the lineage.

        Use ``keep=False`` if the transform is cheaper to recompute than to cache; each pass then reapplies it.
        """
        self._rdd, self._no_rows = self._rdd.map(transform), transform(self._no_rows)
        if not keep:
            return
        self._cached.append(self._rdd.persist(StorageLevel.MEMORY_AND_DISK))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            get_checkpoint_dir(self.spark)
            self._rdd.checkpoint()

    def regroup(self, size: Callable, get_num_partitions: Callable[[int], int]) -> None:
        """Repartition the blocks roughly evenly, preserving order. Their total ``size`` sets the partition count."""
        offsets = [
            0,
            *accumulate(
                self._rdd.mapPartitions(
                    lambda blocks: [sum(map(size, blocks))]
                ).collect()
            ),
        ]
        num_partitions = get_num_partitions(offsets[-1])
        if num_partitions == self.partitions:
            return

        def key_by_offset(partition_id: int, blocks: Iterator) -> Iterator[tuple]:
            offset = offsets[partition_id]
            for block in blocks:
                yield offset, block
                offset += size(block)

        keyed_rdd = self._rdd.mapPartitionsWithIndex(key_by_offset)
        shuffled_rdd = keyed_rdd.partitionBy(
            num_partitions,
            lambda offset: offset * num_partitions // max(offsets[-1], 1),
        )
        self._rdd = shuffled_rdd.mapPartitions(
            lambda pairs: map(itemgetter(1), sorted(pairs, key=itemgetter(0)))
        )
        self.partitions = num_partitions

    def rebatch(self, transform: Callable[[Iterator], Iterator]) -> None:
        """Transform each partition's blocks into new blocks of the same type, to be cached by the next update."""
        self._rdd = self._rdd.mapPartitions(transform)

    def branch(self) -> "Blocks":
        """Return a shallow copy whose updates are isolated from the original. Use as a context manager."""
        branch = copy.copy(self)
        branch._cached = []
        return branch

    def solve_each(self, solver: Callable, problems: Iterable) -> list:
        """Call ``solver(blocks, problem)`` for all problems concurrently, isolating their updates.

        Each solver pass is a Spark job that merges per-partition sums. With a single partition there is
        nothing to merge, so the solver runs all of its passes inside that partition's task.
        """

        def solve_distributed(problem):
            with self.branch() as branch:
                return solver(branch, problem)

        def solve_in_partition(problem):
            results = (
                self._rdd.glom()
                .filter(len)
                .map(lambda blocks: solver(Partition(blocks), problem))
                .collect()
            )
            return (
                results[0] if results else solver(Partition([self._no_rows]), problem)
            )

        return run_concurrently(
            self.spark,
            solve_distributed if self.partitions > 1 else solve_in_partition,
            problems,
        )


def solve_in_lockstep(
    solvers: Sequence[Generator], evaluate: Callable[[dict], Iterable]
) -> list:
    """Run iterative solvers in lockstep so that they share each pass over the data.

    Each solver is a generator that yields a point, receives its evaluation, and eventually returns a result.
    ``evaluate`` takes the pending points keyed by solver index and returns evaluations in the same order.
    """
    pending_points = {index: next(solver) for index, solver in enumerate(solvers)}
    results = {}
    while pending_points:
        for index, evaluation in zip(
            list(pending_points), list(evaluate(pending_points)), strict=True
        ):
            try:
                pending_points[index] = solvers[index].send(evaluation)
            except StopIteration as stop:
                results[index] = stop.value
                del pending_points[index]
    return [results[index] for index in range(len(solvers))]
