"""Histogram aggregation over all cuts (candidate splits), at a per-row cost well below the number of cuts.

Adjacent cuts come from the same numeric or text column, so a run of them produces only a few distinct bit patterns.
Each row adds its values to one pattern's histogram bin per run, and only the distinct patterns are unpacked.
"""

from functools import cached_property
from itertools import accumulate

import numpy as np

from foldwise.learning.cuts import Cuts

# A run covers at least one byte of cuts and is extended while its pattern count stays well below the row count.
FEWEST_PATTERNS = 256
MOST_PATTERNS = 4096
ROWS_PER_PATTERN = 24
# Break-even point: unpacking this many patterns per run costs as much as summing one row directly.
PATTERNS_PER_ROW = 8
# Rows and nodes per chunk, sized so that the data fits in CPU cache and (pattern, node) indices fit in 16 bits.
CHUNK_ROWS = 1 << 15
CHUNK_NODES = (1 << 16) // MOST_PATTERNS
# Memory budget for caching the rows on the smaller side of each cut.
LISTED_BYTES = 96 << 20


def _extend_patterns(
    codes: np.ndarray, table: np.ndarray, column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend a run by one byte column and return the new per-row pattern codes and pattern table."""
    keys = codes.astype(np.intp) << 8 | column
    seen = np.zeros(len(table) << 8, bool)
    seen[keys] = True
    unique_keys = np.flatnonzero(seen)
    key_to_code = np.empty(len(seen), np.uint32)
    key_to_code[unique_keys] = np.arange(len(unique_keys))
    return key_to_code.take(keys), np.column_stack(
        [table[unique_keys >> 8], (unique_keys & 255).astype(np.uint8)]
    )


def _unpack_patterns(table: np.ndarray) -> np.ndarray:
    return np.unpackbits(table, axis=1, bitorder="little").astype(float)


class BitPatterns:
    """Dictionary encoding of :meth:`Cuts.bits`, with one pattern code per row and run of cuts."""

    def __init__(self, cuts: Cuts, bits: np.ndarray):
        self.cuts, self.bits = cuts, bits
        self._most = min(
            max(len(bits) // ROWS_PER_PATTERN, FEWEST_PATTERNS), MOST_PATTERNS
        )
        empty_run = np.zeros(len(bits), np.uint16), np.zeros((1, 0), np.uint8)
        self.runs = [empty_run]
        for column in bits.T:
            codes, table = _extend_patterns(*self.runs[-1], column)
            if len(table) > self._most:
                self.runs.append(empty_run)
                codes, table = _extend_patterns(*empty_run, column)
            self.runs[-1] = codes.astype(np.uint16), table

    @cached_property
    def sides(self) -> list[np.ndarray]:
        return [_unpack_patterns(table) for _, table in self.runs]

    def sums(
        self, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute :meth:`Cuts.sums` for two value columns, summing directly if nodes have fewer rows than patterns."""
        active = np.flatnonzero(nodes >= 0)
        if 4 * len(active) <= (size + 8) * self._most:
            return self.cuts.sums(self.bits, rows, nodes, values, size)
        # Pack both values into a complex number to accumulate them in one operation.
        pairs = (
            np.column_stack([column.take(active) for column in values])
            .astype(float, copy=False)
            .view(complex)[:, 0]
        )
        rows = rows[active]
        offsets = nodes[active].astype(np.intp) * self._most
        run_sums = []
        for codes, table in self.runs:
            histogram = np.zeros(size * self._most, complex)
            np.add.at(histogram, offsets + codes.take(rows), pairs)
            run_sums.append(
                histogram.view(float).reshape(size, -1, 2)[:, : len(table)].mT
                @ _unpack_patterns(table)
            )
        return np.concatenate(run_sums, 2)[:, :, : len(self.cuts)]

    def passing(self, weights: np.ndarray) -> np.ndarray:
        """For each vector of row weights, sum the weights of the rows that pass each cut."""
        run_sums = [
            np.array(
                [np.bincount(codes, row_weights, len(sides)) for row_weights in weights]
            )
            @ sides
            for (codes, _), sides in zip(self.runs, self.sides)
        ]
        return np.hstack(run_sums)[:, : len(self.cuts)]

    def margins(self, cut_weights: np.ndarray) -> np.ndarray:
        """For each vector of cut weights, sum the weights of the cuts that each row passes."""
        margins = np.zeros((len(cut_weights), len(self.bits)))
        offsets = accumulate((sides.shape[1] for sides in self.sides), initial=0)
        for (codes, _), sides, offset in zip(self.runs, self.sides, offsets):
            run_weights = cut_weights[:, offset : offset + sides.shape[1]]
            margins += (run_weights @ sides.T[: run_weights.shape[1]]).take(
                codes, axis=1
            )
        return margins


class CompactBitPatterns(BitPatterns):
    """Bit patterns serialised without the per-row bits, which only small nodes need and are rebuilt on demand."""

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("cuts", "runs", "_most")}

    def _bits_of(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.hstack(
            [table.take(codes[rows], axis=0) for codes, table in self.runs]
        )

    @cached_property
    def bits(self) -> np.ndarray:
        return self._bits_of(slice(None))

    def ordered_sums(
        self, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute :meth:`sums` for rows sorted by node. Large nodes use histograms even if most nodes are small."""
        counts = np.diff(np.searchsorted(nodes, np.arange(size + 1)))
        is_large = counts * PATTERNS_PER_ROW >= self._most
        if counts[is_large].sum() <= 2 * self._most:
            return self._small_sums(rows, nodes, values, size)
        if is_large.all():
            return self._large_sums(rows, nodes, values, size)
        sums = np.empty((size, 2, len(self.cuts)))
        for node_mask, sum_fn in (is_large, self._large_sums), (
            ~is_large,
            self._small_sums,
        ):
            row_mask = np.repeat(node_mask, counts)
            local_nodes = np.repeat(np.arange(node_mask.sum()), counts[node_mask])
            sums[node_mask] = sum_fn(
                rows[row_mask],
                local_nodes,
                values.compress(row_mask, axis=1),
                node_mask.sum(),
            )
        return sums

    def _small_sums(
        self, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        if 2 * len(rows) > len(self.runs[0][0]):
            return self.cuts.sums(self.bits, rows, nodes, values, size)
        return self.cuts.sums(
            self._bits_of(rows), np.arange(len(rows)), nodes, values, size
        )

    def _large_sums(
        self, rows: np.ndarray, nodes: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        sums = np.zeros((size, 2, len(self.cuts)))
        start = 0
        while start < len(rows):
            first_node = int(nodes[start])
            stop = start + np.searchsorted(
                nodes[start : start + CHUNK_ROWS], first_node + CHUNK_NODES
            )
            local_nodes = (nodes[start:stop] - first_node).astype(np.uint16)
            num_nodes = int(nodes[stop - 1]) - first_node + 1
            pairs = np.empty(stop - start, complex)
            run_sums = []
            pairs.real, pairs.imag = values[:, start:stop]
            for (codes, _), sides in zip(self.runs, self.sides):
                histogram = np.zeros(len(sides) * num_nodes, complex)
                np.add.at(
                    histogram,
                    codes.take(rows[start:stop]) * num_nodes + local_nodes,
                    pairs,
                )
                run_sums.append(histogram.view(float).reshape(len(sides), -1).T @ sides)
            sums[first_node : first_node + num_nodes] += np.hstack(run_sums)[
                :, : len(self.cuts)
            ].reshape(num_nodes, 2, -1)
            start = stop
        return sums


class SmallerSideSums:
    """Incremental sums of row weights rescaled one cut at a time, scanning only each cut's smaller side.

    Scaling both sides of a cut is equivalent to scaling one side and then applying a common factor to all sums.
    """

    def __init__(self, patterns: BitPatterns):
        self._patterns = patterns
        self._listed = {}
        self._room = LISTED_BYTES
        sides = patterns.cuts.expand(patterns.bits).T.view(bool)
        self._is_right = 2 * np.count_nonzero(sides, axis=1) <= len(patterns.bits)
        self._members = np.equal(sides, self._is_right[:, None], order="C")
        self._firsts = np.cumsum([0, *map(len, patterns.sides)])
        self._codes = (
            np.array([codes for codes, _ in patterns.runs]) + self._firsts[:-1, None]
        )

    def _rows(self, cut: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows on a cut's smaller side and their pattern codes, offset to be unique across runs."""
        if cut in self._listed:
            return self._listed[cut]
        rows = np.flatnonzero(self._members[cut])
        codes = self._codes.take(rows, axis=1).ravel()
        if rows.nbytes + codes.nbytes <= self._room:
            self._listed[cut], self._room = (
                rows,
                codes,
            ), self._room - rows.nbytes - codes.nbytes
        return rows, codes

    def _passing(
        self, weights: np.ndarray, cuts: np.ndarray, ratios: np.ndarray
    ) -> np.ndarray:
        """For each of ``cuts`` in order, sum its smaller side's weight passing each cut, then rescale that side."""
        weights = weights.copy()
        histograms = np.zeros((len(cuts), self._firsts[-1]))
        for histogram, cut, ratio in zip(histograms, cuts.tolist(), ratios.tolist()):
            rows, codes = self._rows(cut)
            side_weights = weights.take(rows)
            histogram[:] = np.bincount(
                codes, np.concatenate([side_weights] * len(self._codes)), len(histogram)
            )
            if ratio != 1:
                weights[rows] = side_weights * ratio
        run_histograms = np.split(histograms, self._firsts[1:-1], axis=1)
        return np.hstack(list(map(np.matmul, run_histograms, self._patterns.sides)))[
            :, : len(self._members)
        ]

    def passing_in_turn(
        self, weights: np.ndarray, cuts: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Compute :meth:`BitPatterns.passing` for the initial weights and after rescaling by each of ``cuts``.

        ``factors`` holds one scale factor for each side of each cut, and they should be close to 1.
        """
        smaller_side_factors, larger_side_factors = np.where(
            self._is_right[cuts], factors.T[::-1], factors.T
        )
        ratios = smaller_side_factors / larger_side_factors
        deltas = (ratios - 1)[:, None] * self._passing(weights, cuts, ratios)
        sums = np.vstack([self._patterns.passing(weights[None]), deltas]).cumsum(0)
        return sums * np.append(1, larger_side_factors.cumprod())[:, None]

    def passing_both(self, weights: np.ndarray) -> np.ndarray:
        """For each pair of cuts, sum the weights of the rows that pass both."""
        side_sums = self._passing(
            weights, np.arange(len(self._members)), np.ones(len(self._members))
        )
        return np.where(
            self._is_right[:, None],
            side_sums,
            self._patterns.passing(weights[None]) - side_sums,
        )
