"""A block-max inverted index for exact top-k inner product search over sparse unit vectors."""

from dataclasses import dataclass

import numpy as np

from foldwise.llm.arrays import lengths_to_offsets, expand_ranges

BLOCK_SIZE = 128
QUERY_BATCH_SIZE = 256

# Each hit is packed into one integer that sorts by similarity, with ties ranking the earlier vector higher.
_SIMILARITY_STEPS = 2**36
_POSITIONS = 2**26


@dataclass(frozen=True)
class SparseVectors:
    """``size`` sparse vectors in coordinate (COO) format, sorted by row, with positive ``weights``."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        starts = np.searchsorted(self.rows, rows)
        lengths = np.searchsorted(self.rows, rows, "right") - starts
        indices = expand_ranges(starts, lengths)
        new_rows = np.repeat(np.arange(len(rows)), lengths)
        return SparseVectors(
            len(rows), new_rows, self.terms[indices], self.weights[indices]
        )


class BlockMaxIndex:
    """An inverted index that splits postings into blocks of vectors and stores each term's maximum weight per block.

    These maxima give an upper bound on a block's score for a query. Each query scans blocks in descending
    order of that bound and stops at the first whose bound is below its current k-th best score.
    """

    def __init__(
        self, vectors: SparseVectors, num_terms: int, block_size: int = BLOCK_SIZE
    ):
        # Group vectors by their highest-weighted term to keep the upper bounds tight.
        weight_order = np.lexsort((-vectors.weights, vectors.rows))
        top_entries = weight_order[
            np.unique(vectors.rows[weight_order], return_index=True)[1]
        ]
        self._rows = vectors.rows[
            top_entries[
                np.lexsort((-vectors.weights[top_entries], vectors.terms[top_entries]))
            ]
        ]
        reordered = vectors.take(self._rows)

        self._block_size = block_size
        self._blocks = -(-reordered.size // block_size)
        term_block_keys = reordered.terms * self._blocks + reordered.rows // block_size
        order = np.argsort(term_block_keys, kind="stable")
        self._slots = (reordered.rows[order] % block_size).astype(np.int16)
        self._weights = reordered.weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(term_block_keys, minlength=num_terms * self._blocks)
        ).astype(np.int32)
        maxima = np.zeros(num_terms * self._blocks)
        np.maximum.at(maxima, term_block_keys, reordered.weights)
        self._maxima = maxima.reshape(num_terms, self._blocks)

    def _score(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Score query ``i`` against ``blocks[i]``. Return packed hits, with zero where no term is shared."""
        term_block_keys = queries.terms * self._blocks + blocks[queries.rows]
        lengths = self._starts[term_block_keys + 1] - self._starts[term_block_keys]
        postings = expand_ranges(self._starts[term_block_keys], lengths)
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        slots = (
            np.repeat(queries.rows * self._block_size, lengths) + self._slots[postings]
        )
        scores = np.bincount(slots, products, queries.size * self._block_size).reshape(
            queries.size, -1
        )
        positions = blocks[:, None] * self._block_size + np.arange(self._block_size)
        quantized_scores = np.rint(scores * _SIMILARITY_STEPS).astype(np.int64)
        return np.where(
            quantized_scores > 0,
            quantized_scores * _POSITIONS + _POSITIONS - 1 - positions,
            0,
        )

    def _best(self, queries: SparseVectors, k: int) -> np.ndarray:
        terms, columns = np.unique(queries.terms, return_inverse=True)
        dense_queries = np.zeros((queries.size, len(terms)))
        dense_queries[queries.rows, columns] = queries.weights
        upper_bounds = np.ceil(dense_queries @ self._maxima[terms] * _SIMILARITY_STEPS)
        top_hits = np.zeros((queries.size, k), np.int64)
        active = np.arange(queries.size)
        for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            thresholds = np.maximum(top_hits[active].min(axis=1) // _POSITIONS, 1)
            active = active[upper_bounds[active, blocks[active]] >= thresholds]
            if not len(active):
                break
            hits = np.hstack(
                [top_hits[active], self._score(queries.take(active), blocks[active])]
            )
            top_hits[active] = np.partition(hits, -k, axis=1)[:, -k:]
        return -np.sort(-top_hits, axis=1)

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, matched rows and similarities for each query's top ``k`` positive hits, best first."""
        hits = np.zeros((queries.size, k), np.int64)
        nonempty_rows = np.unique(queries.rows)
        for start in range(0, len(nonempty_rows), QUERY_BATCH_SIZE):
            batch_rows = nonempty_rows[start : start + QUERY_BATCH_SIZE]
            hits[batch_rows] = self._best(queries.take(batch_rows), k)
        quantized_scores, reversed_positions = np.divmod(hits[hits > 0], _POSITIONS)
        return (
            np.nonzero(hits)[0],
            self._rows[_POSITIONS - 1 - reversed_positions],
            quantized_scores / _SIMILARITY_STEPS,
        )
