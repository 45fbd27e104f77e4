"""NumPy building blocks for the work that tasks do on a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mixed(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks every value that differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """The bytes of a string or binary column, read as numbers. Null is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def only(self, places: np.ndarray) -> "Ragged":
        """The same rows with just the values at these rising places."""
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def distinct(self) -> "Ragged":
        """Every row sorted and without repeats."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered:
            row.sort()
        first = run_start_mask(ordered.values)
        first[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.only(np.flatnonzero(first))


def to_struct_list_array(
    rows: np.ndarray, size: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """A column of ``size`` lists of structs, from the structs' fields and the rising row of each."""
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_struct_array(**fields))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """A struct column with these fields."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


class HashLookup:
    """Finds values among sorted, distinct 64-bit hashes. A table of leading bits turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        bits = min(max(len(hashes).bit_length() + 6, 12), 25)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the values that are known, and which hash each of them is."""
        places = np.flatnonzero(
            self._occupied.take((values >> self._shift).view(np.int64))
        )
        numbers = np.searchsorted(self.hashes, values[places]).clip(
            max=len(self.hashes) - 1
        )
        known = self.hashes[numbers] == values[places]
        return places[known], numbers[known]
