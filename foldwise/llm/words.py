"""Vectorised tokenisation and shingling into 64-bit hashes, with helpers for running Arrow UDFs on text."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.arrays import (
    Ragged,
    mixed,
    lengths_to_offsets,
    run_start_mask,
    expand_ranges,
)
from foldwise.storage import ship_library

SHINGLE_WORDS = 5
PIECE_BYTES = 2**21
SPACE = 0x20

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in _LOWERCASE_TABLE
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]+"
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into chunks of about ``PIECE_BYTES`` to bound memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // PIECE_BYTES)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF."""
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_texts(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(F.make_valid_utf8("text"))


@dataclass(frozen=True)
class Words:
    """Word positions in the normalised bytes of a batch of texts; ``offsets`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        padded = Ragged.from_binary(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        data = padded.values.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        return cls(
            data,
            starts,
            boundaries[1::2] - boundaries[::2],
            np.searchsorted(starts, padded.offsets),
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, lowercasing A-Z."""
        return cls._split(texts, _WHITESPACE_SPLIT_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of Unicode letters and digits."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
            ),
            _PUNCTUATION_SPLIT_TABLE,
        )

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, together with the remaining length in bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        return mixed(chunks + lengths.view(np.uint64) * _GOLDEN_RATIO)

    def hashes(self) -> Ragged:
        hashes = self._chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * expand_ranges(np.ones_like(extra_chunks), extra_chunks)
        tail_hashes = self._chunks(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return Ragged(hashes, self.offsets)

    def stems(self, size: int) -> Ragged:
        """Hash the first ``size`` bytes (at most eight) of each word, skipping shorter words."""
        starts = Ragged(self.starts, self.offsets).only(
            np.flatnonzero(self.lengths >= size)
        )
        return Ragged(~self._chunks(starts.values, np.array([size])), starts.offsets)


def shingles(words: Ragged, size: int, whole_if_short: bool = False) -> Ragged:
    """Hash every sequence of ``size`` consecutive words.

    A shorter text yields no shingles, or a single shingle of all its words if ``whole_if_short`` is set.
    """
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    multipliers = mixed(np.arange(1, size + 1, dtype=np.uint64)) | 1
    sums = sum(
        padded[shift : shift + len(words.values)] * multipliers[shift]
        for shift in range(size)
    )
    counts = np.maximum(words.lengths - size + 1, 0)
    if whole_if_short:
        short_rows = np.flatnonzero((counts == 0) & (words.lengths > 0))
        shifts = np.arange(size)
        starts = words.offsets[short_rows]
        in_bounds = shifts < words.lengths[short_rows, None]
        sums[starts] = (padded[starts[:, None] + shifts] * multipliers * in_bounds).sum(
            axis=1
        )
        counts[short_rows] = 1
    return Ragged(
        mixed(sums[expand_ranges(words.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )
