"""Detect benchmark contamination in documents.

A text matches a benchmark item if a window of the item's length contains a large enough weighted fraction of the
item's shingles. Shingles are weighted by inverse document frequency, so instructions shared across items contribute
little. An item shorter than one shingle is treated as a single shingle.

Candidates come from prefix filtering: each item is indexed under enough of its rarest shingles that the remaining
ones cannot reach the threshold alone. The index therefore has no false negatives, and the best window of each
candidate is computed exactly.

Words are lowercased alphanumeric runs, so matching is insensitive to formatting and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.draws import uniform_draw
from foldwise.llm.arrays import (
    HashLookup,
    Ragged,
    to_struct_list_array,
    lengths_to_offsets,
    expand_ranges,
)
from foldwise.llm.corpus import unpacked
from foldwise.llm.offsets import uniform_slice_id, with_offset
from foldwise.llm.words import SHINGLE_WORDS, Words, apply_text_udf, shingles
from foldwise.storage import checkpoint_dataframe

FULL_WEIGHT = 16
LEAKS_SCHEMA = "array<struct<item_id bigint, first_word bigint, n_words bigint, similarity double>>"


def shingle_weight(holders: np.ndarray) -> np.ndarray:
    """Return integer IDF weights, given the number of distinct items that contain each shingle."""
    return np.maximum(FULL_WEIGHT - np.rint(2 * np.log2(holders)), 1).astype(np.int8)


class _BenchmarkIndex:
    """An inverted shingle index over one partition of the benchmark."""

    def __init__(self, search: "LeakSearch", items: pa.Table, holders: pa.Table):
        self._search = search
        self._ids = items["item_id"].combine_chunks()
        vocabulary = holders["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(vocabulary)
        doc_freqs = holders["holders"].to_numpy()[order]
        self._known = HashLookup(vocabulary[order])
        self._weights = shingle_weight(doc_freqs)

        words = Words.alphanumeric(items["text"].combine_chunks()).hashes()
        self._widths = np.unique(
            np.minimum(words.lengths, search.shingle_words)
        ).tolist()
        hashes = shingles(words, search.shingle_words, whole_if_short=True)
        shingle_ids = self._known.find(hashes.values)[1].astype(np.int32)
        item_indices = hashes.row_numbers().astype(np.int32)
        self._shingles = Ragged(shingle_ids, hashes.offsets)

        rarest_first = shingle_ids[np.lexsort((doc_freqs[shingle_ids], item_indices))]
        cumulative_weights = lengths_to_offsets(self._weights[rarest_first])
        self._totals = np.diff(cumulative_weights[hashes.offsets])
        suffix_weights = (
            cumulative_weights[hashes.offsets[1:]][item_indices]
            - cumulative_weights[:-1]
        )
        in_prefix = suffix_weights / self._totals[item_indices] >= search.threshold
        keys = rarest_first[in_prefix]
        item_indices = item_indices[in_prefix]
        self._index = Ragged(
            item_indices[np.argsort(keys)],
            lengths_to_offsets(np.bincount(keys, minlength=len(vocabulary))),
        )

    def _matches(
        self, positions: np.ndarray, shingle_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (item index, start, containment) for the best window of each item that matches a text.

        ``shingle_ids`` are the benchmark shingles found in the text, and ``positions`` are where they occur.
        """
        order = np.argsort(shingle_ids, kind="stable")
        positions = positions[order]
        shingle_ids = shingle_ids[order]
        keys = np.unique(shingle_ids)
        offsets = self._index.offsets
        for item in np.unique(
            self._index.values[
                expand_ranges(offsets[keys], offsets[keys + 1] - offsets[keys])
            ]
        ).tolist():
            item_shingles, item_counts = np.unique(
                self._shingles[item], return_counts=True
            )
            first_hits = np.searchsorted(shingle_ids, item_shingles)
            weights = self._weights[item_shingles].astype(np.int64)
            hit_counts = (
                np.searchsorted(shingle_ids, item_shingles, "right") - first_hits
            )
            if (
                weights @ np.minimum(hit_counts, item_counts) / self._totals[item]
                < self._search.threshold
            ):
                continue
            # A hit counts in each window containing it, unless earlier hits of the same shingle in that window
            # already reach the shingle's count in the item.
            hits = expand_ranges(first_hits, hit_counts)
            earlier_hits = hits - np.repeat(item_counts, hit_counts)
            min_starts = np.where(
                earlier_hits >= np.repeat(first_hits, hit_counts),
                positions.take(earlier_hits, mode="clip") + 1,
                0,
            )
            starts = np.concatenate(
                [
                    positions[hits] + 1,
                    np.maximum(
                        positions[hits] - len(self._shingles[item]) + 1, min_starts
                    ),
                ]
            )
            deltas = np.repeat(weights, hit_counts)
            sweep_order = np.argsort(starts, kind="stable")
            containment = (
                np.cumsum(np.concatenate([-deltas, deltas])[sweep_order])
                / self._totals[item]
            )
            if containment.max() >= self._search.threshold:
                yield item, starts[sweep_order[containment.argmax()]], containment.max()

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts).hashes()
        matches = []
        for width in self._widths:
            hashes = shingles(words, width)
            positions, shingle_ids = self._known.find(hashes.values)
            row_offsets = np.searchsorted(positions, hashes.offsets)
            is_indexed = (
                self._index.offsets[shingle_ids + 1] > self._index.offsets[shingle_ids]
            )
            for row in np.unique(hashes.rows_at(positions[is_indexed])).tolist():
                row_slice = slice(row_offsets[row], row_offsets[row + 1])
                for item, start, containment in self._matches(
                    positions[row_slice] - hashes.offsets[row], shingle_ids[row_slice]
                ):
                    n_words = (
                        min(len(self._shingles[item]), len(hashes[row])) + width - 1
                    )
                    matches.append((row, item, start, n_words, containment))
        *int_columns, similarity = np.array(sorted(matches)).reshape(-1, 5).T
        rows, item_indices, first_word, n_words = np.array(int_columns, np.int64)
        item_ids = self._ids.take(item_indices)
        return to_struct_list_array(
            rows,
            len(texts),
            item_id=item_ids,
            first_word=first_word,
            n_words=n_words,
            similarity=similarity,
        )

    def search(self, spark: SparkSession) -> Column:
        broadcast_index = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark, lambda texts: broadcast_index.value.leaks(texts), LEAKS_SCHEMA
        )


@dataclass(frozen=True)
class LeakSearch:
    """Searches the ``text`` column for benchmark items, given as a table of ``item_id`` and ``text``.

    Finds every item whose weighted containment in some window is at least ``threshold``. The benchmark is broadcast
    in partitions of about ``part_size`` shingles, each requiring one pass over the documents.

    An item with fewer than ``shingle_words`` words matches where all its words appear consecutively. Texts and items
    that are null or have no words never match. A text shorter than an item is compared as a whole. Benchmark items
    are deduplicated, and each document row is evaluated independently.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    part_size: int = 4_000_000

    def _distinct_shingles(self, texts: pa.Array) -> pa.Array:
        sets = shingles(
            Words.alphanumeric(texts).hashes(), self.shingle_words, whole_if_short=True
        ).distinct()
        return pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.values.view(np.int64)
        )

    def _parts(self, benchmark: DataFrame) -> Iterator[_BenchmarkIndex]:
        hashes = apply_text_udf(
            benchmark.sparkSession, self._distinct_shingles, "array<bigint>"
        )
        items = benchmark.select(
            F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        ).distinct()
        items = checkpoint_dataframe(
            items.withColumns(
                {"shingles": hashes, "draw": uniform_draw("parts", "item_id", "text")}
            )
        )
        items = items.filter(F.size("shingles") > 0)
        shingle_count = F.size("shingles")
        items_with_offset = with_offset(
            items,
            [],
            uniform_slice_id(F.col("draw"), items.count()),
            ["draw"],
            shingle_count,
        )
        items = checkpoint_dataframe(
            items_with_offset.withColumn(
                "part", F.floor(F.col("offset") / self.part_size)
            )
        )
        item_shingles = items.select(
            "part",
            F.xxhash64("shingles").alias("content"),
            F.explode("shingles").alias("shingle"),
        )
        doc_freqs = item_shingles.groupBy("shingle").agg(
            F.count_distinct("content").alias("holders")
        )
        for [part_id] in sorted(items.select("part").distinct().collect()):
            in_part = F.col("part") == part_id
            yield _BenchmarkIndex(
                self,
                items.filter(in_part).select("item_id", "text").toArrow(),
                doc_freqs.join(
                    item_shingles.filter(in_part), "shingle", "left_semi"
                ).toArrow(),
            )

    def with_leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add a ``leaks`` column with the best window of each matched item, sorted by ``item_id``.

        Each entry has ``first_word`` (zero-based), ``n_words`` and ``similarity``, the fraction of the item's weight
        contained in the window. Ties go to the earliest window. Documents are not shuffled.
        """
        result = docs.withColumn("leaks", F.array().cast(LEAKS_SCHEMA))
        for part_number, index in enumerate(self._parts(benchmark)):
            # Checkpoint between benchmark partitions so that a task loads only one index.
            result = checkpoint_dataframe(result) if part_number else result
            result = result.withColumn(
                "leaks",
                F.sort_array(F.concat("leaks", index.search(docs.sparkSession))),
            )
        return result

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that match no benchmark item, unchanged."""
        docs_with_leaks = self.with_leaks(
            docs.select("text", F.struct("*").alias("row")), benchmark
        )
        return unpacked(docs_with_leaks.filter(F.size("leaks") == 0))
