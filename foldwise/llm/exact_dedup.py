"""Exact deduplication by two-pass Bloom filtering.

The first pass finds the digests that may be duplicated. In the second, only rows with such a digest are
shuffled and compared; all others pass straight through.

Texts are duplicates if they are identical after removing ASCII whitespace, and a null text counts as empty.
The duplicate with the most code points is kept, with ties broken by the smallest ``doc_id``, nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bloom import MAX_WORDS, BloomFilter
from foldwise.llm.corpus import WHITESPACE_CHARS, unpacked
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe


def _text_digest() -> Column:
    normalised = F.regexp_replace(
        F.coalesce("text", F.lit("")), f"[{WHITESPACE_CHARS}]+", ""
    )
    return F.unhex(F.sha2(normalised, 256)).alias("digest")


def _dedup_priority(*tie_breakers: Column) -> Column:
    """Return the sort key for ranking duplicates. The row with the smallest key is kept."""
    negated_length = (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness")
    return F.struct(
        negated_length, F.isnull("doc_id").alias("anonymous"), "doc_id", *tie_breakers
    ).alias("standing")


def find_exact_duplicates(docs: DataFrame, filter_words: int = MAX_WORDS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` identifies the row kept from the duplicate group. Identical rows count separately, and only one
    row per group is marked ``kept``. Empty input gives an empty result.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    digests = checkpoint_dataframe(docs.select(_text_digest(), _dedup_priority(row_id)))
    candidates, unique_rows = BloomFilter.of_repeats(
        digests, F.col("digest"), filter_words
    ).split(digests, F.col("digest"))
    groups = candidates.groupBy("digest").agg(
        F.min("standing").alias("best"), F.count("*").alias("group_size")
    )
    grouped = join_lookup(candidates, checkpoint_dataframe(groups), ["digest"], "inner")
    singletons = unique_rows.withColumns(
        {"best": F.col("standing"), "group_size": F.lit(1)}
    )
    return grouped.unionByName(singletons).select(
        "standing.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("standing.serial") == F.col("best.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_exact(docs: DataFrame, filter_words: int = MAX_WORDS) -> DataFrame:
    """Remove exact duplicates, preserving all columns. Only the texts of candidate duplicates are shuffled."""
    rows = docs.select(
        _text_digest(),
        _dedup_priority(F.xxhash64("text").alias("spelling")),
        F.struct("*").alias("row"),
    )
    candidates, unique_rows = BloomFilter.of_repeats(
        rows, F.col("digest"), filter_words
    ).split(rows, F.col("digest"))
    deduped = candidates.groupBy("digest").agg(F.min_by("row", "standing").alias("row"))
    return unpacked(unique_rows).union(unpacked(deduped))
