"""Tests for Bloom filters and the exact deduplication built on them."""

import hashlib

import pytest
from pyspark.sql import functions as F

from foldwise.llm.bloom import MAX_WORDS, BloomFilter
from foldwise.llm.exact_dedup import find_exact_duplicates, deduplicate_exact
from tests.helpers import to_pandas
from tests.llm.texts import documents, preserves_extra_columns


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 2000, F.col("id") % 700)
        .otherwise(F.col("id"))
        .alias("key")
    )
    candidates, unique_rows = BloomFilter.of_repeats(df, F.col("key")).split(
        df, F.col("key")
    )
    assert (
        unique_rows.agg(F.min("key")).first()[0] >= 2000
        and unique_rows.count() > 17_800
    )
    assert candidates.count() + unique_rows.count() == 20_000


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1])
def test_keeps_longest_duplicate_even_if_filter_is_saturated(spark, filter_words):
    docs = documents(
        spark, ["ab", "a b", "a\tb", "A b", "a\xa0b", None, "\n", "", *["hot"] * 30]
    )
    result = to_pandas(find_exact_duplicates(docs, filter_words), "doc_id")
    assert result["keep_id"].tolist() == [1, 1, 1, 3, 4, 6, 6, 6, *[8] * 30]
    assert result["group_size"].tolist() == [3, 3, 3, 1, 1, 3, 3, 3, *[30] * 30]
    assert result["kept"].equals(result["doc_id"] == result["keep_id"])
    assert result["text_sha256"][[1, 5]].tolist() == [
        hashlib.sha256(text).hexdigest() for text in (b"ab", b"")
    ]
    deduplicated = sorted(deduplicate_exact(docs, filter_words).collect())
    assert deduplicated == [
        (1, "a b"),
        (3, "A b"),
        (4, "a\xa0b"),
        (6, "\n"),
        (8, "hot"),
    ]


def test_deduplication_handles_edge_cases(awkward, nothing):
    duplicated = awkward.union(awkward)
    result = find_exact_duplicates(duplicated)
    assert (
        result.count() == 28
        and result.where("kept").count() == deduplicate_exact(duplicated).count() == 9
    )
    assert {row[1:4] for row in result.where("doc_id IS NULL").collect()} == {
        (-(2**63), 8, False)
    }
    assert preserves_extra_columns(deduplicate_exact(awkward))
    assert (
        find_exact_duplicates(nothing).collect()
        == deduplicate_exact(nothing).collect()
        == []
    )


def test_rows_not_flagged_by_bloom_filter_are_not_shuffled(spark):
    df = spark.range(100)
    _, unique_rows = BloomFilter.of_repeats(df, F.col("id")).split(df, F.col("id"))
    assert (
        "Exchange hashpartitioning"
        not in unique_rows._jdf.queryExecution().executedPlan().toString()
    )
