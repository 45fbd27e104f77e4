"""Bloom filters that are built and probed with DataFrame operations only.

A filter is a table of 64-bit words. A key sets one bit in each 16-bit segment of a single word, so a probe is
one lookup in a broadcast table. That table never has more than ``MAX_WORDS`` rows. Beyond roughly ten million
keys the filter saturates and its false positive rate rises, which affects performance but not correctness.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import unique_column_name
from foldwise.storage import checkpoint_dataframe

MAX_WORDS = 2**21
KEYS_PER_WORD = 2
NUM_HASHES = 4
# Empty words are not stored, so the duplicate detection filter can be oversized by this factor at no extra cost.
OVERSIZE_FACTOR = 16


def _num_filter_words(num_keys: int) -> int:
    """Return the filter size in words, as a power of two so that a filter can be folded onto a smaller one."""
    return 1 << (num_keys // KEYS_PER_WORD).bit_length()


def _word_index(key_hash: Column, num_words: int) -> Column:
    return F.pmod(F.shiftright(key_hash, 4 * NUM_HASHES), F.lit(num_words))


def _hash_bits(key_hash: Column) -> list[Column]:
    positions = (
        F.shiftright(key_hash, 4 * segment).bitwiseAND(15) + 16 * segment
        for segment in range(NUM_HASHES)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]


def _bit_mask(key_hash: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _hash_bits(key_hash))


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` words. Only non-zero words are stored, as ``word`` and ``bits`` columns."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the key of every row. The input is scanned twice."""
        size = min(_num_filter_words(df.count()), max_words)
        key_hash = F.col("hashed")
        by_word = df.select(F.xxhash64(key).alias("hashed")).groupBy(
            _word_index(key_hash, size).alias("word")
        )
        return cls(
            checkpoint_dataframe(
                by_word.agg(F.bit_or(_bit_mask(key_hash)).alias("bits"))
            ),
            size,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every key that occurs in more than one row.

        All keys are inserted into an oversized, distributed filter that scales with the row count and tracks the
        number of keys per word. A duplicate key sets no new bit, so a word can only contain one if every segment
        has fewer set bits than the word has keys. These words are folded into a filter of bounded size.
        """
        num_keys, key_hash = df.count(), F.col("hashed")
        size = min(_num_filter_words(num_keys), max_words)
        segments = (
            F.shiftright("bits", 16 * segment).bitwiseAND(0xFFFF)
            for segment in range(NUM_HASHES)
        )
        collision_words = (
            df.select(F.xxhash64(key).alias("hashed"))
            .groupBy(
                _word_index(
                    key_hash, _num_filter_words(OVERSIZE_FACTOR * num_keys)
                ).alias("word")
            )
            .agg(
                F.bit_or(_bit_mask(key_hash)).alias("bits"), F.count("*").alias("keys")
            )
            .filter(F.greatest(*map(F.bit_count, segments)) < F.col("keys"))
        )
        folded = collision_words.groupBy((F.col("word") % size).alias("word")).agg(
            F.bit_or("bits").alias("bits")
        )
        return cls(checkpoint_dataframe(folded), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle.

        The key must have the same data type as when the filter was built.
        """
        hash_col, word_col, bits_col = (
            unique_column_name(df, name) for name in ("hashed", "word", "bits")
        )
        probed = df.withColumn(hash_col, F.xxhash64(key)).join(
            F.broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(F.col(hash_col), self.size) == F.col(word_col),
            "left",
        )
        mask = _bit_mask(F.col(hash_col))
        is_hit = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(is_hit).drop(hash_col, word_col, bits_col), probed.filter(
            ~is_hit
        ).drop(hash_col, word_col, bits_col)


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose key may be in ``build_df`` and the rest, which a join need not shuffle."""
    return BloomFilter.of(build_df, key).split(probe_df, key)
