"""Blocking for the Jaccard join: build the initial regions without computing distances.

Nearly all pairs of texts are at distance 1, so pivots alone cannot partition a whole corpus. The corpus is first
split into overlapping neighbourhoods, such that any two matching texts share at least one.

Each shingle has a frequency rank and an owner, one of the documents containing it. Sort each document's shingles
by rank and owner. Two matching documents differ in so few shingles that their first shared shingle falls within
both prefixes (prefix filtering). Each document is therefore assigned to the neighbourhoods of the owners of its
prefix shingles. Most prefixes contain only shingles unique to the document, so most documents are not assigned.

The suffix length from that shingle onwards also bounds the size of any matching set. A member is dropped if its
neighbourhood has no set within that bound. This size filter prunes the many texts that share a long passage but
have slightly too much unique content to match.

Prefix filtering holds for any ordering that is consistent across documents. Frequencies can therefore be
approximate and shingle keys truncated: this may add false positives to a neighbourhood, but never loses a match.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.arrays import (
    HashLookup,
    Ragged,
    to_struct_list_array,
    lengths_to_offsets,
    to_struct_array,
    run_start_mask,
)
from foldwise.llm.words import Words, apply_text_udf, chunk_texts, shingles
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe

# A shingle is common if at least this many texts in one chunk contain it. The most common shingles are counted
# without a shuffle.
COMMON_DOC_FREQUENCY = 8
MAX_COMMON_SHINGLES = 1_000_000
COMMON_RANK = 1000
MIN_BUCKETS, BUCKET_SHINGLES = 64, 2**20
CHUNKS_PER_PACK = 6
SIZE_CLASSES_PER_DOUBLING = 4
SHINGLE_COUNTS_SCHEMA = "doc_id bigint, rank bigint, owner bigint, shingles bigint"


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted hashes of each text's distinct shingles."""
    return shingles(
        Words.between_blanks(texts).hashes(), shingle_words, whole_if_short=True
    ).distinct()


def profile_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_id``, ``size`` and 128-bit ``fingerprint`` of each document's shingle set.

    The ``common`` column lists the common shingles whose first occurrence in the chunk is in that document.
    """

    def profile_chunk(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        sorted_hashes = np.sort(sets.values)
        lag = COMMON_DOC_FREQUENCY - 1
        common_hashes = np.unique(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        )
        positions, common_indices = HashLookup(common_hashes).find(sets.values)
        _, first_hits, doc_freqs = np.unique(
            common_indices, return_index=True, return_counts=True
        )
        order = np.argsort(first_hits)
        rows = sets.rows_at(positions[first_hits[order]])
        return to_struct_array(
            size=sets.lengths,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
            ),
            common=to_struct_list_array(
                rows,
                len(sets),
                shingle=common_hashes[order].view(np.int64),
                holders=doc_freqs[order],
            ),
        )

    schema = "struct<size bigint, fingerprint binary, common array<struct<shingle bigint, holders bigint>>>"
    profiles = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, profile_chunk, schema).alias("profile"),
    )
    return checkpoint_dataframe(profiles.select("doc_id", "profile.*"))


def _rank(doc_freqs: np.ndarray) -> np.ndarray:
    return np.ceil(2 * np.log2(doc_freqs)).astype(np.int64)


def _count_shingles(
    doc_ids: np.ndarray, ranks: np.ndarray, owners: np.ndarray
) -> pa.Table:
    rows = pa.table({"doc_id": doc_ids, "rank": ranks, "owner": owners})
    counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "shingles"})


def _pack_shingles(
    hashes: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> pa.Table:
    """Pack shingles into one row per bucket, storing the low 32 bits of each hash and delta-encoded document IDs."""
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    doc_ids = doc_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    deltas = np.diff(doc_ids, prepend=0)
    offsets = np.append(starts, len(order))
    deltas[starts] = doc_ids[starts]
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "keys": Ragged(hashes.astype(np.uint32)[order], offsets).to_binary(),
            "steps": Ragged(deltas, offsets).to_binary(),
        }
    )


def _count_bucket_shingles(rows: pa.Table) -> pa.Table:
    """Count the bucket's shingles that occur in multiple documents, and append its pre-aggregated counts."""
    keys = Ragged.from_binary(rows["keys"], np.uint32).values
    deltas = Ragged.from_binary(rows["steps"], np.int64)
    prefix_sums = lengths_to_offsets(deltas.values)
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[deltas.offsets[:-1]], deltas.lengths
    )
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    doc_freqs = np.diff(
        np.flatnonzero(run_start_mask(sorted_entries >> 32)), append=len(sorted_entries)
    )
    postings = doc_ids[
        sorted_entries[np.repeat(doc_freqs > 1, doc_freqs)].astype(np.uint32)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    owners = np.minimum.reduceat(postings, lengths_to_offsets(doc_freqs)[:-1])
    counts = _count_shingles(
        postings, np.repeat(_rank(doc_freqs), doc_freqs), np.repeat(owners, doc_freqs)
    )
    return pa.concat_tables([counts, rows.select(counts.column_names).drop_null()])


def _count_shared_shingles(
    docs: DataFrame, profiles: DataFrame, shingle_words: int
) -> DataFrame:
    """Count the ``shingles`` each document shares with other documents, grouped by ``rank`` and ``owner``."""
    common_table = (
        profiles.select("doc_id", F.inline("common"))
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.coalesce(F.min("doc_id"), "shingle").alias("owner"),
        )
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    common_hashes, doc_freqs, owners = (
        column.to_numpy() for column in common_table.columns
    )
    order = np.argsort(common_hashes.view(np.uint64))
    broadcast_common = docs.sparkSession.sparkContext.broadcast(
        (
            HashLookup(common_hashes.view(np.uint64)[order]),
            COMMON_RANK + _rank(doc_freqs[order]),
            owners[order],
        )
    )
    num_buckets = max(
        MIN_BUCKETS, (profiles.agg(F.sum("size")).first()[0] or 0) // BUCKET_SHINGLES
    )

    def bucket_chunks(chunks: Iterable[pa.RecordBatch]) -> pa.Table:
        (
            (lookup, common_ranks, common_owners),
            rare_hashes,
            rare_doc_ids,
            common_counts,
        ) = (broadcast_common.value, [], [], [])
        for chunk in chunks:
            sets = shingle_sets(chunk["text"], shingle_words)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sets.lengths)
            positions, common_indices = lookup.find(sets.values)
            counts = _count_shingles(
                doc_ids[positions],
                common_ranks[common_indices],
                common_owners[common_indices],
            )
            common_counts.append(
                counts.append_column(
                    "bucket", pa.array(counts["doc_id"].to_numpy() % num_buckets)
                )
            )
            rare_hashes.append(np.delete(sets.values, positions))
            rare_doc_ids.append(np.delete(doc_ids, positions))
        packed = _pack_shingles(
            np.concatenate(rare_hashes), np.concatenate(rare_doc_ids), num_buckets
        )
        return pa.concat_tables([packed, *common_counts], promote_options="default")

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slices in batched(chunk_texts(batch["text"]), CHUNKS_PER_PACK):
                yield from bucket_chunks(
                    batch[chunk_slice] for chunk_slice in chunk_slices
                ).to_batches()

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    bucketed = texts.mapInArrow(
        bucket_batches,
        f"bucket bigint, keys binary, steps binary, {SHINGLE_COUNTS_SCHEMA}",
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        _count_bucket_shingles, SHINGLE_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("doc_id", "rank", "owner").agg(
        F.sum("shingles").alias("shingles")
    )


def _size_class(size_col: str) -> Column:
    return F.floor(SIZE_CLASSES_PER_DOUBLING * F.log2(size_col))


def _filter_by_host_size(members: DataFrame) -> DataFrame:
    """Keep members whose region has a host that covers their size class and is no larger than their ``largest_partner``."""
    partner_size_classes = F.explode(
        F.sequence(_size_class("size"), _size_class("largest_partner"))
    )
    hosts = members.filter(~F.col("is_guest")).withColumn(
        "size_class", partner_size_classes
    )
    min_host_sizes = checkpoint_dataframe(
        hosts.groupBy("region", "size_class").agg(F.min("size").alias("smallest_host"))
    )
    joined = join_lookup(
        members.withColumn("size_class", _size_class("size")),
        min_host_sizes,
        ["region", "size_class"],
        "inner",
    )
    return joined.filter("smallest_host <= largest_partner").select(
        "region", "doc_id", "size", "oddness", "is_guest"
    )


def build_neighbourhoods(
    docs: DataFrame,
    profiles: DataFrame,
    distinct_sets: DataFrame,
    threshold: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Return ``region``, ``doc_id``, ``size`` and ``is_guest`` for the ``distinct_sets`` that may have a match.

    A member that can only match smaller sets is a guest; all others are hosts. Every matching pair includes a
    host, so two guests need not be compared. ``oddness`` is the fraction of a set's shingles that are unique to it.
    """
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("rank"), F.desc("owner")
    )
    size, suffix_size, (numerator, denominator) = (
        F.col("size"),
        F.col("left"),
        threshold.as_integer_ratio(),
    )
    members = (
        _count_shared_shingles(docs, profiles, shingle_words)
        .join(distinct_sets.select("doc_id", "size"), "doc_id")
        .withColumn("left", F.sum("shingles").over(suffix_window))
        .withColumn(
            "oddness", 1 - F.sum("shingles").over(Window.partitionBy("doc_id")) / size
        )
        .filter(suffix_size * denominator >= size * numerator)
        .groupBy(F.col("owner").alias("region"), "doc_id", "size", "oddness")
        .agg(
            F.expr(
                f"max(`left`) * {denominator + numerator} div {numerator} - size"
            ).alias("largest_partner")
        )
        .withColumn("is_guest", F.col("largest_partner") < size)
    )
    return _filter_by_host_size(checkpoint_dataframe(members))
