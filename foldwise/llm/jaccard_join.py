"""Near-duplicate detection: an exact self-join of texts on the Jaccard similarity of their word shingles.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct runs of
``shingle_words`` words, or the whole sequence if it has fewer. Shingles are compared by 64-bit hashes.

Texts with the same set are collapsed onto the one with the smallest id, their representative. The distinct
sets are assigned to :mod:`~foldwise.llm.neighbourhoods`, and those are joined in the metric space of the Jaccard
distance by :mod:`~foldwise.llm.voronoi`.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bloom import split_by_bloom_filter
from foldwise.llm.components import connected_components
from foldwise.llm.corpus import row_key, unpacked
from foldwise.llm.neighbourhoods import (
    build_neighbourhoods,
    profile_shingle_sets,
    shingle_sets,
)
from foldwise.llm.voronoi import RegionSizes, VoronoiJoin, find_joinable_regions
from foldwise.llm.words import SHINGLE_WORDS, apply_text_udf
from foldwise.operators.joins import join_lookup
from foldwise.storage import checkpoint_dataframe


def _id_key() -> Column:
    return F.col("doc_id").cast("bigint")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each ``doc_id``. Rows with a null id are all kept."""
    duplicate_ids = checkpoint_dataframe(
        docs.select("doc_id").dropna().groupBy("doc_id").count().filter("count > 1")
    )
    if not duplicate_ids.count():
        return docs
    candidates, unique_docs = split_by_bloom_filter(
        docs.filter("doc_id IS NOT NULL"), duplicate_ids, _id_key()
    )
    priority = F.struct(F.length("text"), F.xxhash64("text"), row_key(docs))
    ranked = candidates.select(
        "doc_id", F.struct("*").alias("row"), priority.alias("standing")
    )
    deduped = ranked.groupBy("doc_id").agg(F.max_by("row", "standing").alias("row"))
    return unique_docs.union(unpacked(deduped)).union(docs.filter("doc_id IS NULL"))


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (integer ``doc_id`` and ``text``) with a Jaccard similarity of at least ``threshold``.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with a null id also
    match nothing. Rows that share an id are treated as one document with the longest of their texts. Empty input
    gives empty results.
    """

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    sizes: RegionSizes = RegionSizes()

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def _join(self, docs: DataFrame, every_link: bool) -> tuple[DataFrame, DataFrame]:
        """Return matching pairs of representatives and each document's representative. Ids must be unique."""
        docs = docs.select(_id_key().alias("doc_id"), "text")
        shingle_words = self.shingle_words
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        profiles = profile_shingle_sets(docs, shingle_words)
        is_joinable = F.expr("doc_id IS NOT NULL AND size > 0")
        representatives = checkpoint_dataframe(
            profiles.filter(is_joinable)
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

        members = build_neighbourhoods(
            docs, profiles, representatives, threshold, shingle_words
        )
        members = checkpoint_dataframe(
            members.withColumn("marks", F.col("is_guest").cast("bigint")).drop(
                "is_guest"
            )
        )
        members = checkpoint_dataframe(
            members.join(
                checkpoint_dataframe(find_joinable_regions(members)),
                "region",
                "left_semi",
            )
        )
        candidates, _ = split_by_bloom_filter(docs, members, _id_key())
        hashes = apply_text_udf(
            docs.sparkSession,
            lambda texts: shingle_sets(texts, shingle_words).to_binary(),
            "binary",
        )
        sets = checkpoint_dataframe(candidates.select("doc_id", hashes.alias("set")))
        pairs = VoronoiJoin(threshold, every_link, self.sizes).links(members, sets)

        duplicate_sets = representatives.filter("copies > 1").selectExpr(
            "fingerprint", "doc_id AS original"
        )
        keyed = profiles.select(
            "doc_id",
            "size",
            F.when(is_joinable, F.col("fingerprint")).alias("fingerprint"),
        )
        membership = join_lookup(keyed, duplicate_sets, ["fingerprint"]).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(original, doc_id) AS representative",
        )
        return pairs, membership

    def _components(self, docs: DataFrame) -> DataFrame:
        pairs, membership = self._join(docs, every_link=False)
        components = connected_components(pairs.select("doc_id", "other_id")).toDF(
            "representative", "component"
        )
        return join_lookup(membership, components, ["representative"]).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, representative) AS component_id",
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the membership table that extends them to duplicates.

        Each pair has two representatives, ``doc_id`` < ``other_id``, and their ``similarity``. The membership table
        has each document's ``doc_id``, ``n_shingles`` and ``representative``.
        """
        pairs, membership = self._join(_deduplicate_by_id(docs), every_link=True)
        return pairs.distinct(), membership

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        return self._components(_deduplicate_by_id(docs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each connected component, preserving all columns."""
        docs = _deduplicate_by_id(docs)
        ids_to_drop = checkpoint_dataframe(
            self._components(docs).filter("doc_id != component_id").select("doc_id")
        )
        candidates, unmatched = split_by_bloom_filter(docs, ids_to_drop, _id_key())
        false_positives = candidates.select("doc_id", F.struct("*").alias("row")).join(
            ids_to_drop, "doc_id", "left_anti"
        )
        return unmatched.union(unpacked(false_positives))
