"""Toxicity scoring by k-nearest neighbours over labelled examples.

Texts are represented as TF-IDF vectors over words and word stems. Only terms that are clearly more common in toxic
examples are used as features; otherwise neighbours would match on topic rather than tone. An extra feature encodes
text length, so that one such term in a long text is weighted differently from one in a short text.

A block-max inverted index finds the nearest examples by exact cosine similarity. Logistic calibration converts
their distance-weighted votes into a probability, and the neighbours are returned as evidence for the score.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.arrays import HashLookup, Ragged, mixed, to_struct_list_array
from foldwise.llm.block_max import BlockMaxIndex, SparseVectors
from foldwise.llm.corpus import sample_examples
from foldwise.llm.logistic import Logistic
from foldwise.llm.words import SHINGLE_WORDS, Words, apply_text_udf, shingles
from foldwise.storage import checkpoint_dataframe

STEM_BYTES = range(3, 9)
CALIBRATION_FOLDS = 4
LSH_BANDS = 8
# In large samples even a weak association is significant, so a term must also have this much lift in toxic examples.
MIN_LIFT = 5
EVIDENCE_SCHEMA = "array<struct<doc_id bigint, toxic boolean, similarity double>>"


def _extract_terms(texts: pa.Array) -> list[Ragged]:
    words = Words.alphanumeric(texts)
    return [words.hashes(), *(words.stems(size) for size in STEM_BYTES)]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    term_groups = [group.distinct() for group in _extract_terms(texts)]
    rows = np.concatenate([group.row_numbers() for group in term_groups])
    order = np.argsort(rows, kind="stable")
    return to_struct_list_array(
        rows[order],
        len(texts),
        term=np.concatenate([group.values for group in term_groups])[order].view(
            np.int64
        ),
    )


def term_counts(texts: pa.Array, vocabulary: HashLookup) -> SparseVectors:
    """Count the vocabulary terms in each text, appending the text's word count as the last feature."""
    term_groups = _extract_terms(texts)
    num_features = len(vocabulary.hashes) + 1
    flat_indices = []
    for group in term_groups:
        positions, terms = vocabulary.find(group.values)
        flat_indices.append(group.rows_at(positions) * num_features + terms)
    flat_indices, counts = np.unique(
        np.concatenate(
            [*flat_indices, np.arange(1, len(texts) + 1) * num_features - 1]
        ),
        return_counts=True,
    )
    rows, terms = np.divmod(flat_indices, num_features)
    counts[terms == num_features - 1] = term_groups[0].lengths
    return SparseVectors(len(texts), rows, terms, counts)


def _has_informative_term(counts: SparseVectors, idf: np.ndarray) -> np.ndarray:
    return np.bincount(counts.rows, np.append(idf, 0)[counts.terms], counts.size) > 0


def tf_idf(
    counts: SparseVectors, idf: np.ndarray, row_mask: np.ndarray
) -> SparseVectors:
    """Build L2-normalised vectors of ``sqrt(count) * idf`` and ``sqrt(word count)`` for the texts in ``row_mask``.

    Both scale equally with text length, so a vector's direction depends only on relative term frequencies.
    """
    weights = (
        np.sqrt(counts.weights)
        * np.append(idf, 1)[counts.terms]
        * row_mask[counts.rows]
    )
    rows, terms, weights = (
        values[weights > 0] for values in (counts.rows, counts.terms, weights)
    )
    return SparseVectors(
        counts.size, rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


@dataclass(frozen=True)
class ExampleIndex:
    """Nearest-neighbour search index over labelled texts."""

    vocabulary: HashLookup
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray

    def nearest(self, texts: pa.Array, k: int) -> pa.Array:
        counts = term_counts(texts, self.vocabulary)
        rows, matches, similarity = self.index.nearest(
            tf_idf(counts, self.idf, _has_informative_term(counts, self.idf)), k
        )
        return to_struct_list_array(
            rows,
            len(texts),
            doc_id=self.doc_ids[matches],
            toxic=self.toxic[matches],
            similarity=similarity,
        )

    def with_evidence(self, docs: DataFrame, k: int) -> DataFrame:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(self)
        evidence = apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_index.value.nearest(texts, k),
            EVIDENCE_SCHEMA,
        )
        return docs.withColumn("evidence", evidence)


def _neighbour_votes(k: int) -> Column:
    """Return the toxic and clean vote totals. A neighbour at cosine distance ``d`` adds ``(1 - d) ** 2 / k``."""

    def sum_votes(toxic: bool) -> Column:
        neighbours = F.filter("evidence", lambda example: example["toxic"] == toxic)
        return F.aggregate(
            neighbours,
            F.lit(0.0),
            lambda total, example: total + example["similarity"] ** 2 / k,
        )

    return F.array(sum_votes(True), sum_votes(False))


@dataclass(frozen=True)
class ToxicityModel:
    examples: ExampleIndex
    neighbours: int
    calibration: Logistic

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``evidence`` (the nearest examples, closest first) and ``score`` (the probability of toxicity).

        Each row is scored independently, using only its full ``text``. A text with no informative terms, including
        a null or empty one, has no evidence and gets the baseline score learned for such texts during calibration.
        Ties between examples are broken deterministically by index order.
        """
        docs_with_evidence = self.examples.with_evidence(docs, self.neighbours)
        return docs_with_evidence.withColumn(
            "score", self.calibration.probability(_neighbour_votes(self.neighbours))
        )


def _lsh_band_keys(texts: pa.Array) -> pa.Array:
    """Compute LSH band keys of two MinHashes each. Near-duplicates almost always share a key; other texts rarely do."""
    hashes = shingles(
        Words.alphanumeric(texts).hashes(), SHINGLE_WORDS, whole_if_short=True
    )
    rows = np.flatnonzero(hashes.lengths)
    minhashes = [
        np.minimum.reduceat(mixed(hashes.values + salt), hashes.offsets[rows])
        for salt in range(2 * LSH_BANDS)
    ]
    keys = np.column_stack(
        [mixed(first) + second for first, second in batched(minhashes, 2)]
    )
    return to_struct_list_array(
        np.repeat(rows, LSH_BANDS), len(texts), key=keys.ravel().view(np.int64)
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a repeated toxic text look informative.

    The number of examples is bounded, so the broadcast joins are safe.
    """
    band_keys = apply_text_udf(
        examples.sparkSession, _lsh_band_keys, "array<struct<key bigint>>"
    )
    example_keys = checkpoint_dataframe(examples.select("digest", F.inline(band_keys)))
    buckets = example_keys.groupBy("key").agg(
        F.min("digest").alias("first"), F.count("*").alias("holders")
    )
    duplicates = (
        example_keys.join(F.broadcast(buckets.filter("holders > 1")), "key")
        .filter("digest > first")
        .select("digest")
    )
    return examples.join(
        F.broadcast(checkpoint_dataframe(duplicates)), "digest", "left_anti"
    )


def _g_statistic(
    toxic_count: Column, clean_count: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute a term's G statistic from its per-class document counts, or 0 unless its lift exceeds ``MIN_LIFT``."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            F.coalesce(n * F.log(F.try_divide(n, positives + negatives)), F.lit(0.0))
            for n in (positives, negatives)
        )

    alt_loglik = log_likelihood(toxic_count, clean_count) + log_likelihood(
        total_toxic - toxic_count, total_clean - clean_count
    )
    null_loglik = log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    return F.when(
        toxic_count * total_clean > MIN_LIFT * clean_count * total_toxic,
        2 * (alt_loglik - null_loglik),
    ).otherwise(0.0)


def _select_informative_terms(
    examples: DataFrame,
    split_filters: list[Column],
    min_association: float,
    max_terms: int,
) -> tuple[HashLookup, np.ndarray]:
    """Return the vocabulary and each term's IDF per training split, with zero where the term is not informative."""
    counts_by_name = {
        f"{name}_{split_idx}": F.count_if(split_filter & (F.col("label") == is_toxic))
        for split_idx, split_filter in enumerate(split_filters)
        for name, is_toxic in (("toxic", True), ("clean", False))
    }
    count_exprs = [expr.alias(name) for name, expr in counts_by_name.items()]
    totals = examples.agg(*count_exprs).first()
    g_stats = []
    idfs = []
    for split_idx in range(len(split_filters)):
        toxic_col = f"toxic_{split_idx}"
        clean_col = f"clean_{split_idx}"
        g_stat = _g_statistic(
            F.col(toxic_col), F.col(clean_col), totals[toxic_col], totals[clean_col]
        )
        idf = 1 + F.log(
            (1 + totals[toxic_col] + totals[clean_col])
            / (1 + F.col(toxic_col) + F.col(clean_col))
        )
        g_stats.append(g_stat)
        idfs.append(F.when(g_stat >= min_association, idf).otherwise(0.0))
    terms = apply_text_udf(
        examples.sparkSession, _distinct_terms, "array<struct<term bigint>>"
    )
    top_terms = (
        examples.select("label", "fold", F.inline(terms))
        .groupBy("term")
        .agg(*count_exprs)
        .select(
            "term", F.array(*idfs).alias("idf"), F.greatest(*g_stats).alias("strength")
        )
        .filter(F.col("strength") >= min_association)
        .orderBy(F.desc("strength"), "term")
        .limit(max_terms)
        .collect()
    )
    hashes = np.array([row.term for row in top_terms], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return (
        HashLookup(hashes[order]),
        np.array([row.idf for row in top_terms])
        .reshape(-1, len(split_filters))[order]
        .T,
    )


def _collect_examples(
    examples: DataFrame, vocabulary: HashLookup
) -> tuple[pa.Table, SparseVectors]:
    """Collect the examples (without their text) and their :func:`term_counts` to the driver."""

    def vectorise(texts: pa.Array) -> pa.Array:
        counts = term_counts(texts, vocabulary)
        return to_struct_list_array(
            counts.rows,
            counts.size,
            term=counts.terms.astype(np.int32),
            count=counts.weights.astype(np.int32),
        )

    vector_col = apply_text_udf(
        examples.sparkSession, vectorise, "array<struct<term int, count int>>"
    ).alias("vector")
    table = examples.select(
        F.col("doc_id").cast("bigint"), "label", "fold", "digest", vector_col
    ).toArrow()
    table = table.sort_by("digest")
    vectors = table["vector"].combine_chunks()
    coo_arrays = (
        field.to_numpy().astype(np.int64)
        for field in (vectors.value_parent_indices(), *vectors.flatten().flatten())
    )
    return table, SparseVectors(len(table), *coo_arrays)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 4096,
    min_association: float = 10.83,
) -> ToxicityModel:
    """Fit a toxicity model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` distinct texts and ``max_terms`` terms are indexed, which bounds the data collected
    and broadcast. Near-duplicate examples count once. A term is informative if its G statistic is at least
    ``min_association``, which defaults to the 0.1% significance level. Scores are calibrated on out-of-fold votes,
    using a vocabulary and index built without each example's fold. With no examples, all texts get the same low score.
    """
    spark = docs.sparkSession
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", (F.col("toxic") == 1).alias("label")
    )
    examples = _deduplicate_examples(sample_examples(docs, valid_labels, max_examples))
    examples = examples.withColumn("fold", F.pmod("digest", F.lit(CALIBRATION_FOLDS)))
    # The last fold is empty, so its training split contains every example.
    holdout_folds = range(CALIBRATION_FOLDS + 1)
    split_filters = [F.col("fold") != fold for fold in holdout_folds]
    vocabulary, idfs = _select_informative_terms(
        examples, split_filters, min_association, max_terms
    )
    table, counts = _collect_examples(examples, vocabulary)
    doc_ids, toxic, folds = (
        table[name].to_numpy() for name in ("doc_id", "label", "fold")
    )

    def build_index_excluding(fold: int) -> ExampleIndex:
        # Examples with no informative terms all have the same vector, so only the first few can be neighbours.
        is_uninformative = (folds != fold) & ~_has_informative_term(counts, idfs[fold])
        row_mask = (folds != fold) & ~(
            is_uninformative & (is_uninformative.cumsum() > neighbours)
        )
        index = BlockMaxIndex(
            tf_idf(counts, idfs[fold], row_mask), len(vocabulary.hashes) + 1
        )
        return ExampleIndex(vocabulary, idfs[fold], index, doc_ids, toxic)

    holdout_dfs = (
        build_index_excluding(fold).with_evidence(
            examples.filter(F.col("fold") == fold), neighbours
        )
        for fold in holdout_folds[:-1]
    )
    holdout_votes = sorted(
        reduce(lambda acc, df: acc.union(df), holdout_dfs)
        .select(_neighbour_votes(neighbours), "label")
        .collect()
    )
    # Add one clean pseudo-observation with no evidence, so that a model with no training data rejects nothing.
    votes, outcomes = zip(([0.0, 0.0], False), *holdout_votes)
    calibration = Logistic.fit(np.array(votes), np.array(outcomes), penalty=0.001)
    return ToxicityModel(
        build_index_excluding(holdout_folds[-1]), neighbours, calibration
    )
