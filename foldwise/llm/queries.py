"""Queries that run the corpus operators on the full tables of an input directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from foldwise.llm.decontamination import LeakSearch
from foldwise.llm.exact_dedup import find_exact_duplicates
from foldwise.llm.jaccard_join import JaccardJoin
from foldwise.llm.language import fit_language_model
from foldwise.llm.line_templates import TemplateTree
from foldwise.llm.mixing import assign_cyclic_weights, mix_sources
from foldwise.llm.quality import fit_quality, with_signals
from foldwise.llm.sharding import assign_interleaved_shards
from foldwise.llm.toxicity import ToxicityModel, fit_toxicity
from foldwise.sources.tables import read_table
from foldwise.storage import checkpoint_dataframe

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def _id_hash_bucket(num_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets


def _is_label_held_out() -> Column:
    """Flag the deterministic 20% of documents whose labels are held out of all training."""
    return _id_hash_bucket(5).eqNullSafe(0)


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        _is_label_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``sf_dir``, excluding the holdout set."""
    labels = read_table(spark, sf_dir, LABELS).filter(~_is_label_held_out())
    return fit_toxicity(read_table(spark, sf_dir, DOCUMENTS), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    scored = toxicity_model(spark, sf_dir).score(read_table(spark, sf_dir, DOCUMENTS))
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), "evidence")


def boilerplate_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate from each document by dropping lines whose template recurs across documents."""
    cleaned = TemplateTree().clean(
        read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a deterministic 25% of documents out of training."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    is_held_out = _id_hash_bucket(4).eqNullSafe(2)
    predictions = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards, balanced by row count and source distribution.

    ``size`` is the text's byte length plus eight bytes for the ID. ``text_crc32`` is a checksum for readers to verify.
    """
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, sf_dir, DOCUMENTS).select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_interleaved_shards(checkpoint_dataframe(records)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained with positive labels only."""
    features = checkpoint_dataframe(
        with_signals(read_table(spark, sf_dir, DOCUMENTS)).select(
            "doc_id", "text_hash", "signals"
        )
    )
    web = features.filter(~_is_label_held_out())
    trusted = web.join(
        read_table(spark, sf_dir, LABELS).filter("quality = 1"), "doc_id", "left_semi"
    )
    return (
        fit_quality(trusted, web)
        .score(features)
        .select(*_prediction_columns(QUALITY_THRESHOLD))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mixture. Source weights cycle 1, 2, 3."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    mixture = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixture.shares.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items and their positions."""
    docs_with_leaks = LeakSearch().with_leaks(
        read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, BENCHMARK)
    )
    similarity = F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias(
        "similarity"
    )
    return docs_with_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), similarity, "leaks"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    components = JaccardJoin().components(read_table(spark, sf_dir, DOCUMENTS))
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, sf_dir, DOCUMENTS))
