"""Build training shards from raw documents: ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the previous stage's output, and the input directory, which also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.corpus import BENCHMARK, DOCUMENTS, unpacked
from foldwise.llm.decontamination import LeakSearch
from foldwise.llm.jaccard_join import JaccardJoin
from foldwise.llm.mixing import assign_cyclic_weights, mix_sources
from foldwise.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, toxicity_model
from foldwise.llm.sharding import assign_interleaved_shards, write_shards
from foldwise.session import session_builder
from foldwise.sources.tables import read_table
from foldwise.storage import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the input directory's labelled documents."""
    scored_df = toxicity_model(spark, sf_dir).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return unpacked(scored_df.filter(F.col("score") < TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Rows with no words or no id are all kept."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table. Null and empty texts are kept."""
    return LeakSearch().clean(docs, read_table(spark, sf_dir, BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match cyclic source weights of 1, 2, 3. Rows with no words are dropped."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and ``slot``, preserving the overall mixture per shard."""
    return assign_interleaved_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(
        run_pipeline(session_builder("foldwise corpus").getOrCreate(), options.input),
        options.output,
    )
