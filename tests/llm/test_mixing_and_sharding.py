"""Test block apportionment against the sequential Sainte-Lague method, plus mixing and sharding invariants."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwise.llm import corpus
from foldwise.llm.mixing import assign_cyclic_weights, mix_sources
from foldwise.llm.sharding import assign_interleaved_shards, write_shards
from foldwise.storage import create_inline_table
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.texts import preserves_extra_columns

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture
def docs(spark, chance):
    """Build a skewed corpus where one source has most rows and another is far too small for its weight."""
    sources = ["big"] * 600 + ["mid"] * 250 + [None] * 140 + ["tiny"] * 13
    rows = [
        (doc_id, "word " * chance.randint(0, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    return create_inline_table(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = create_inline_table(
        spark,
        [[name] for name in (None, "é", "b", "", "B", "a10", "a2", "b")],
        "source string",
    )
    expected = {"": 1, "B": 2, "a10": 3, "a2": 1, "b": 2, "é": 3, None: 1}
    assert dict(assign_cyclic_weights(sources, (1, 2, 3)).collect()) == expected


def test_blocks_are_allocated_by_highest_quotient_with_exact_word_counts(spark, docs):
    weights = create_inline_table(
        spark, [("big", 1), ("mid", 2.1), ("tiny", 3), (None, 1.3)], WEIGHTS_SCHEMA
    )
    mixture = mix_sources(docs, weights, shards=5, block_tokens=50)
    shares = to_pandas(mixture.shares).fillna({"source": "~"})
    sources = shares.groupby("source")[["source_size", "target"]].first()
    total_words = shares["size"].sum()
    limits = 3 * sources["source_size"]
    targets = sources["target"]
    words_per_weight = (total_words - limits["tiny"]) / 4.4
    assert targets.tolist() == pytest.approx(
        [
            words_per_weight,
            2.1 * words_per_weight,
            limits["tiny"],
            1.3 * words_per_weight,
        ]
    )

    num_blocks = round(total_words / 50)
    allocated = Counter()
    quotas = Counter()
    for block_index in range(num_blocks):
        next_source = max(
            (s for s in sources.index if 50 * allocated[s] < limits[s]),
            key=lambda s: targets[s] / (2 * allocated[s] + 1),
        )
        allocated[next_source] += 1
        quotas[block_index * 5 // num_blocks, next_source] += 1
    assert {
        (row.shard, row.source or "~"): row.blocks for row in mixture.quotas.collect()
    } == quotas
    assert shares.groupby("source")["taken"].sum().to_dict() == {
        s: min(50 * allocated[s], limits[s]) for s in allocated
    }
    assert (shares["taken"] <= 3 * shares["size"]).all() and (
        shares["taken"] % shares["size"] > 0
    ).sum() <= 4

    spans = to_pandas(mixture.spans()).merge(shares, on="doc_id")
    assert (
        spans.groupby("doc_id")["n_words"]
        .sum()
        .equals(shares.query("taken > 0").groupby("doc_id")["taken"].sum())
    )
    assert (spans["first_word"] + spans["n_words"] <= spans["size"]).all()
    assert (
        -(-spans.groupby(["shard", "source"])["n_words"].sum() // 50)
    ).to_dict() == quotas

    repeats = (
        to_pandas(mixture.documents())["doc_id"]
        .value_counts()
        .reindex(shares["doc_id"], fill_value=0)
        .to_numpy()
    )
    assert (abs(repeats * shares["size"] - shares["taken"]) <= shares["size"] / 2).all()


def test_small_source_meets_target_in_multibillion_word_mix(spark):
    rows = [(0, "word " * 4850, "big"), (1, "word " * 150, "tiny")]
    docs = create_inline_table(spark, rows, "doc_id bigint, text string, source string")
    targets = {"big": 5 * 10**9 - 150, "tiny": 150}
    mixture = mix_sources(
        docs,
        create_inline_table(spark, targets.items(), WEIGHTS_SCHEMA),
        share=10**6,
        max_repeats=10**7,
    )
    assert dict(mixture.shares.select("source", "taken").collect()) == targets


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    weights = create_inline_table(
        spark, [("big", 1), ("mid", -1), ("tiny", None), ("absent", 5)], WEIGHTS_SCHEMA
    )

    def sample_documents(df, seed: int):
        shares = mix_sources(df, weights, share=0.3, seed=seed).shares
        return shares.where("taken > 0").select("doc_id", "source", "taken")

    baseline = sorted(sample_documents(docs, 0).collect())
    assert (
        baseline
        == sorted(sample_documents(docs.repartition(7), 0).collect())
        != sorted(sample_documents(docs, 1).collect())
    )
    assert {row.source for row in baseline} == {"big"}


def test_mixing_handles_edge_case_and_empty_inputs(awkward, nothing):
    mixture = mix_sources(awkward, assign_cyclic_weights(awkward, (1, 2, 3)))
    shares = to_pandas(mixture.shares)
    by_source = shares.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first"}
    )
    assert (
        len(shares) == 14
        and (
            abs(by_source["taken"] - by_source["target"]) <= mixture.block_tokens
        ).all()
    )
    assert (
        preserves_extra_columns(mixture.documents())
        and mixture.documents().where("doc_id = 7").count() == 6
    )
    for df in (nothing, awkward.where("doc_id BETWEEN 1 AND 3")):
        assert (
            mix_sources(df, assign_cyclic_weights(df, [1])).documents().collect() == []
        )


def test_each_shard_preserves_source_distribution(docs, tmp_path):
    sharded_df = assign_interleaved_shards(docs)
    actual = to_pandas(sharded_df, "shard", "slot").fillna({"source": "~"})
    sizes = actual.groupby("shard").size()
    source_counts = pd.crosstab(actual["shard"], actual["source"])
    assert (
        sorted(actual["doc_id"]) == list(range(1003))
        and len(sizes) == 24
        and sizes.max() - sizes.min() == 1
    )
    assert actual["slot"].equals(actual.groupby("shard").cumcount())
    assert (abs(source_counts - source_counts.sum() / 24) < 2).all(axis=None)
    assert_same_rows(assign_interleaved_shards(docs.repartition(7)), sharded_df)
    assert (
        to_pandas(assign_interleaved_shards(docs, seed=1), "shard", "slot")["doc_id"]
        != actual["doc_id"]
    ).mean() > 0.9

    write_shards(sharded_df, str(tmp_path / "shards"))
    written = pd.concat(
        map(
            pd.read_parquet, sorted((tmp_path / "shards" / "shard=5").glob("*.parquet"))
        )
    )
    assert written["doc_id"].tolist() == actual.query("shard == 5")["doc_id"].tolist()


def test_single_row_sources_are_balanced_across_shards(spark):
    df = spark.range(2400).selectExpr("id", "if(id < 1200, id, -1) AS source")
    assert (
        to_pandas(assign_interleaved_shards(df, 4).where("id < 1200"))["shard"]
        .value_counts()
        .between(250, 350)
        .all()
    )


def test_hot_key_is_split_across_tasks_without_changing_assignments(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "if(id < 300, 'same', string(id)) AS text", "'web' AS source", "map(1, 2) AS m"
    )
    expected = to_pandas(assign_interleaved_shards(df).drop("m"), "shard", "slot")
    monkeypatch.setattr(corpus, "COPIES_PER_TASK", 7)
    actual = to_pandas(
        assign_interleaved_shards(df)
        .drop("m")
        .withColumn("task", F.spark_partition_id()),
        "shard",
        "slot",
    )
    assert actual.drop(columns="task").equals(expected)
    assert actual.query("text == 'same'")["task"].value_counts().max() < 150


def test_sharding_handles_edge_case_and_empty_inputs(awkward, nothing):
    sharded_df = assign_interleaved_shards(
        awkward.withColumn("SHARD", F.lit("replaced"))
    )
    actual = to_pandas(sharded_df.select("shard", "slot"))
    assert (
        len(actual) == actual["shard"].nunique() == 14
        and (actual["slot"] == 0).all()
        and preserves_extra_columns(sharded_df)
    )
    assert assign_interleaved_shards(nothing).collect() == []
