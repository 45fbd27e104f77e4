"""Test the corpus queries and pipeline on full tables with production settings."""

import re
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foldwise.llm import queries, sql
from foldwise.storage import checkpoint_dataframe
from tests.helpers import assert_same_rows, to_pandas, run_sql
from tests.llm.texts import preserves_extra_columns

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def corpus(medium):
    """Return documents joined with their labels, flagging those that contain a benchmark item after normalisation."""
    docs, labels, benchmark = (
        pd.read_parquet(f"{medium}/{name}.parquet") for name in TABLES
    )
    normalised = [
        table["text"].map(lambda text: " ".join(re.findall(r"\w+", text.lower())))
        for table in (docs, benchmark)
    ]
    docs["leaks"] = normalised[0].map(
        lambda text: any(item in text for item in normalised[1])
    )
    docs["crc"] = docs["doc_id"].map(lambda doc_id: zlib.crc32(str(doc_id).encode()))
    return docs.merge(labels, how="left").sort_values("doc_id", ignore_index=True)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
    ],
)
def test_query_matches_reference_sql(spark, medium, query, statement):
    assert_same_rows(query(spark, medium), run_sql(statement, medium))


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium, corpus, tmp_path, query, label, threshold
):
    actual = to_pandas(query(spark, medium), "doc_id")
    assert (
        actual["held_out"].equals(corpus["crc"] % 5 == 0)
        and actual["score"].between(0, 1).all()
    )
    assert (actual["predicted"] == (actual["score"] >= threshold)).all()
    assert (actual["predicted"] == corpus[label])[
        actual["held_out"] & corpus[label].notna()
    ].mean() > 0.95

    flipped = corpus[["doc_id", "quality", "toxic"]].copy()
    flipped.loc[actual["held_out"], label] = 1 - flipped[label]
    flipped.dropna().to_parquet(tmp_path / "labels.parquet")
    corpus.assign(lang="", source="").to_parquet(tmp_path / "documents.parquet")
    assert to_pandas(query(spark, str(tmp_path)), "doc_id")[
        "score"
    ].tolist() == pytest.approx(actual["score"].tolist())


def test_language_detection_held_out_accuracy(spark, medium, corpus):
    actual = to_pandas(queries.document_languages(spark, medium), "doc_id")
    assert actual["held_out"].equals(corpus["crc"] % 4 == 2)
    assert (actual["lang_pred"] == corpus["lang"])[actual["held_out"]].mean() > 0.98


def test_detects_benchmark_contamination(spark, medium, corpus):
    assert to_pandas(queries.benchmark_leaks(spark, medium), "doc_id")[
        "contaminated"
    ].equals(corpus["leaks"])


def test_removes_boilerplate_and_keeps_most_unique_lines(spark, medium, corpus):
    def count_docs_per_line(docs: pd.DataFrame) -> pd.Series:
        return (
            docs["text"]
            .map(lambda text: list(set(text.split("\n")) - {""}))
            .explode()
            .value_counts()
        )

    before = count_docs_per_line(corpus)
    after = count_docs_per_line(to_pandas(queries.boilerplate_removal(spark, medium)))
    assert (
        after.max() < 3 < before.max()
        and before.index[before == 1].isin(after.index).mean() > 0.98
    )


def test_shards_are_balanced_with_correct_metadata(spark, medium, corpus):
    actual = to_pandas(queries.document_shards(spark, medium), "doc_id")
    encoded = corpus["text"].str.encode("utf-8")
    assert actual["size"].equals(encoded.map(len) + 8) and actual["text_crc32"].equals(
        encoded.map(zlib.crc32)
    )
    assert set(actual["shard"].value_counts()) == {41, 42} and set(actual["law"]) == {
        "rows"
    }


def test_source_mix_meets_weighted_targets(spark, medium, corpus):
    actual = to_pandas(queries.source_mix(spark, medium), "doc_id")
    sources = actual.groupby("source").agg({"taken": "sum", "target": "first"})
    assert actual["size"].equals(corpus["text"].str.count(r"[^\x20\x09-\x0D]+"))
    assert sources["target"].tolist() == pytest.approx(
        [(n % 3 + 1) * actual["size"].sum() / 39 for n in range(20)]
    )
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.01
    )


@pytest.mark.parametrize(
    "query", [queries.boilerplate_removal, queries.source_mix, queries.exact_duplicates]
)
def test_query_plans_avoid_python_udfs_and_cross_joins(spark, tiny, monkeypatch, query):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    checkpoint_dataframe(query(spark, tiny))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_pipeline_retains_expected_documents_at_each_stage(
    spark, medium, corpus, monkeypatch, tmp_path
):
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    shards = to_pandas(corpus_pipeline.run_pipeline(spark, medium))
    non_toxic, deduplicated, decontaminated, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(stage) == list(corpus)[:5]
        for stage in (non_toxic, deduplicated, decontaminated, mixed)
    )
    retention_rate = (
        corpus["doc_id"].isin(non_toxic["doc_id"]).groupby(corpus["toxic"]).mean()
    )
    assert retention_rate[0] > 0.99 and retention_rate[1] < 0.4

    (tmp_path / "documents.parquet").symlink_to(tmp_path / "toxicity")
    assert set(deduplicated["doc_id"]) == set(
        run_sql(sql.NEAR_DUPLICATES_SQL, str(tmp_path))["component_id"].to_pylist()
    )
    assert set(decontaminated["doc_id"]) == set(deduplicated["doc_id"]) - set(
        corpus["doc_id"][corpus["leaks"]]
    )
    assert (
        set(mixed["doc_id"]) < set(decontaminated["doc_id"])
        and 1 < mixed["doc_id"].value_counts().max() <= 3
    )
    assert (
        sorted(shards["doc_id"]) == sorted(mixed["doc_id"])
        and shards["shard"].nunique() == 24
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_case_rows(spark, tiny, awkward, stage):
    docs = awkward.selectExpr(
        "*", "'mine' AS score", "'mine' AS evidence", "'mine' AS leaks"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, tiny)
    assert result.drop(
        "shard", "slot"
    ).dtypes == docs.dtypes and preserves_extra_columns(checkpoint_dataframe(result))


def test_pipeline_handles_empty_tables(spark, tiny, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{tiny}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
