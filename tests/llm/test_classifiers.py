"""Toxicity, quality and language classifier tests: exact components against brute force, models on held-out data."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from foldwise.llm.block_max import BlockMaxIndex, SparseVectors
from foldwise.llm.byte_network import ByteCNN
from foldwise.llm.corpus import sample_examples
from foldwise.llm.language import fit_language_model
from foldwise.llm.quality import fit_quality, with_signals
from foldwise.llm.toxicity import fit_toxicity
from foldwise.storage import checkpoint_dataframe, create_inline_table
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.texts import (
    SYLLABLES,
    documents,
    replace_random_words,
    preserves_extra_columns,
    generate_text,
    words,
)

# Synthetic toxic words, and the syllables of three synthetic languages.
TOXIC_WORDS = ["qwixl", "xyloq", "wrexy", "jynxw"]
LANGUAGES = {
    "aa": SYLLABLES[:40],
    "bb": SYLLABLES[25:],
    "cc": ["жа", "ло", "ми", "é", "ka"],
}


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(len(dense), *dense.nonzero(), dense[dense > 0])


@pytest.mark.parametrize(("k", "block_size"), [(1, 8), (5, 8), (20, 4), (900, 64)])
def test_block_max_search_is_exact_and_skips_blocks(monkeypatch, k, block_size):
    rng = np.random.default_rng(0)
    dense = rng.random((700, 60)) * (rng.random((700, 60)) < 0.06)
    dense[50:90] = dense[0]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    index = BlockMaxIndex(to_sparse_vectors(dense[:400]), 60, block_size)
    visits = []
    score = BlockMaxIndex._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda queries, blocks: visits.extend(blocks) or score(index, queries, blocks),
    )
    query_ids, neighbour_ids, similarity = index.nearest(to_sparse_vectors(dense), k)
    cosines = dense @ dense[:400].T
    top_k = -np.sort(-cosines)[:, :k]
    assert_allclose(similarity, top_k[top_k > 0], atol=1e-9)
    assert_allclose(similarity, cosines[query_ids, neighbour_ids], atol=1e-9)
    assert len(set(zip(query_ids, neighbour_ids))) == len(query_ids)
    assert k > 5 or len(visits) < 0.3 * 700 * 400 / block_size


def test_sampled_examples_are_bounded_distinct_and_independent_of_partitioning(
    spark, chance
):
    docs = documents(
        spark, [None, *["copy"] * 50, *(generate_text(chance, 5) for _ in range(150))]
    )
    labels = docs.selectExpr("doc_id", "doc_id > 190 AS label")
    sample = sample_examples(docs, labels.union(labels), 30, balanced=True)
    result = to_pandas(sample)
    assert len(result) == result["text"].nunique() == 30 and result["label"].sum() >= 8
    assert_same_rows(
        sample, sample_examples(docs.repartition(5), labels, 30, balanced=True)
    )


@pytest.fixture
def insulting(spark, chance):
    """A corpus in which every fifth document contains toxic words."""
    texts = [
        words(chance, chance.randint(20, 120))
        + chance.choices(TOXIC_WORDS, k=3 * (n % 5 == 0))
        for n in range(500)
    ]
    return documents(
        spark, (" ".join(chance.sample(text, len(text))) for text in texts)
    )


def test_detects_toxic_texts_and_returns_evidence(insulting, awkward, nothing):
    labels = insulting.where("doc_id < 350").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS toxic"
    )
    model = fit_toxicity(insulting, labels)
    result = to_pandas(model.score(insulting.where("doc_id >= 350")))
    is_toxic = result["doc_id"] % 5 == 0
    assert (result["score"] >= 0.5).equals(is_toxic) and (
        (result["score"] - is_toxic) ** 2
    ).mean() < 0.01
    for evidence in result["evidence"][is_toxic]:
        assert all(example["toxic"] and example["doc_id"] < 350 for example in evidence)
        assert (
            np.diff([example["similarity"] for example in evidence]) <= 0
        ).all() and len(evidence) == 15

    scored = model.score(awkward.withColumn("score", F.lit("replaced")))
    edge_cases = to_pandas(scored.select("doc_id", "score", "evidence")).set_index(
        "doc_id"
    )
    assert (
        len(edge_cases) == 14
        and edge_cases["score"].between(0, 0.1).all()
        and preserves_extra_columns(scored)
    )
    assert len(edge_cases["evidence"][1]) == 0 and model.score(nothing).collect() == []


def test_detects_toxic_words_at_end_of_long_text(spark, chance, insulting):
    model = fit_toxicity(
        insulting, insulting.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    text = generate_text(chance, 5000) + " QWIXL! Xyloq, wrexy jynxw." * 30
    assert model.score(documents(spark, [text])).first().score > 0.5


def test_repeating_a_text_does_not_change_its_toxicity(spark, chance, insulting):
    model = fit_toxicity(
        insulting, insulting.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    toxic = " ".join([*words(chance, 97), *TOXIC_WORDS[:3]])
    clean = generate_text(chance, 100)
    texts = [
        " ".join([text] * (length // 100))
        for text in (toxic, clean)
        for length in (100, 20_000, 200_000)
    ]
    scores = to_pandas(
        model.score(documents(spark, texts)).select("doc_id", "score"), "doc_id"
    )["score"]
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.1).all()
    assert_allclose(scores[:3], scores[0])


def test_toxic_near_duplicates_do_not_cause_false_positives(spark, chance, insulting):
    clean = generate_text(chance, 200)
    near_duplicates = documents(
        spark, (f"{replace_random_words(chance, clean, 2)} qwixl" for _ in range(60))
    )
    docs = insulting.union(near_duplicates.selectExpr("1000 + 5 * doc_id", "text"))
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    )
    assert model.score(documents(spark, [clean])).first().score < 0.1


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, 1), (4, None), (5, 7), (7, 0), (7, 0), (7, 1)]]
)
def test_toxicity_is_low_without_toxic_examples(spark, awkward, labels):
    model = fit_toxicity(
        awkward, create_inline_table(spark, labels, "doc_id bigint, toxic int")
    )
    [[score]] = model.score(awkward).select("score").distinct().collect()
    assert 0 <= score < 0.1


@pytest.mark.parametrize("good_tenths", [5, 8])
def test_quality_and_its_prior_are_learned_without_negative_labels(
    spark, chance, good_tenths
):
    # Synthetic texts, deliberately corrupted for the test.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(sorted(text.split()[:4] * 20)),
    ]
    texts = [generate_text(chance, chance.randint(30, 200)) for _ in range(4500)]
    texts = [
        text if i % 10 < good_tenths else chance.choice(corruptions)(text)
        for i, text in enumerate(texts)
    ]
    df = checkpoint_dataframe(
        with_signals(documents(spark, texts)).withColumn(
            "good", F.col("doc_id") % 10 < good_tenths
        )
    )
    model = fit_quality(
        df.where("good AND doc_id < 2000"), df.where("doc_id BETWEEN 2000 AND 3999")
    )
    result = to_pandas(model.score(df.where("doc_id >= 4000")))
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.05)
    assert ((result["score"] >= 0.3) == result["good"]).mean() > 0.98


def test_quality_model_learns_from_corrupted_rows_beyond_trusted_sample_cutoff(
    spark, chance
):
    # Synthetic texts, deliberately corrupted for the test. The corrupted ones sort last in hash order.
    texts = [generate_text(chance, 80) for _ in range(500)] + [
        generate_text(chance, 80).replace(" ", " | ") for _ in range(100)
    ]
    df = checkpoint_dataframe(
        with_signals(documents(spark, texts)).withColumn("text_hash", F.col("doc_id"))
    )
    model = fit_quality(df.where("doc_id < 500"), df, max_rows=400)
    result = to_pandas(model.score(df))
    assert (result["score"] >= 0.3).equals(result["doc_id"] < 500)


def test_quality_model_handles_edge_cases(awkward, nothing):
    df = checkpoint_dataframe(with_signals(awkward))
    scored = fit_quality(df.where("doc_id = 7"), df).score(df)
    scores = to_pandas(scored.select("doc_id", "score")).set_index("doc_id")["score"]
    assert (
        len(scores) == 14
        and scores.between(0, 1).all()
        and (scores[[1, 2, 3]] == 0).all()
    )
    assert preserves_extra_columns(scored)
    untrained_model = fit_quality(with_signals(nothing), df)
    assert {
        row.score for row in untrained_model.score(df).select("score").collect()
    } == {0.0, 0.5}
    assert untrained_model.score(with_signals(nothing)).collect() == []


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(3, (1, 3), 2, seed=0)
    for name in ("embedding", "kernel", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(float))
    windows = rng.integers(0, 9, (6, 12), np.uint8)
    classes = rng.integers(0, 3, 6)

    def loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (gradient != 0)
        base_loss = loss()
        parameter += perturbation
        assert (
            loss() - base_loss
            == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
            and gradient.any()
        )
        parameter -= perturbation


def test_predicts_language_of_held_out_and_edge_case_texts(
    spark, chance, awkward, nothing
):
    labels = chance.choices(list(LANGUAGES), [10, 3, 1], k=400)
    rows = [
        (n, generate_text(chance, chance.randint(15, 80), LANGUAGES[lang]), lang)
        for n, lang in enumerate(labels)
    ]
    docs = create_inline_table(spark, rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 300"))
    result = to_pandas(model.predict(docs.where("doc_id >= 300")))
    assert (result["lang_pred"] == result["lang"]).mean() > 0.98 and result[
        "score"
    ].between(0, 1).all()

    mixed_text = f"{generate_text(chance, 3000, LANGUAGES['aa'])} {generate_text(chance, 6000, LANGUAGES['bb'])}"
    mixed_prediction = model.predict(documents(spark, [mixed_text])).first()
    assert (
        mixed_prediction.lang_pred == "bb"
        and mixed_prediction.score == pytest.approx(2 / 3, abs=0.05)
    )

    predicted = model.predict(awkward)
    assert dict(
        predicted.where("lang_pred = 'und'").select("doc_id", "score").collect()
    ) == {1: 0, 2: 0, 3: 0, 4: 0}
    assert (
        predicted.count() == 14
        and preserves_extra_columns(predicted)
        and model.predict(nothing).collect() == []
    )


@pytest.mark.parametrize(
    ("known", "expected"), [("false", {"und"}), ("lang = 'fr'", {"und", "fr"})]
)
def test_predicts_language_with_little_or_no_training_data(awkward, known, expected):
    assert (
        set(
            to_pandas(
                fit_language_model(awkward.where(known))
                .predict(awkward)
                .select("lang_pred")
            )["lang_pred"]
        )
        == expected
    )
