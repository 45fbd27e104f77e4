"""Test the Jaccard join against a brute-force comparison, using regions small enough to cover every code path."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from foldwise.llm.components import connected_components
from foldwise.llm.jaccard_join import JaccardJoin
from foldwise.llm.neighbourhoods import build_neighbourhoods, profile_shingle_sets
from foldwise.llm.voronoi import RegionSizes, VoronoiJoin, assign_voronoi_cells
from foldwise.storage import ship_library, create_inline_table
from tests.llm.texts import (
    documents,
    replace_random_words,
    preserves_extra_columns,
    generate_text,
)

TINY_REGION_SIZES = RegionSizes(
    leaf_members=8, pivots=4, block_members=16, block_values=600
)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and b
    )
    return {(i, j): similarity for i, j, similarity in pairs if similarity >= threshold}


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


@pytest.fixture(scope="module")
def texts():
    """Build a near-duplicate cluster, an edit chain, texts sharing a passage, duplicates and a pair at the threshold."""
    rng = random.Random(3)
    base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 60)]
    exact = generate_text(rng, 8)
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    texts = [
        *(replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(150)),
        *chain,
        *(f"{passage} {generate_text(rng, rng.randint(3, 30))}" for _ in range(60)),
        *(generate_text(rng, rng.randint(1, 50)) for _ in range(60)),
        *[
            exact,
            exact.upper(),
            exact.rpartition(" ")[0],
            "a b",
            "A\nb",
            "a b c",
            "É",
            "é",
            None,
            "",
            " ",
        ],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(sizes=TINY_REGION_SIZES), JaccardJoin(threshold=0.4)],
)
def test_components_match_brute_force(spark, texts, join):
    sets = list(map(shingle_set, texts))
    expected = zip(
        range(len(sets)),
        map(len, sets),
        label_connected_components(
            len(sets), brute_force_similar_pairs(sets, join.threshold)
        ),
    )
    assert sorted(join.components(documents(spark, texts)).collect()) == list(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    sets = list(map(shingle_set, texts))
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, membership_df = JaccardJoin(sizes=TINY_REGION_SIZES).pairs(
        documents(spark, texts)
    )
    expected = [
        (i, j, similarity)
        for (i, j), similarity in brute_force_similar_pairs(sets, 0.75).items()
        if representatives[i] == i and representatives[j] == j
    ]
    assert sorted(pairs_df.collect()) == expected and 0.75 in [
        similarity for *_, similarity in expected
    ]
    assert [
        row.representative for row in sorted(membership_df.collect())
    ] == representatives


def test_prunes_shared_passage_candidates_just_below_threshold(spark, chance):
    """The passage has 84 shingles, so two texts match if their suffixes total at most 28 words."""
    passage = generate_text(chance, 88)
    suffix_lengths = [*[12] * 40, 16, *(17 + i % 12 for i in range(120))]
    texts = [
        " ".join([passage, *(f"own{doc_id}x{i}" for i in range(count))])
        for doc_id, count in enumerate(suffix_lengths)
    ]
    # An excerpt also qualifies as a neighbourhood host, but is far too short to match a full text.
    texts.append(" ".join(passage.split()[:10]))
    matched_ids = {
        doc_id
        for pair in brute_force_similar_pairs(list(map(shingle_set, texts)), 0.75)
        for doc_id in pair
    }
    docs = documents(spark, texts)
    profiles = profile_shingle_sets(docs, 5)
    candidate_ids = {
        row.doc_id
        for row in build_neighbourhoods(
            docs, profiles, profiles, Fraction(3, 4), 5
        ).collect()
    }
    assert candidate_ids - {len(suffix_lengths)} == matched_ids == set(range(41))


def test_nearby_points_are_paired_in_exactly_one_cell():
    points = np.random.default_rng(0).random((600, 2))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    point_ids, cell_ids, is_replica = assign_voronoi_cells(distances[:, :12], 0.08)
    left, right = np.nonzero(
        (cell_ids[:, None] == cell_ids) & ~(is_replica[:, None] & is_replica)
    )
    pair_counts = np.bincount(point_ids[left] * 600 + point_ids[right]).reshape(
        600, 600
    )
    assert (pair_counts[distances <= 0.08] == 1).all() and pair_counts.mean() < 0.7


@pytest.mark.parametrize("every_link", [True, False])
def test_multilevel_pivot_partitioning_matches_brute_force(
    spark, monkeypatch, every_link
):
    """Sliding-window sets produce similar pairs across every possible pivot boundary."""
    starts = np.cumsum(
        np.random.default_rng(0).choice([1, 2, 3, 12], 160, p=[0.5, 0.3, 0.17, 0.03])
    )
    sets = [np.arange(start, start + 80, dtype=np.uint64) for start in starts]
    sets_df = create_inline_table(
        spark,
        [(doc_id, values.tobytes()) for doc_id, values in enumerate(sets)],
        "doc_id bigint, set binary",
    )
    members_df = sets_df.selectExpr(
        "0L AS region", "doc_id", "80L AS size", "0L AS marks", "0D AS oddness"
    )
    split_calls = []
    original_split = VoronoiJoin._split
    monkeypatch.setattr(
        VoronoiJoin,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    ship_library(spark)
    join = VoronoiJoin(
        Fraction(4, 5),
        every_link,
        RegionSizes(leaf_members=30, pivots=8, block_members=25),
    )
    actual = join.links(members_df, sets_df).collect()
    expected = brute_force_similar_pairs([frozenset(values) for values in sets], 0.8)
    assert len(split_calls) > 1
    if every_link:
        assert sorted(actual) == [
            (*pair, similarity) for pair, similarity in expected.items()
        ]
    assert label_connected_components(
        160, [row[:2] for row in actual]
    ) == label_connected_components(160, expected)


def test_connected_components_of_path_and_star_graphs(spark, chance):
    path = chance.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, node) for node in range(50, 99)), (45, 45)]
    actual = connected_components(
        create_inline_table(spark, edges, "a bigint, b bigint")
    )
    assert sorted(actual.collect()) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 50) for node in range(51, 100)),
    ]


def test_handles_edge_case_and_empty_inputs(awkward, nothing):
    actual = JaccardJoin().components(awkward).collect()
    assert len(actual) == 12
    assert {
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (6, 1, 6),
        (7, 36, -(2**63)),
        (8, 3, 8),
        (None, 36, None),
    } < set(actual)
    deduplicated_df = JaccardJoin().deduplicate(awkward)
    assert (
        deduplicated_df.count() == 11
        and deduplicated_df.filter("doc_id = 7").isEmpty()
        and preserves_extra_columns(deduplicated_df)
    )
    assert JaccardJoin().components(nothing).collect() == []
