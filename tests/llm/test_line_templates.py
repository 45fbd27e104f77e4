"""Test the template tree against hand-computed results and a pure-Python reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pytest

from foldwise.llm.line_templates import TemplateTree
from tests.llm.texts import documents, preserves_extra_columns, generate_text


def find_recurring_lines(texts: list[str], tree: TemplateTree) -> set[tuple[int, int]]:
    by_pattern = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if pattern := tuple(
                "<*>" if re.search("[0-9@]", token) else token for token in line.split()
            ):
                by_pattern[pattern].append((doc_id, line_no))

    def get_token_keys(pattern: tuple) -> list[tuple]:
        return [
            (len(pattern), pattern[: tree.depth], pos, pattern[pos])
            for pos in range(tree.depth, len(pattern))
        ]

    support = Counter()
    by_template = defaultdict(list)
    for pattern, locations in by_pattern.items():
        support.update(dict.fromkeys(get_token_keys(pattern), len(dict(locations))))
    for pattern, locations in by_pattern.items():
        ranked = sorted((support[key] for key in get_token_keys(pattern)), reverse=True)
        baseline_support = (
            ranked[math.ceil(len(ranked) * tree.similarity) - 1] if ranked else 0
        )
        suffix = (
            key[-1] if 2 * support[key] >= baseline_support else "<*>"
            for key in get_token_keys(pattern)
        )
        by_template[(*pattern[: tree.depth], *suffix)] += locations
    recurring = (
        sorted(locations)
        for locations in by_template.values()
        if len(dict(locations)) >= tree.min_documents
    )
    duplicates = {
        location
        for locations in by_template.values()
        for location in locations
        if location[0] > min(locations)[0]
    }
    return duplicates | {
        location for locations in recurring for location in locations[tree.keep_first :]
    }


def test_detects_templates_with_variable_fields(spark):
    # The names and addresses are synthetic test data.
    texts = [
        "Posted by Ada in the open forum\nCats purr.\n\nPage 1 of 9",
        "Dogs bark.\nPosted  by Bo in the open forum\r\nPage 22 of 30",
        "Posted by Cy in the open forum\nPage 3 of 4",
        "Posted by mistake and never read again\nMail a@b.example\nEcho\nEcho\nEcho",
    ]
    docs = documents(spark, texts)
    templates = sorted(TemplateTree().templates(docs).collect())
    assert templates == [("Page <*> of <*>", 3), ("Posted by <*> in the open forum", 3)]
    expected = [
        (0, "Cats purr.\n", [0, 3]),
        (1, "Dogs bark.", [1, 2]),
        (2, "", [0, 1]),
        (3, texts[3], []),
    ]
    assert sorted(TemplateTree().clean(docs).collect()) == expected


def test_line_shared_by_two_documents_is_kept_only_in_first(spark, chance):
    passage = generate_text(chance, 60)
    texts = [
        f"Cats purr.\n{passage}\nSo it goes.\n{passage}",
        f"{passage}\nDogs bark.\nSo it goes.",
    ]
    cleaned_df = TemplateTree().clean(documents(spark, texts))
    assert sorted(cleaned_df.collect()) == [
        (0, texts[0], []),
        (1, "Dogs bark.", [0, 2]),
    ]


@pytest.mark.parametrize(
    "tree",
    [
        TemplateTree(),
        TemplateTree(depth=1, similarity=0.5, min_documents=2, keep_first=True),
    ],
)
def test_clean_matches_reference_implementation(spark, chance, tree):
    tokens = ["a", "b", "v7", "", *"cdefghijklmnopq"]
    weights = [30, 10, 3, 2, *[1] * 15]
    lines = [
        " ".join(chance.choices(tokens, weights, k=chance.randint(0, 9)))
        for _ in range(900)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, 900, 6)]
    expected_dropped = find_recurring_lines(texts, tree)
    assert 100 < len(expected_dropped) < 750
    for doc_id, text, dropped_lines in tree.clean(documents(spark, texts)).collect():
        assert dropped_lines == sorted(
            line_no for other_id, line_no in expected_dropped if other_id == doc_id
        )
        assert text == "\n".join(
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in dropped_lines
        )


def test_handles_edge_case_and_empty_inputs(awkward, nothing):
    cleaned_df = TemplateTree().clean(awkward)
    actual = cleaned_df.selectExpr(
        "doc_id", "length(text) AS length", "size(dropped_lines) AS dropped"
    ).collect()
    assert (
        len(actual) == 14
        and preserves_extra_columns(cleaned_df)
        and {(1, None, 0), (3, 6, 0), (6, 300_000, 0)} < set(actual)
    )
    assert Counter(row.doc_id for row in actual if row.dropped) == {
        7: 2,
        None: 1,
        -(2**63): 1,
    }
    assert TemplateTree().clean(nothing).collect() == []
