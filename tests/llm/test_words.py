"""Test that hashes match if and only if the underlying words, stems or shingles match."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import words
from foldwise.llm.words import Words, chunk_texts, shingles

TEXT_STRATEGY = (
    st.none() | st.text("aAbé\x00\xa0 \n", max_size=60) | st.text("ab", max_size=30)
)


def assert_one_to_one(hashed, unhashed: list[list]) -> None:
    assert hashed.lengths.tolist() == list(map(len, unhashed))
    values = [value for row in unhashed for value in row]
    assert (
        len(set(zip(hashed.values.tolist(), values)))
        == len(set(values))
        == len(set(hashed.values.tolist()))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_hashes_map_one_to_one_to_text(texts):
    tokenised = Words.between_blanks(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert_one_to_one(tokenised.hashes(), expected_words)
    assert_one_to_one(
        tokenised.stems(3),
        [[word[:3] for word in row if len(word) >= 3] for row in expected_words],
    )
    trigrams = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in expected_words
    ]
    assert_one_to_one(shingles(tokenised.hashes(), 3, whole_if_short=True), trigrams)
    assert tokenised.hashes().distinct().lengths.tolist() == [
        len(set(row)) for row in expected_words
    ]


def test_ignores_unicode_case_and_punctuation():
    first, second = Words.alphanumeric(
        pa.array(["«ÉTÉ», naïve\xa0—ПРИВЕТ_42!", "été naïve привет 42"])
    ).hashes()
    assert first.tolist() == second.tolist() and len(first) == 4


def test_chunks_cover_batch_and_split_after_oversized_text(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 10)
    assert list(chunk_texts(pa.array(["abc", None, "x" * 50, "abc", ""]))) == [
        slice(0, 3),
        slice(3, 5),
    ]
