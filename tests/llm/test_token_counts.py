"""Test that document lengths are recovered from flat token files regardless of block boundaries."""

import numpy as np
import pytest

from foldwise.llm.token_counts import count_tokens, list_token_files

SEPARATOR_TOKEN_ID = 0x0101
DOCUMENT_LENGTHS_BY_FILE = {
    "first.bin": [3, 0, 0, 500, 1, 6],
    "with space%20.bin": [0, 7],
    "open.bin": [2, 40],
    "empty.bin": [],
}


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10_000)]
)
def test_round_trip(spark, tmp_path, dtype, block_tokens):
    expected = []
    for name, lengths in DOCUMENT_LENGTHS_BY_FILE.items():
        # The separator's byte sequence also appears across the boundary between adjacent tokens.
        tokens = [
            token
            for length in lengths
            for token in [*np.resize([0x0100, 0x0001], length), SEPARATOR_TOKEN_ID]
        ]
        np.array(tokens[:-1] if name == "open.bin" else tokens, dtype).tofile(
            tmp_path / name
        )
        offsets = np.cumsum([0, *(length + 1 for length in lengths)])
        expected += [
            (name[:4], index, offsets[index], length, length != 40)
            for index, length in enumerate(lengths)
        ]
    files = list_token_files(spark, str(tmp_path))
    files = (
        files.union(files)
        .union(files.selectExpr("null", "null"))
        .selectExpr("*", "1 AS first")
    )
    actual = count_tokens(files, SEPARATOR_TOKEN_ID, dtype, block_tokens).collect()
    assert sorted(
        (file.rpartition("/")[2][:4], *fields) for file, *fields in actual
    ) == sorted(expected)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        count_tokens(
            list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )


def test_rejects_token_width_mismatch(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="whole tokens"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID)
    with pytest.raises(ValueError, match="separator"):
        count_tokens(list_token_files(spark, str(tmp_path)), 70_000)
