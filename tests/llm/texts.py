"""Helpers for building small test corpora. All text is synthetic, including insults and malformed bytes."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.storage import create_inline_table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Names that collide with the operators' intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = "row key bits word hashed digest size offset total _slice _salt count label document stratum a.b `q`".split()


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = "x" + words(rng, 1)[0]
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return create_inline_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create 14 rows covering nulls in each base column, blank and huge texts, duplicate rows and IDs, and extra columns."""
    rng = random.Random(0)
    normal_text = generate_text(rng, 40)
    long_text = generate_text(rng, 400_000)
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\n\x0b\x0c\r", "en", ""),
        (4, "12 + 3", None, "a"),
        (5, long_text, "en", "b"),
        (6, "z" * 300_000, "en", None),
        *[(7, normal_text, "en", "a")] * 2,
        (-(2**63), normal_text, "en", "é"),
        (2**63 - 1, "Ünïcödé \x00 文字 🙂", "fr", "b"),
        (8, "short", "fr", "b"),
        (8, "a longer text under the same id", "fr", "b"),
        (None, normal_text, "en", "a"),
        (9, "broken", "en", "a"),
    ]
    df = create_inline_table(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    text_with_invalid_utf8 = F.expr(
        "if(doc_id = 9, cast(x'6e6f7420ff757466c3' AS string), text)"
    )
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": F.create_map(F.lit("k"), F.lit(1))
    }
    return df.withColumns({"text": text_with_invalid_utf8} | extra_columns).repartition(
        3, "doc_id"
    )


def preserves_extra_columns(df: DataFrame) -> bool:
    first_row = df.drop("text").first()
    return all(
        first_row[name] == name for name in CONFLICTING_COLUMN_NAMES
    ) and first_row.tags == {"k": 1}
