"""Language identification with a byte-level convolutional network.

Each text is split into fixed-size byte windows, which tasks classify in batches. The window probabilities
are averaged, weighted by the number of bytes in each, so the whole text contributes to the prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.draws import uniform_draw
from foldwise.llm.arrays import Ragged, to_struct_array, expand_ranges
from foldwise.llm.byte_network import PADDING, ByteCNN
from foldwise.llm.corpus import sample_examples
from foldwise.llm.words import apply_text_udf

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_WINDOWS_IN_MEMORY = 8192


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Extract ``length`` bytes from each start offset, padding positions at or beyond its stop offset."""
    positions = starts[:, None] + np.arange(length)
    return np.where(
        positions < stops[:, None], data.take(positions, mode="clip"), PADDING
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteCNN

    def _classify(self, texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.from_binary(texts)
        window_counts = -(-text_bytes.lengths // WINDOW_BYTES)
        row_indices = np.repeat(np.arange(len(text_bytes)), window_counts)
        starts = text_bytes.offsets[row_indices] + WINDOW_BYTES * expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        stops = text_bytes.offsets[row_indices + 1]
        weighted_probs = np.zeros((len(text_bytes), len(self.languages)))
        for batch_start in range(0, len(row_indices), MAX_WINDOWS_IN_MEMORY):
            batch = slice(batch_start, batch_start + MAX_WINDOWS_IN_MEMORY)
            windows = _extract_windows(
                text_bytes.values,
                starts[batch],
                stops[batch],
                WINDOW_BYTES + self.network.reach - 1,
            )
            byte_counts = np.minimum(stops[batch] - starts[batch], WINDOW_BYTES)
            np.add.at(
                weighted_probs,
                row_indices[batch],
                self.network.probabilities(windows) * byte_counts[:, None],
            )
        score = np.minimum(
            weighted_probs.max(axis=1) / np.maximum(text_bytes.lengths, 1), 1.0
        )
        return to_struct_array(
            lang=pa.array(self.languages).take(weighted_probs.argmax(axis=1)),
            score=score,
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of ``text`` as ``lang_pred``, and its mean probability as ``score``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model had no
        training data. Ties go to the first language in sort order. Every row is classified independently.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        prediction = apply_text_udf(
            docs.sparkSession, self._classify, "struct<lang string, score double>"
        )
        has_letter = F.col("text").rlike(r"\p{L}")
        return docs.withColumns(
            {
                "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, prediction["score"]).otherwise(0.0),
            }
        )


def fit_language_model(
    docs: DataFrame,
    max_texts: int = 8192,
    max_windows: int = 65_536,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows that have a ``doc_id``, a ``lang`` and a ``text`` containing a letter.

    The network is trained on at most ``max_windows`` windows, sampled at random offsets from at most
    ``max_texts`` distinct texts. Text sampling favours rare languages.
    """
    valid_docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    examples = sample_examples(
        valid_docs, labels, min(max_texts, max_windows), balanced=True
    )
    length = WINDOW_BYTES + max(widths) - 1
    max_windows_per_text = max_windows // max(examples.count(), 1)
    num_bytes = F.octet_length("text")
    window_ids = F.sequence(
        F.lit(1), F.least(F.ceil(2 * num_bytes / length), F.lit(max_windows_per_text))
    )

    def sample_window(window_id: Column) -> Column:
        start = F.floor(
            uniform_draw(f"window {seed}", "digest", window_id)
            * F.greatest(num_bytes - length + 1, F.lit(1))
        )
        return F.substring(F.col("text").cast("binary"), start.cast("int") + 1, length)

    samples = examples.select(
        "label", F.explode(F.transform(window_ids, sample_window)).alias("window")
    ).toArrow()
    samples = samples.sort_by([("label", "ascending"), ("window", "ascending")])
    languages, class_ids = np.unique(samples["label"].to_numpy(), return_inverse=True)
    network = ByteCNN(len(languages), widths, filters_per_width, seed)
    if len(languages) > 1:
        windows = Ragged.from_binary(samples["window"])
        network.train(
            _extract_windows(
                windows.values, windows.offsets[:-1], windows.offsets[1:], length
            ),
            class_ids,
            steps,
        )
    return LanguageModel(languages.tolist(), network)
