"""A positive-unlabelled (PU) quality classifier, trained on trusted texts and unlabelled web text.

Web text is a mixture of positive (good) and negative (bad) examples. Given the class prior, the fraction of
positives, the negative risk can be estimated as the loss on web text minus the prior times the loss on trusted
text. The classifier minimises this unbiased risk with the estimate clamped at zero (Kiryo et al., 2017). The prior
is estimated from the web text most similar to trusted text (best-bin estimation; Garg et al., 2021).
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.learning.blocks import Blocks
from foldwise.llm.arrays import Ragged, run_start_mask
from foldwise.llm.logistic import Logistic, sigmoid, with_intercept
from foldwise.llm.words import Words, apply_text_udf, shingles
from foldwise.storage import checkpoint_dataframe

# Byte classes whose relative frequencies in a text are used as quality signals.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "markup": "<>[]{}|\\/=_",
    "symbols": "#$%&*+@^~`",
}
SIGNALS = (
    *BYTE_CLASSES,
    "words_per_byte",
    "long_words",
    "stutter",
    "repeated_triples",
    "brevity",
)
LONG_WORD_BYTES = 20
PRIOR_BINS = 256
PRIOR_CONFIDENCE = 0.1
# Fitting stops when a step's predicted improvement is below this fraction of the loss.
TOLERANCE = 1e-10

_BYTE_CLASS_IDS = {
    ord(character): class_id
    for class_id, characters in enumerate(BYTE_CLASSES.values(), 1)
    for character in characters
}
_BYTE_CLASS_LOOKUP = np.array(
    [_BYTE_CLASS_IDS.get(byte, 0) for byte in range(256)], np.uint8
)


def _compute_signals(texts: pa.Array) -> pa.Array:
    text_bytes = Ragged.from_binary(texts)
    words = Words.between_blanks(texts)
    class_ids = _BYTE_CLASS_LOOKUP.take(text_bytes.values)
    classified = Ragged(class_ids, text_bytes.offsets).only(np.flatnonzero(class_ids))
    flat_indices = classified.row_numbers() * len(BYTE_CLASSES) + classified.values - 1
    class_counts = np.bincount(
        flat_indices, minlength=len(text_bytes) * len(BYTE_CLASSES)
    ).reshape(len(text_bytes), -1)

    hashes = words.hashes()
    trigrams = shingles(hashes, 3)
    repeats_previous = ~run_start_mask(hashes.values)
    repeats_previous[hashes.offsets[:-1][hashes.lengths > 0]] = False
    num_bytes = np.maximum(text_bytes.lengths, 1)
    num_words = np.maximum(hashes.lengths, 1)
    ratios = np.column_stack(
        [
            class_counts / num_bytes[:, None],
            hashes.lengths / num_bytes,
            hashes.only(np.flatnonzero(words.lengths > LONG_WORD_BYTES)).lengths
            / num_words,
            hashes.only(np.flatnonzero(repeats_previous)).lengths / num_words,
            (trigrams.lengths - trigrams.distinct().lengths) / num_words,
            1 / num_words,
        ]
    )
    offsets = np.arange(len(text_bytes) + 1, dtype=np.int32) * len(SIGNALS)
    return pa.ListArray.from_arrays(
        offsets, np.sqrt(ratios).ravel(), mask=pa.array(hashes.lengths == 0)
    )


def with_signals(docs: DataFrame) -> DataFrame:
    """Add ``text_hash`` and ``signals``, the square roots of the full text's ``SIGNALS`` (null if it has no words)."""
    signals = apply_text_udf(docs.sparkSession, _compute_signals, "array<double>")
    return docs.withColumns({"text_hash": F.xxhash64("text"), "signals": signals})


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``prior`` is the estimated fraction of good text in the web corpus."""

    classifier: Logistic
    prior: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being good, to rows with ``signals``. Texts without words score 0."""
        return rows.withColumn(
            "score",
            F.coalesce(self.classifier.probability(F.col("signals")), F.lit(0.0)),
        )


def _signal_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["signals"]).to_numpy().reshape(-1, len(SIGNALS))


def _sample_signals(rows: DataFrame, sample_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the signal matrix for up to ``sample_size`` rows and a mask of those with an even ``text_hash``."""
    sample = rows.orderBy("text_hash").limit(sample_size).toArrow()
    return _signal_matrix(sample), sample["text_hash"].to_numpy() % 2 == 0


def _unscale_model(
    weights: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> Logistic:
    """Convert weights fitted on standardised signals to an equivalent model on raw signals."""
    coefficients = weights[1:] / scale
    return Logistic(np.concatenate([[weights[0] - coefficients @ mean], coefficients]))


def estimate_prior(trusted: DataFrame, web: DataFrame, score: Column) -> float:
    """Estimate the class prior of ``web``, given a ``score`` from 0 to 1 that was not trained on the ``trusted`` rows.

    For any threshold, the fraction of web rows above it divided by the fraction of trusted rows above it is an
    upper bound on the prior, and is exact if no negative scores that high. The threshold with the lowest upper
    confidence bound is used.
    """
    bins = F.least(F.floor((1 - score) * PRIOR_BINS), F.lit(PRIOR_BINS - 1))
    tail_fractions, confidence_margin = [], 0.0
    for df in (trusted, web):
        counts = dict(df.groupBy(bins).count().collect())
        cumulative_counts = np.cumsum(
            [counts.get(bin_id, 0) for bin_id in range(PRIOR_BINS)]
        )
        if not cumulative_counts[-1]:
            return 1.0
        tail_fractions.append(cumulative_counts / cumulative_counts[-1])
        confidence_margin += math.sqrt(
            math.log(4 / PRIOR_CONFIDENCE) / (2 * cumulative_counts[-1])
        )
    trusted_tail, web_tail = (tail[tail_fractions[0] > 0] for tail in tail_fractions)
    best_bin = np.argmin((web_tail + confidence_margin) / trusted_tail)
    return min(float(web_tail[best_bin] / trusted_tail[best_bin]), 1.0)


def _quadratic_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the matrix ``M`` for which ``[1, step] @ M @ [1, step]`` is the second-order Taylor expansion of a loss."""
    return np.block([[value, gradient / 2], [gradient[:, None] / 2, hessian / 2]])


def _log_loss_expansion(
    features: np.ndarray, weights: np.ndarray, good: bool
) -> np.ndarray:
    """Return the :func:`_quadratic_expansion` of the summed log loss. All rows are positive if ``good``, else negative."""
    design = with_intercept(features) * (-1 if good else 1)
    margins = design @ weights
    probs = sigmoid(margins)
    return _quadratic_expansion(
        np.logaddexp(0, margins).sum(),
        probs @ design,
        design.T * (probs * (1 - probs)) @ design,
    )


def _newton_step(
    positive_risk: np.ndarray, negative_risk: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises ``positive_risk + max(0, negative_risk)``, and the predicted loss.

    Both risks are quadratic expansions. The step minimises ``positive_risk + multiplier * negative_risk``, using
    bisection to find the largest multiplier up to 1 that does not take ``negative_risk`` below zero.
    """
    low, high = 0.0, 1.0
    while high - low > np.finfo(float).eps:
        multiplier = (low + high) / 2
        combined_risk = positive_risk + multiplier * negative_risk
        point = np.append(
            1, -np.linalg.solve(combined_risk[1:, 1:], combined_risk[0, 1:])
        )
        low, high = (
            (multiplier, high)
            if point @ negative_risk @ point >= 0
            else (low, multiplier)
        )
    return point[1:], point @ combined_risk @ point


def _minimise(
    expand_risks: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], penalty: float
) -> np.ndarray:
    """Return the weights that minimise ``positive_risk + max(0, negative_risk)`` plus an L2 penalty.

    ``expand_risks`` returns the quadratic expansions of both risks at the given weights.
    """
    weights = np.zeros(len(SIGNALS) + 1)

    def evaluate(candidate: np.ndarray) -> tuple[float, np.ndarray, float]:
        positive_risk, negative_risk = expand_risks(candidate)
        positive_risk = positive_risk + penalty * _quadratic_expansion(
            candidate @ candidate / 2, candidate, np.eye(len(candidate))
        )
        return positive_risk[0, 0] + max(negative_risk[0, 0], 0), *_newton_step(
            positive_risk, negative_risk
        )

    current_loss, step, predicted_loss = evaluate(weights)
    while current_loss - predicted_loss > TOLERANCE * current_loss:
        evaluation = evaluate(weights + step)
        if evaluation[0] < current_loss:
            weights = weights + step
            current_loss, step, predicted_loss = evaluation
        else:
            step = step / 2
            predicted_loss = (current_loss + predicted_loss) / 2
    return weights + step


def minimise_risk(
    trusted: np.ndarray,
    web_loss: Callable[[np.ndarray], np.ndarray],
    prior: float,
    penalty: float = 1e-3,
) -> np.ndarray:
    """Fit logistic weights that minimise the non-negative PU risk ``prior * positive loss + max(0, negative risk)``.

    ``web_loss`` returns the quadratic expansion of the mean loss with all web rows labelled negative, which takes
    a full pass over the web data. The risk is the maximum of two convex functions, so damped Newton steps converge
    in few passes.
    """

    def expand_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loss_as_positive, loss_as_negative = (
            prior * _log_loss_expansion(trusted, weights, label) / len(trusted)
            for label in (True, False)
        )
        return loss_as_positive, web_loss(weights) - loss_as_negative

    return _minimise(expand_risks, penalty)


def fit_quality(
    trusted: DataFrame,
    web: DataFrame,
    max_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality model on known-good texts and the unlabelled corpus to filter, both from :func:`with_signals`.

    Training uses at most ``max_rows`` trusted rows and all web rows, from which only aggregates are collected.
    If ``prior`` is not given, it is also estimated on all web rows. Texts without words are ignored, and duplicate
    texts count once. If either input has no usable rows, every text with words scores 0.5.
    """
    trusted, web = (
        checkpoint_dataframe(df.select("text_hash", "signals").dropna().distinct())
        for df in (trusted, web)
    )
    positives, train_mask = _sample_signals(trusted, max_rows)
    with Blocks(web.select("signals"), _signal_matrix, width=len(SIGNALS)) as blocks:
        num_web_rows, sums, sum_squares = blocks.total(
            lambda block: (len(block), block.sum(axis=0), (block**2).sum(axis=0))
        )
        if not len(positives) or not num_web_rows:
            return QualityModel(
                Logistic(np.zeros(len(SIGNALS) + 1)), 0.5 if prior is None else prior
            )
        mean = sums / num_web_rows
        scale = np.sqrt(np.maximum(sum_squares / num_web_rows - mean**2, 0)) + 0.01
        positives = (positives - mean) / scale

        def web_loss(weights: np.ndarray) -> np.ndarray:
            return blocks.total(
                lambda block: _log_loss_expansion(
                    (block - mean) / scale, weights, good=False
                )
            )

        if prior is None:
            # Train a trusted-vs-web classifier on half of the trusted rows and estimate the prior on the held-out half.
            weights = _minimise(
                lambda candidate: (
                    _log_loss_expansion(positives[train_mask], candidate, good=True),
                    web_loss(candidate),
                ),
                penalty=1.0,
            )
            weights[0] += math.log(num_web_rows / max(train_mask.sum(), 1))
            score = _unscale_model(weights, mean, scale).probability(F.col("signals"))
            prior = estimate_prior(trusted.filter("text_hash % 2 != 0"), web, score)
        weights = minimise_risk(
            positives, lambda candidate: web_loss(candidate) / num_web_rows, prior
        )
    return QualityModel(_unscale_model(weights, mean, scale), prior)
