"""Binary Gaussian naive Bayes, fitted with one grouped aggregation and scored with column expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.vectors import nested_literal, vector, vector_sum
from foldwise.learning.study import Study

# Variance smoothing: add this fraction of the largest variance to all variances to handle constant features.
VARIANCE_FLOOR = 1e-9


@dataclass(frozen=True)
class NaiveBayes:
    """Model statistics per fit and class. Predicts log odds, which are infinite if a fit saw only one class."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def expression(self, fit: Column, features: Column) -> Column:
        """Build the log-odds expression. It is quadratic in each feature, so zeros contribute only to the intercept."""

        def half_class_diff(by_class: np.ndarray) -> np.ndarray:
            return (by_class[:, 0] - by_class[:, 1]) / 2

        with np.errstate(divide="ignore", invalid="ignore"):
            prior_log_odds = np.log(self.counts[:, 1] / self.counts[:, 0])
        intercepts = prior_log_odds + half_class_diff(
            self.means**2 / self.variances + np.log(self.variances)
        ).sum(1)
        linear, quadratic = (
            nested_literal(
                half_class_diff(factor / self.variances).tolist(),
                "array<array<double>>",
            )[fit]
            for factor in (-2 * self.means, 1)
        )
        terms = F.zip_with(
            features["indices"],
            features["values"],
            lambda i, x: x * (linear[i] + x * quadratic[i]),
        )
        return F.array(vector(intercepts)[fit] + vector_sum(terms))


def fit_naive_bayes(study: Study) -> NaiveBayes:
    entries_df = study.rows.select(
        F.explode("trains").alias("fit"), "target", "features"
    ).select(
        "fit",
        F.col("target").cast("int"),
        F.inline(F.arrays_zip("features.indices", "features.values")),
    )
    stats_df = entries_df.groupBy("fit", "target", "indices").agg(
        F.count("*"), F.avg("values"), F.var_pop("values")
    )
    *index, stored_counts, stored_means, stored_variances = (
        column.to_numpy() for column in stats_df.toArrow().columns
    )
    counts, index = study.class_counts, tuple(index)
    means, variances = np.zeros((2, study.fits, 2, study.width))
    # Combine the statistics of the stored entries with the implicit zeros of the remaining rows.
    density = stored_counts / counts[index[:2]]
    means[index] = density * stored_means
    variances[index] = density * (stored_variances + (1 - density) * stored_means**2)

    priors = (counts / np.maximum(counts.sum(1, keepdims=True), 1))[:, :, None]
    between_class_var = (means - (priors * means).sum(1, keepdims=True)) ** 2
    max_variance = (
        (priors * (variances + between_class_var)).sum(1).max(1)[:, None, None]
    )
    return NaiveBayes(
        counts,
        means,
        variances + VARIANCE_FLOOR * np.where(max_variance > 0, max_variance, 1),
    )
