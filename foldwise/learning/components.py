"""Principal component analysis (PCA), fitted with one aggregation and applied with column expressions."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import weighted_sum


@dataclass(frozen=True)
class Components:
    """A PCA model with one unit row of ``loadings`` per component, by descending explained variance ratio (``shares``).

    Each row's largest-magnitude loading is positive. All ratios are 0 if the data has no variance.
    """

    columns: Sequence[str]
    means: np.ndarray
    loadings: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Components":
        """Fit PCA, centring the columns without scaling them. The columns must have no missing values."""
        lower_indices = np.tril_indices(len(columns))
        covariance_exprs = (
            F.covar_pop(columns[i], columns[j]) for i, j in zip(*lower_indices)
        )
        stats = np.nan_to_num(
            np.array(df.agg(*map(F.avg, columns), *covariance_exprs).first(), float)
        )
        covariance = np.zeros((len(columns), len(columns)))
        covariance[lower_indices] = stats[len(columns) :]
        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = np.maximum(variances[::-1], 0)
        loadings = eigenvectors.T[::-1]
        max_abs_indices = np.abs(loadings).round(12).argmax(1, keepdims=True)
        loadings = loadings * np.sign(np.take_along_axis(loadings, max_abs_indices, 1))
        return cls(
            columns, stats[: len(columns)], loadings, variances / (variances.sum() or 1)
        )

    @property
    def exist(self) -> bool:
        return bool(self.shares.any())

    def project(self, values: Sequence[Column]) -> Iterator[Column]:
        """Project a row's values onto the principal components, returning the scores in component order."""
        centred = [
            value - float(mean) for value, mean in zip(values, self.means, strict=True)
        ]
        return (weighted_sum(centred, component) for component in self.loadings)

    def reconstruct(self, score_cols: Sequence[str]) -> dict[str, Column]:
        """Approximate the original columns from the component scores in ``score_cols``."""
        scores = [F.col(name) for name in score_cols]
        return {
            column: weighted_sum(scores, weights[: len(scores)], mean)
            for column, weights, mean in zip(self.columns, self.loadings.T, self.means)
        }
