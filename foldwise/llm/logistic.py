"""Logistic regression on a few features, fitted on a bounded sample and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(features), 1)), features])


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model. ``weights`` holds the intercept followed by one coefficient per feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimise the summed log loss plus the L2 term ``penalty / 2 * ||weights||^2`` using damped Newton steps."""
        design = with_intercept(features)
        signs = np.where(labels, 1, -1)
        weights = np.zeros(design.shape[1])

        def loss(candidate: np.ndarray) -> float:
            return (
                np.logaddexp(0, -signs * (design @ candidate)).sum()
                + penalty / 2 * candidate @ candidate
            )

        while True:
            probs = sigmoid(design @ weights)
            current_loss = loss(weights)
            gradient = design.T @ (probs - labels) + penalty * weights
            hessian = design.T * (probs * (1 - probs)) @ design + penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, gradient)
            while loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
            if not current_loss - loss(weights) > 1e-9:
                return cls(weights)

    def margin(self, features: Column) -> Column:
        """Return the log odds for an array column of features."""
        intercept, *weights = self.weights.tolist()
        products = F.zip_with(
            features, F.lit(weights), lambda feature, weight: feature * weight
        )
        return F.aggregate(
            products, F.lit(intercept), lambda total, product: total + product
        )

    def probability(self, features: Column) -> Column:
        return 1 / (1 + F.exp(-self.margin(features)))
